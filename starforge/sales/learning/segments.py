"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.runtime import checkpoint, measure, run_concurrently
from starforge.sales.amounts import customer_activity, revenue
from starforge.sales.tables import SalesTables

NUM_SEGMENTS = 5
# K-means can converge to a poor local optimum, so keep the best of several initializations.
NUM_INITIALIZATIONS = 3
MEASURES = ("recency_days", "order_count", "revenue")


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each customer with orders to one of five k-means segments; 1 has the highest revenue.

    Features are log-transformed and standardized so that very large accounts don't dominate.
    """
    log_features = {name: F.log1p(F.greatest(name, F.lit(0))) for name in MEASURES}
    customers = checkpoint(customer_activity(SalesTables(spark, folder), revenue()))
    stats = measure(
        customers,
        customers=F.count("*"),
        **{f"mean_{name}": F.avg(expr) for name, expr in log_features.items()},
        **{f"spread_{name}": F.stddev_pop(expr) for name, expr in log_features.items()},
    )
    if not stats["customers"]:
        return customers.withColumn("segment", F.lit(1))
    scaled_features = (
        (expr - stats[f"mean_{name}"]) / (stats[f"spread_{name}"] or 1)
        for name, expr in log_features.items()
    )
    customer_features = customers.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=NUM_SEGMENTS, seed=seed, maxIter=30, tol=0.01).fit(
            customer_features
        )

    models = run_concurrently(spark, fit, range(NUM_INITIALIZATIONS)).values()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroid_revenues = [
        centroid[MEASURES.index("revenue")] for centroid in best_model.clusterCenters()
    ]
    clusters_by_revenue = sorted(
        range(len(centroid_revenues)), key=centroid_revenues.__getitem__, reverse=True
    )
    segment = F.array_position(F.lit(clusters_by_revenue), F.col("prediction")).cast(
        "int"
    )
    return best_model.transform(customer_features).select(
        *customers.columns, segment.alias("segment")
    )
