"""Predict the probability that an order ships after its required date."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.numbers import total
from starforge.runtime import checkpoint, checkpoint_with_metrics, new_work_dir_path
from starforge.sales.amounts import last_order_date, orders_with_totals
from starforge.sales.tables import SalesTables

SCORING_WINDOW_DAYS = 365
NUM_HASHED_FEATURES = 1 << 12


def late_shipment_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Score orders from the last 365 days with a logistic regression trained on earlier shipments.

    `was_late` is the actual outcome, where known, for evaluating `risk`. The features have low
    cardinality, so the model trains on their distinct combinations, weighted by order count.
    """
    tables = SalesTables(spark, folder)
    features = _features()
    is_scored = F.col("order_date") > last_order_date(tables) - SCORING_WINDOW_DAYS
    was_late = F.col("shipped_date") > F.col("required_date")
    derived_columns = features | {"is_scored": is_scored, "was_late": was_late}
    orders = checkpoint(
        orders_with_totals(tables, lines=F.count("*"), quantity=F.sum("quantity"))
        .dropna(subset=["order_date", "required_date"])
        .withColumns(derived_columns)
        .select("order_id", *derived_columns)
    )
    training_orders = orders.filter("NOT is_scored AND was_late IS NOT NULL")
    training_set, counts = checkpoint_with_metrics(
        training_orders.groupBy(
            *features, F.col("was_late").cast("double").alias("label")
        ).count(),
        orders=total("count"),
        late=total(F.when(F.col("label") == 1, F.col("count"))),
    )
    scoring_set = orders.filter("is_scored")
    if counts["late"] in (0, counts["orders"]):
        # With fewer than two classes in the training set, fall back to the Laplace-smoothed base rate.
        risk = F.lit((counts["late"] + 1) / (counts["orders"] + 2))
    else:
        # Feature hashing gives a neutral weight to shippers and countries not seen in training.
        hasher = FeatureHasher(
            inputCols=list(features),
            outputCol="features",
            numFeatures=NUM_HASHED_FEATURES,
        )
        scoring_set = _fit(hasher.transform(training_set)).transform(
            hasher.transform(scoring_set)
        )
        risk = vector_to_array(F.col("probability"))[1]
    return scoring_set.select("order_id", "was_late", risk.alias("risk"))


def _fit(training_set: DataFrame) -> LogisticRegressionModel:
    """Fit, save and reload the model. Reloading drops the training summary, which isn't serializable."""
    path = new_work_dir_path(training_set.sparkSession, "lateness-model")
    LogisticRegression(weightCol="count", regParam=1e-3, maxIter=30, tol=1e-4).fit(
        training_set
    ).save(path)
    return LogisticRegressionModel.load(path)


def _features() -> dict[str, Column]:
    def log_bucketize(value: Column) -> Column:
        return F.round(F.log1p(F.greatest(value, F.lit(0))) * 4) / 4

    return {
        "shipper": F.col("ship_via").cast("string"),
        "country": F.lower(F.trim("ship_country")),
        "allowed_days": log_bucketize(F.datediff("required_date", "order_date")),
        "line_count": log_bucketize(F.col("lines")),
        "units": F.round(log_bucketize(F.col("quantity"))),
    }
