"""Build the wholesale star schema."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.dates import utc_now
from starforge.model.config import load_model
from starforge.operators.wide import split_star
from starforge.plans.gold import load_tables
from starforge.runtime import new_work_dir_path
from starforge.sources.databases import ParquetDatabase
from starforge.storage.warehouse import Warehouse

MODEL_FILE = Path(__file__).with_name("model.yaml")


def custom_model_star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three dimensions and the fact table defined in the model file, and return them denormalized.

    `data_dir` contains one `<table>.parquet` per source; customers, parts and suppliers must have
    unique keys. The tables are validated against the model before anything is written.
    """
    model = load_model(MODEL_FILE)
    database = ParquetDatabase(spark, data_dir)
    tables = {name: database.read(name) for name in model.sources}
    tables["orders"] = tables["orders"].withColumn(
        "o_orderdate", F.to_date("o_orderdate")
    )
    warehouse = Warehouse(spark, model, new_work_dir_path(spark, "wholesale"))
    load_tables(
        split_star(tables, model, unique=model.joins.lookup_tables),
        warehouse,
        utc_now(),
    )

    (fact,) = model.facts
    attributes = (
        name for dimension in fact.dimensions for name in dimension.attributes
    )
    denormalized_df = warehouse.read_flat(fact)
    return denormalized_df.select(
        *fact.carried, *fact.measures, *fact.surrogate_keys, *attributes
    )
