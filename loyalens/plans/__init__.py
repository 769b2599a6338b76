"""Built-in analyses. Each takes a SparkSession and a data directory and returns a DataFrame.

Analyses that wrap a job write to a new directory under ``spark.checkpoint.dir`` and return the job's
output. Where a result can be expressed in SQL, the matching ``*_sql`` module provides an independent
DuckDB reference query that the tests compare against.
"""

from pyspark.sql import SparkSession

from loyalens.ml.model import SAVED_MODELS
from loyalens.sources.tables import resolve_table_path

# The champion (production) and challenger churn models.
CHURN_MODELS = ("churn", "churn_challenger")


def model_store_path(spark: SparkSession, data_dir: str) -> str:
    """Return the path of the model store in ``data_dir``."""
    return resolve_table_path(spark, data_dir, SAVED_MODELS)
