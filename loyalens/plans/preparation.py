"""Training data preparation: sampling, splitting and encoding the modeling table."""

from pyspark.sql import DataFrame, SparkSession

from loyalens.ml import encoding
from loyalens.ml.selection import CHURN, VALUE
from loyalens.operators import sampling
from loyalens.operators.cleaning import complete_rows, filter_finite_features
from loyalens.schemas import FEATURES, MODELING_TABLE, SNAPSHOTS
from loyalens.sources.tables import read_table, read_tables


def sample_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return features for a deterministic sample of 400 customers, drawn without replacement."""
    return sampling.sample_n(
        read_table(spark, data_dir, MODELING_TABLE).select("customer_id", *FEATURES)
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split customers with a churn label 75/25, stratified by that label."""
    labelled = read_table(spark, data_dir, MODELING_TABLE).filter(CHURN.has_label())
    return CHURN.split(labelled).select("customer_id", CHURN.label, "split")


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split customers with a revenue label 75/25."""
    labelled = read_table(spark, data_dir, MODELING_TABLE).filter(VALUE.has_label())
    return VALUE.split(labelled).select("customer_id", "split")


def baseline_current_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to the baseline or current split used by the monitoring report."""
    split_df = sampling.baseline_current_split(
        read_table(spark, data_dir, MODELING_TABLE)
    )
    return split_df.select("customer_id", "split")


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize numeric features to zero mean and unit variance."""
    df = filter_finite_features(read_table(spark, data_dir, MODELING_TABLE))
    return encoding.encode_wide(df, encoding.fit_scaling(df), ["customer_id"])


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the feature encoding on the modeling table and apply it to the later snapshots."""
    training_df, snapshots_df = map(
        complete_rows, read_tables(spark, data_dir, MODELING_TABLE, SNAPSHOTS)
    )
    return encoding.encode_long(
        snapshots_df, encoding.fit_inputs(training_df), SNAPSHOTS.key
    )
