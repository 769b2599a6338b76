"""Table definitions: columns, data types and keys."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Default as-of timestamp for reporting. All timestamps are timezone-naive UTC.
DEFAULT_AS_OF = datetime(2026, 9, 30, 23, 59, 59)

NUMERIC_FEATURES = (
    "recency_days",
    "frequency_30d",
    "monetary_30d",
    "engagement_score",
    "usage_trend",
    "tenure_days",
)
CATEGORY_FEATURES = ("plan", "region")
FEATURES = NUMERIC_FEATURES + CATEGORY_FEATURES
# Tenure increases over time for every customer, so a shift in its distribution is not drift.
MONITORED_FEATURES = tuple(name for name in NUMERIC_FEATURES if name != "tenure_days")

CHURN_LABEL = "churn_30d"
VALUE_LABEL = "next_30d_revenue"
LABELS = (CHURN_LABEL, VALUE_LABEL)


@dataclass(frozen=True)
class Table:
    """A table's schema and metadata.

    ``name`` is the name of the exported dataset, and ``short_name`` is the name used in SQL and incoming feeds.
    ``time_column`` is set for fact tables, where a duplicate id means the same row was redelivered.
    """

    name: str
    short_name: str
    schema: StructType
    key: tuple[str, ...] = ()
    time_column: str | None = None
    belongs_to_customer: bool = False

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


def struct_of(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_FEATURES_AND_LABELS = {
    "recency_days": IntegerType(),
    "frequency_30d": IntegerType(),
    "monetary_30d": DoubleType(),
    "engagement_score": DoubleType(),
    "usage_trend": DoubleType(),
    "tenure_days": IntegerType(),
    "plan": StringType(),
    "region": StringType(),
    CHURN_LABEL: IntegerType(),
    VALUE_LABEL: DoubleType(),
}

CUSTOMERS = Table(
    "customers",
    "customers",
    struct_of(
        customer_id=LongType(),
        signup_date=DateType(),
        plan=StringType(),
        region=StringType(),
        tenure_days=IntegerType(),
    ),
    key=("customer_id",),
)

EVENTS = Table(
    "customer_events",
    "events",
    struct_of(
        event_id=LongType(),
        customer_id=LongType(),
        event_ts=TimestampNTZType(),
        event_type=StringType(),
    ),
    key=("event_id",),
    time_column="event_ts",
    belongs_to_customer=True,
)

TRANSACTIONS = Table(
    "customer_transactions",
    "transactions",
    struct_of(
        transaction_id=LongType(),
        customer_id=LongType(),
        transaction_ts=TimestampNTZType(),
        amount=DecimalType(12, 2),
    ),
    key=("transaction_id",),
    time_column="transaction_ts",
    belongs_to_customer=True,
)

EXPERIMENTS = Table(
    "experiments",
    "experiments",
    struct_of(
        experiment_id=StringType(),
        customer_id=LongType(),
        variant=StringType(),
        converted=IntegerType(),
        segment_hint=StringType(),
    ),
    key=("experiment_id", "customer_id"),
    belongs_to_customer=True,
)

MODELING_TABLE = Table(
    "modeling_table",
    "modeling_table",
    struct_of(customer_id=LongType(), **_FEATURES_AND_LABELS),
    key=("customer_id",),
)

SNAPSHOTS = Table(
    "feature_snapshots",
    "snapshots",
    struct_of(
        customer_id=LongType(),
        snapshot_date=DateType(),
        **_FEATURES_AND_LABELS,
        churn_reason=StringType(),
        next_30d_orders=IntegerType(),
    ),
    key=("customer_id", "snapshot_date"),
)

SEGMENTS = Table(
    "segments",
    "segments",
    struct_of(
        customer_id=LongType(),
        segment=IntegerType(),
        pca1=DoubleType(),
        pca2=DoubleType(),
    ),
    key=("customer_id",),
)

PREDICTIONS = Table(
    "prediction_log",
    "predictions",
    struct_of(
        customer_id=LongType(),
        scored_at=TimestampNTZType(),
        churn_probability=DoubleType(),
        predicted_value=DoubleType(),
        segment=IntegerType(),
    ),
)

REQUESTS = Table(
    "api_requests",
    "requests",
    struct_of(
        request_id=LongType(),
        received_at=TimestampNTZType(),
        endpoint=StringType(),
        customer_id=LongType(),
        experiment_id=StringType(),
        body=StringType(),
    ),
    key=("request_id",),
)

ANSWER_SCHEMA = struct_of(
    request_id=LongType(),
    endpoint=StringType(),
    status=StringType(),
    churn_probability=DoubleType(),
    high_risk=BooleanType(),
    predicted_next_30d_revenue=DoubleType(),
    bad_field=StringType(),
    body=StringType(),
)

LANDING_LINES = Table(
    "landing_lines",
    "landing_lines",
    struct_of(
        line_id=LongType(),
        feed=StringType(),
        file_name=StringType(),
        line_no=IntegerType(),
        line_text=StringType(),
    ),
    key=("line_id",),
)

# Tables that also arrive as raw CSV feeds, each identified by its short name.
FEEDS = (CUSTOMERS, EVENTS, TRANSACTIONS)
