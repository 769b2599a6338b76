"""Data quality gate: the checks that raw customers, events and transactions must pass before publishing.

Counts are computed from a *ledger*, a table of fact counts pre-aggregated to one row per customer id.
Only the ledger is matched against the customer table, which avoids join skew from hot keys.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loyalens.functions.times import to_utc_ntz
from loyalens.operators.cleaning import dedupe_by_key
from loyalens.operators.joins import with_registration_flag
from loyalens.schemas import EVENTS, TRANSACTIONS, Table

ROW_COUNT_COLUMNS = ("customers", "events", "transactions")
VIOLATION_COLUMNS = (
    "duplicate_customer_ids",
    "orphan_events",
    "orphan_transactions",
    "negative_transactions",
    "future_events",
    "future_transactions",
)
# Rows rejected before the ledger is built: those with a value invalid for its type, and others with a missing key.
INVALID_ROW_COLUMNS = ("bad_value_rows", "no_key_rows")
# Ledger counts per customer id. Null means zero.
LEDGER_COUNT_COLUMNS = (
    *ROW_COUNT_COLUMNS,
    "negative_transactions",
    "future_events",
    "future_transactions",
)


class QualityGateError(ValueError):
    """Raised when the input fails the quality gate. ``counts`` holds all of the gate's counts."""

    def __init__(self, counts: Mapping[str, int]):
        self.counts = dict(counts)
        super().__init__(self.counts)

    def __str__(self) -> str:
        details = ", ".join(
            f"{name}={count}" for name, count in self.counts.items() if name != "passed"
        )
        return f"The input did not pass the quality gate: {details}"


def is_future(table: Table, as_of: datetime) -> Column:
    """Check whether the timestamp is strictly after ``as_of``. False for null timestamps."""
    return F.coalesce(F.col(table.time_column) > to_utc_ntz(as_of), F.lit(False))


def is_negative(table: Table) -> Column:
    """Check whether the amount is negative (a refund). False for null amounts and tables without ``amount``."""
    return (
        F.expr("coalesce(amount < 0, false)")
        if "amount" in table.columns
        else F.lit(False)
    )


def _gate_counts_sql(count_exprs: Mapping[str, str]) -> str:
    """Build SQL that aggregates a ledger into the nine gate counts, given a SQL expression per ledger count."""
    exprs = {
        **count_exprs,
        "duplicate_customer_ids": f"IF({count_exprs['customers']} > 1, 1, 0)",
        "orphan_events": f"IF({count_exprs['customers']} > 0, 0, {count_exprs['events']})",
        "orphan_transactions": f"IF({count_exprs['customers']} > 0, 0, {count_exprs['transactions']})",
    }
    return f"struct({', '.join(f'coalesce(sum({exprs[n]}), 0) AS {n}' for n in ROW_COUNT_COLUMNS + VIOLATION_COLUMNS)})"


def _with_passed_flag(counts: DataFrame) -> DataFrame:
    return counts.withColumn("passed", F.greatest(*VIOLATION_COLUMNS) == 0)


def aggregate_gate_counts(ledger: DataFrame) -> DataFrame:
    """Aggregate a ledger into one row with ``ROW_COUNT_COLUMNS``, ``VIOLATION_COLUMNS`` and ``passed``.

    ``ledger`` must have ``LEDGER_COUNT_COLUMNS``.
    """
    counts = ledger.selectExpr(
        f"{_gate_counts_sql({name: name for name in LEDGER_COUNT_COLUMNS})} AS counts"
    )
    return _with_passed_flag(counts.select("counts.*"))


def _fact_counts_by_stage(facts: DataFrame, table: Table, as_of: datetime) -> DataFrame:
    """Compute a fact table's ledger counts per customer id for each cleaning stage."""
    flagged = facts.select(
        *table.key,
        "customer_id",
        is_future(table, as_of).alias("future"),
        is_negative(table).alias("negative"),
    )
    table_name = table.short_name
    rules = {
        table_name: "true",
        f"future_{table_name}": "future",
        f"negative_{table_name}": "negative",
    }
    count_exprs = [f"count(IF(future OR negative, NULL, 1)) AS sound_{table_name}"]
    for name in sorted(rules.keys() & set(LEDGER_COUNT_COLUMNS)):
        count_exprs += [
            f"sum(IF({rules[name]}, copies, 0)) AS raw_{name}",
            f"count_if({rules[name]}) AS {name}",
        ]
    # Rows with the same key are exact duplicates, so values can be taken from any of them.
    deduped = flagged.groupBy(*table.key).agg(
        F.count("*").alias("copies"),
        *[F.min(name).alias(name) for name in flagged.columns[1:]],
    )
    return deduped.groupBy("customer_id").agg(*map(F.expr, count_exprs))


def gate_counts_by_stage(
    customers: DataFrame, events: DataFrame, transactions: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute gate counts for the ``raw``, ``deduplicated`` and ``cleaned`` stages, scanning each table once.

    Cleaning drops orphan, negative and future-dated facts, so the last stage always passes.
    """
    partial_counts = (
        customers.groupBy("customer_id")
        .agg(F.count("*").alias("raw_customers"))
        .unionByName(
            _fact_counts_by_stage(events, EVENTS, as_of), allowMissingColumns=True
        )
        .unionByName(
            _fact_counts_by_stage(transactions, TRANSACTIONS, as_of),
            allowMissingColumns=True,
        )
    )
    ledger = partial_counts.groupBy("customer_id").agg(
        *[F.sum(col).alias(col) for col in partial_counts.columns[1:]]
    )

    registered_flag = "IF(raw_customers > 0, 1, 0)"
    stages = {
        "raw": {name: f"raw_{name}" for name in LEDGER_COUNT_COLUMNS},
        "deduplicated": {name: name for name in LEDGER_COUNT_COLUMNS}
        | {"customers": registered_flag},
        "cleaned": dict.fromkeys(LEDGER_COUNT_COLUMNS, "0")
        | {
            "customers": registered_flag,
            "events": f"{registered_flag} * sound_events",
            "transactions": f"{registered_flag} * sound_transactions",
        },
    }
    totals = ledger.selectExpr(
        *[f"{_gate_counts_sql(exprs)} AS {stage}" for stage, exprs in stages.items()]
    )
    return _with_passed_flag(
        totals.unpivot([], list(stages), "stage", "counts").select("stage", "counts.*")
    )


def enforce_quality_gate(counts: Mapping[str, int]) -> None:
    """Raise ``QualityGateError`` if any violation or invalid row count is nonzero."""
    if any(counts.get(name) for name in VIOLATION_COLUMNS + INVALID_ROW_COLUMNS):
        raise QualityGateError(counts)


def find_fact_violations(facts: DataFrame, table: Table, as_of: datetime) -> DataFrame:
    """Return distinct facts that violate a rule, flagged with ``is_orphan``, ``is_negative`` and ``is_future``.

    ``facts`` must have ``is_registered``. Only the violating rows are shuffled for deduplication.
    """
    flagged = facts.select(
        *table.columns,
        (~F.col("is_registered")).alias("is_orphan"),
        is_negative(table).alias("is_negative"),
        is_future(table, as_of).alias("is_future"),
    )
    return dedupe_by_key(
        flagged.filter("is_orphan OR is_negative OR is_future"), table.key
    )


def violation_rows(
    customers: DataFrame, events: DataFrame, transactions: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the union of events and transactions that fail the gate, with a flag column per rule."""

    def select_violations(facts: DataFrame, table: Table) -> DataFrame:
        return find_fact_violations(
            with_registration_flag(facts, customers), table, as_of
        ).select(
            F.lit(table.name).alias("table_name"),
            F.col(table.key[0]).alias("row_id"),
            "customer_id",
            F.col(table.time_column).alias("fact_ts"),
            "is_orphan",
            "is_negative",
            "is_future",
        )

    return select_violations(events, EVENTS).union(
        select_violations(transactions, TRANSACTIONS)
    )
