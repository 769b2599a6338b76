"""Small synthetic versions of every table, dense with edge cases: nulls, duplicates, boundary values and a hot key."""

from datetime import date, datetime, timedelta
from random import Random

import numpy as np

from loyalens.ml.encoding import InputFeature
from loyalens.ml.model import SAVED_MODELS, Model, save_model
from loyalens.schemas import (
    CUSTOMERS,
    EVENTS,
    EXPERIMENTS,
    LANDING_LINES,
    MODELING_TABLE,
    NUMERIC_FEATURES,
    PREDICTIONS,
    REQUESTS,
    SNAPSHOTS,
    TRANSACTIONS,
)
from tests.samples import (
    INCOMPLETE_CUSTOMERS,
    make_landing_lines,
    make_synthetic_customers,
    random_tree,
    request_body,
)
from tests.support import INF, NAN, append_rows

NUM_REGISTERED_CUSTOMERS = 150
HOT_CUSTOMER_ID = 7

_DAYS_BACK = [-1, 0, 1, 3, 7, 8, 14, 15, 29, 30, 31, 61, 90, 91, 92, 150, 182, 183]
_SECONDS_INTO_DAY = [0, 0, 43_200, 86_399, 86_399.5]
_TEXTS = [
    "free",
    "free",
    "pro",
    "east",
    "east",
    "East",
    " pro",
    "",
    'a,"b"',
    "île",
    "a\nb",
    None,
]


class _RandomDataGenerator(Random):
    def customer(self) -> int | None:
        """Return a random customer ID: the hot key a third of the time, and occasionally an unknown ID or None."""
        return self.choice(
            [
                HOT_CUSTOMER_ID,
                self.randrange(NUM_REGISTERED_CUSTOMERS),
                self.choice([None, *range(140, 165)]),
            ]
        )

    def moment(self) -> datetime | None:
        offset = timedelta(-self.choice(_DAYS_BACK), self.choice(_SECONDS_INTO_DAY))
        return datetime(2026, 9, 30) + offset if self.random() > 0.05 else None

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows_with_duplicates = (
            rows + self.choices(rows, k=len(rows) // 5) + rows[:1] * (len(rows) // 3)
        )
        return self.sample(rows_with_duplicates, len(rows_with_duplicates))


def _write_raw_tables(rng: _RandomDataGenerator, folder: str) -> None:
    signup_dates = [
        None,
        date(2025, 1, 31),
        date(2025, 1, 1),
        date(2026, 7, 31),
        date(2026, 8, 1),
        date(2026, 10, 1),
    ]
    ids = [*range(NUM_REGISTERED_CUSTOMERS), *range(40), *[HOT_CUSTOMER_ID] * 20]
    customers = [
        (
            n,
            rng.choice(signup_dates),
            *rng.choices(_TEXTS, k=2),
            rng.choice([None, 0, 400]),
        )
        for n in ids
    ]
    event_types = ["login", "feature_use", "support", "Support", "", None]
    events = [
        (n, rng.customer(), rng.moment(), rng.choice(event_types)) for n in range(900)
    ]
    amounts = ["10.10", "0.01", "0.00", "-3.00", "9999.99", None]
    transactions = [
        (n, rng.customer(), rng.moment(), rng.choice(amounts)) for n in range(400)
    ]
    variants = ["control", "treatment"] * 4 + ["holdout", "Control", None]
    exposures = [
        (
            name,
            rng.randrange(170),
            rng.choice(variants),
            rng.choice(outcomes),
            rng.choice(["new", "", "New", None]),
        )
        for name, size, outcomes in (
            ("big", 300, [0, 1, None]),
            ("Big", 2, [1]),
            ("flat", 30, [0]),
            ("", 9, [None]),
        )
        for _ in range(size)
    ]
    tables = {
        CUSTOMERS: customers,
        EVENTS: events,
        TRANSACTIONS: transactions,
        EXPERIMENTS: exposures,
    }
    for table, rows in tables.items():
        append_rows(folder, table, rng.with_copies(rows))


def _write_modeling_tables(folder: str) -> None:
    unlabelled = [
        (n, 3, 3, -3.0, 0.0, 0.0, 3, "pro", "", None, revenue)
        for n, revenue in enumerate([NAN, INF], 900)
    ]
    append_rows(
        folder,
        MODELING_TABLE,
        make_synthetic_customers(460)[5:] + INCOMPLETE_CUSTOMERS + unlabelled,
    )
    rows_by_date = {
        "2026-10-07": make_synthetic_customers(150, seed=1)
        + INCOMPLETE_CUSTOMERS
        + unlabelled,
        "2026-10-14": [
            (n, 999, 0, 5.0, None, INF, 0, "pro", "east", None, None) for n in range(3)
        ],
        "2026-10-21": [(1, 2, 3, 4.0, 0.5, 0.6, 7, "team", "north", 0, 8.0)],
    }
    snapshots = [
        (row[0], day, *row[1:], None, None)
        for day, rows in rows_by_date.items()
        for row in rows
    ]
    append_rows(folder, SNAPSHOTS, snapshots)


def _write_service_logs(rng: _RandomDataGenerator, folder: str) -> None:
    def generate_prediction() -> tuple:
        probability = rng.choice(
            [0.0, 0.5, 1.0, 1.5, NAN, None, *(rng.random() for _ in range(6))]
        )
        return (
            probability,
            rng.choice([-2.0, INF, NAN, None, rng.uniform(0, 50), 7.0]),
            rng.choice([0, 3, None]),
        )

    timestamps = ["2026-09-01 00:00:00", "2026-09-01 23:59:59.5", "2026-09-08 06:00:00"]
    predictions = [
        (rng.customer(), rng.choice(timestamps), *generate_prediction())
        for _ in range(600)
    ]
    append_rows(
        folder,
        PREDICTIONS,
        rng.with_copies(predictions)
        + [(HOT_CUSTOMER_ID, "2026-09-09 00:00:00", 0.5, 1.0, None)],
    )

    def generate_body() -> str | None:
        features = {
            name: str(rng.uniform(-1, 30)) for name in rng.sample(NUMERIC_FEATURES, 3)
        }
        edge_cases = [
            None,
            "",
            "[]",
            "{",
            request_body(plan="1"),
            request_body(usage_trend='"1e9"', plan='"pro"'),
        ]
        return rng.choice([request_body(**features)] * 6 + edge_cases)

    endpoints = ["churn", "value", "segment", "experiment", "Churn"]
    experiments = ["big", "BIG", "flat", "", None]
    requests = [
        (
            n,
            rng.choice(timestamps),
            rng.choice(endpoints),
            rng.customer(),
            rng.choice(experiments),
            generate_body(),
        )
        for n in range(200)
    ]
    append_rows(folder, REQUESTS, rng.with_copies(requests))


def _write_landing_lines(rng: _RandomDataGenerator, folder: str) -> None:
    def generate_csv_line(*field_choices: list) -> str:
        fields = [
            str(
                rng.choice(["", " 1", '"x""y"', 'x"'] if rng.random() < 0.1 else values)
            )
            for values in field_choices
        ]
        return ",".join(rng.choice([fields] * 10 + [fields[1:], [*fields, ""]]))

    timestamps = [
        "2026-09-30",
        '"2026-09-23T00:00:00"',
        "2026-10-01 00:00:00",
        "2026-09-31",
    ]
    ids = [7, *range(145, 155)]
    feeds = {
        "customers": (
            ids,
            ["2026-02-28", "2026-02-30"],
            ["pro", '"a,b"'],
            ["east "],
            [1, 2**31],
        ),
        "events": (range(880, 930), ids, timestamps, ["login", "late"]),
        "transactions": (
            range(390, 430),
            ids,
            timestamps,
            ["1", "-2.5", "3.33", "4.444"],
        ),
    }
    for n, (feed, field_choices) in enumerate(feeds.items()):
        append_rows(
            folder,
            LANDING_LINES,
            make_landing_lines(
                feed, [generate_csv_line(*field_choices) for _ in range(80)], 100 * n
            ),
        )
        append_rows(
            folder,
            LANDING_LINES,
            make_landing_lines(feed, [], 100 * n + 99, "empty.csv"),
        )


def _write_models(spark, folder: str) -> None:
    rng = np.random.default_rng(7)
    scaler_stats = [
        (30.0, 15.0),
        (6.0, 4.0),
        (40.0, 30.0),
        (0.5, 0.25),
        (0.0, 0.3),
        (700.0, 400.0),
    ]
    numeric_inputs = [
        InputFeature(f"num__{name}", name, None, *stats)
        for name, stats in zip(NUMERIC_FEATURES, scaler_stats)
    ]
    inputs = [
        *numeric_inputs,
        InputFeature("cat__plan_pro", "plan", "pro"),
        InputFeature("cat__region_", "region", ""),
    ]
    models = {
        "churn": Model(inputs, -0.3, rng.normal(size=8).tolist()),
        "churn_challenger": Model(
            inputs, -1.0, trees=[random_tree(rng, 8, 3) for _ in range(4)]
        ),
        "value": Model(
            inputs[::-1], 0.5, trees=[random_tree(rng, 7, 5) for _ in range(4)]
        ),
        "segment": Model(numeric_inputs, centroids=rng.normal(size=(4, 6)).tolist()),
    }
    for name, model in models.items():
        save_model(spark, model, f"{folder}/{SAVED_MODELS.name}.parquet", name)


def build_tables(spark, folder: str) -> str:
    rng = _RandomDataGenerator(8)
    _write_raw_tables(rng, folder)
    _write_modeling_tables(folder)
    _write_service_logs(rng, folder)
    _write_landing_lines(rng, folder)
    _write_models(spark, folder)
    return folder
