"""Small made-up tables that several test modules share. The reporting instant is 2026-09-30 23:59:59."""

from datetime import date

import numpy as np

from loyalens.ml.encoding import InputFeature
from loyalens.ml.model import Model
from loyalens.ml.trees import Tree
from loyalens.schemas import (
    CUSTOMERS,
    EVENTS,
    MODELING_TABLE,
    NUMERIC_FEATURES,
    TRANSACTIONS,
)
from tests.support import INF, NAN, append_rows

CLEAN_CUSTOMERS = [
    (customer_id, "2026-01-01", "pro", "east", 7) for customer_id in (1, 2, 3)
]

# All records belong to customer 1, and most fall on a lookback window boundary.
CLEAN_EVENTS = [
    (1, 1, "2026-09-28 12:00:00", "login"),
    (2, 1, "2026-09-25 08:00:00", "feature_use"),
    (3, 1, "2026-09-23 00:00:00", "feature_use"),
    (4, 1, "2026-09-22 23:59:59", "search"),
    (5, 1, "2026-09-16 00:00:00", "login"),
    (6, 1, "2026-09-15 23:59:59", "login"),
    (7, 1, "2026-08-31 00:00:00", "support"),
    (8, 1, "2026-07-02 00:00:00", "support"),
    (9, 1, "2026-07-01 23:59:59", "support"),
]
CLEAN_TRANSACTIONS = [
    (1, 1, "2026-09-01 00:00:00", "10.00"),
    (2, 1, "2026-08-31 00:00:00", "20.00"),
    (3, 1, "2026-07-02 00:00:00", "30.00"),
    (4, 1, "2026-07-01 00:00:00", "40.00"),
]
LABELLED_ROWS = [
    (customer_id, 1, 1, 1.0, 0.5, 0.0, 1, "pro", "east", customer_id % 2, 9.5)
    for customer_id in (1, 2, 77)
]

_CUSTOMER_ATTRIBUTES = (date(2026, 1, 1), "pro", "east", 272)
EXPECTED_MART = [
    (
        1,
        *_CUSTOMER_ATTRIBUTES,
        2,
        7,
        3,
        2,
        4,
        2,
        0.5,
        30.0,
        60.0,
        3,
        20.0,
        1,
        9.5,
        0.65 * 7 / 15 + 0.35,
    ),
    (2, *_CUSTOMER_ATTRIBUTES, 90, 0, 0, 0, 0, 0, 0.0, 0.0, 0.0, 0, 0.0, 0, 9.5, 0.0),
]

# These records must not affect any feature in the mart.
DIRTY_CUSTOMERS = [
    (1, "2026-01-01", "pro", "east", 7),
    (1, "2026-01-01", None, "a", 1),
    (2, None, "a", "a", 1),
]
DIRTY_EVENTS = [
    *CLEAN_EVENTS[:2],
    (10, 77, "2026-09-29 00:00:00", "login"),
    (10, 77, "2026-09-29 00:00:00", "login"),
    (11, None, "2026-10-01 00:00:00", "login"),
    (12, 1, "2026-09-30 23:59:59.5", "export"),
    (13, 1, None, "invite"),
]
DIRTY_TRANSACTIONS = [
    CLEAN_TRANSACTIONS[0],
    (5, 1, "2026-09-10 00:00:00", "-5.00"),
    (6, 88, "2026-11-01 00:00:00", "-1.00"),
    (7, 1, None, "99.00"),
]


def write_raw_tables(data_dir: str, dirty: bool = False) -> str:
    append_rows(data_dir, CUSTOMERS, CLEAN_CUSTOMERS + DIRTY_CUSTOMERS * dirty)
    append_rows(data_dir, EVENTS, CLEAN_EVENTS + DIRTY_EVENTS * dirty)
    append_rows(data_dir, TRANSACTIONS, CLEAN_TRANSACTIONS + DIRTY_TRANSACTIONS * dirty)
    append_rows(data_dir, MODELING_TABLE, LABELLED_ROWS)
    return data_dir


def make_landing_lines(
    feed: str, data_lines: list[str], first_line_id: int = 0, suffix: str = "a.csv"
) -> list[tuple]:
    """Build ``landing_lines`` rows for one delivered file with a header and the given data lines."""
    lines = ["header", *data_lines]
    return [
        (first_line_id + i, feed, f"{feed}_{suffix}", i + 1, line)
        for i, line in enumerate(lines)
    ]


def make_synthetic_customers(num_rows: int, seed: int = 0) -> list[tuple]:
    """Generate complete modeling table rows in which both labels are noisy functions of the features."""
    rng = np.random.default_rng(seed)
    rows = []
    for customer_id in range(num_rows):
        engagement = rng.random()
        recency = int(rng.integers(60))
        spend = rng.gamma(2, 20)
        plan = rng.choice(["free", "pro", 'it\'s \\ "odd"'], p=[0.6, 0.37, 0.03]).item()
        churned = rng.random() < 1 / (
            1 + np.exp(1 - 0.06 * recency + 4 * engagement - (plan == "free"))
        )
        revenue = spend * (0.5 + engagement) + 10 * (plan == "pro") + rng.normal(0, 5)
        numeric_values = (
            recency,
            int(rng.poisson(12 * engagement)),
            spend,
            engagement,
            rng.normal(0, 0.3),
        )
        region = rng.choice(["east", "East", "", "île"]).item()
        rows.append(
            (
                customer_id,
                *numeric_values,
                int(rng.integers(1500)),
                plan,
                region,
                int(churned),
                revenue,
            )
        )
    return rows


# Rows that must be excluded from churn and revenue training. Only the last is valid for segmentation.
INCOMPLETE_CUSTOMERS = [
    (-1, None, 1, 1.0, 0.5, 0.0, 1, "never", "seen", 1, 1e6),
    (-2, 1, 1, NAN, 0.5, 0.0, 1, "never", "seen", 1, 1e6),
    (-3, 1, 1, 1.0, 0.5, -INF, 1, "never", "seen", 1, 1e6),
    (-4, 1, 1, 1.0, 0.5, 0.0, 1, None, "seen", 1, 1e6),
]

RAW_INPUTS = [
    InputFeature(f"num__{name}", name, None, 0.0, 1.0) for name in NUMERIC_FEATURES
]
RAW_INPUTS_AND_PLAN = [*RAW_INPUTS, InputFeature("cat__plan_pro", "plan", "pro")]

# The log-odds are recency_days - 2, minus 1 for the pro plan.
CHURN_MODEL = Model(RAW_INPUTS_AND_PLAN, -2.0, [1.0, 0.0, 0.0, 0.0, 0.0, 0.0, -1.0])
# Predicts -4 when spend is at most 10, otherwise 21.
VALUE_MODEL = Model(
    RAW_INPUTS_AND_PLAN,
    1.0,
    trees=[
        Tree.from_nodes(
            [2, None, None],
            [10.0, None, None],
            [1, None, None],
            [2, None, None],
            [None, -5, 20],
        )
    ],
)
# Assigns segment 1 when recency exceeds 5 days.
SEGMENT_MODEL = Model(RAW_INPUTS[:1], centroids=[[0.0], [10.0]])


def random_tree(rng, width, max_depth, leaf_chance=0.2):
    """Build a random tree with integer thresholds, so values can equal them and path conditions can conflict."""
    nodes = []

    def build_subtree(remaining_depth):
        node_index = len(nodes)
        nodes.append((None, None, None, None, rng.normal()))
        if remaining_depth and rng.random() > leaf_chance:
            split = rng.integers(width), rng.integers(-1, 2)
            nodes[node_index] = (
                *split,
                build_subtree(remaining_depth - 1),
                build_subtree(remaining_depth - 1),
                None,
            )
        return node_index

    build_subtree(max_depth)
    return Tree.from_nodes(*zip(*nodes))


def request_body(**overrides: str | None) -> str:
    """Build a valid scoring request. Each override replaces a field with raw JSON text, or omits it if None."""
    fields = (
        dict.fromkeys(NUMERIC_FEATURES, "2")
        | {"plan": '"free"', "region": '"east"'}
        | overrides
    )
    return (
        "{"
        + ", ".join(
            f'"{name}": {value}' for name, value in fields.items() if value is not None
        )
        + "}"
    )
