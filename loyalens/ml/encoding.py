"""Feature encoding: standardised numeric features and one-hot categories, fitted once and then frozen.

Categories are encoded with one lookup per column, so expressions stay small regardless of cardinality.
"""

import json
import math
import zlib
from collections.abc import Sequence
from itertools import groupby
from typing import Any, NamedTuple

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loyalens.functions.numeric import double_literal, quoted, sum_sql
from loyalens.runtime import collect_bounded, run_concurrently
from loyalens.schemas import CATEGORY_FEATURES, NUMERIC_FEATURES, struct_of

# Every category becomes a model input, so high-cardinality columns such as IDs or free text are rejected by default.
DEFAULT_MAX_CATEGORIES = 1_000_000

# Spark map lookups are linear scans, so a column's categories are hashed into buckets of about this size.
_CATEGORIES_PER_MAP = 16


class InputFeature(NamedTuple):
    """A model input: ``(source_column - center) / spread``, or a 0/1 exact-match indicator if ``category`` is set."""

    feature: str
    source_column: str
    category: str | None = None
    center: float | None = None
    spread: float | None = None

    def scaled_sql(self) -> str:
        source = quoted(self.source_column)
        return f"((double({source}) - {double_literal(self.center)}) / {double_literal(self.spread)})"


def array_literal_sql(value: Any, data_type: str) -> str:
    """Return SQL for a list of any length that constant-folds to one literal. Hex encoding avoids string escaping."""
    return f"from_json(string(X'{json.dumps(value).encode().hex()}'), '{data_type}')"


class _FeatureGroup(NamedTuple):
    """The inputs derived from one column, starting at index ``first``: a scaled value or its one-hot indicators."""

    first: int
    inputs: list[InputFeature]

    @property
    def is_numeric(self) -> bool:
        return self.inputs[0].category is None

    def look_up(self, values: Sequence[float], data_type: str, default: float) -> str:
        """Return SQL that maps a category to its entry in ``values``, or ``default`` if unseen. Nulls stay null."""
        source = quoted(self.inputs[0].source_column)
        buckets = [{} for _ in range(math.ceil(len(self.inputs) / _CATEGORIES_PER_MAP))]
        for feature, value in zip(self.inputs, values):
            buckets[zlib.crc32(feature.category.encode()) % len(buckets)][
                feature.category
            ] = value
        bucket_idx = f"int(crc32({source}) % {len(buckets)})" if len(buckets) > 1 else 0
        lookup_sql = f"{array_literal_sql(buckets, f'array<map<string, {data_type}>>')}[{bucket_idx}][{source}]"
        return f"IF({source} IS NULL, NULL, nvl({lookup_sql}, {default}))"

    def place(self) -> str:
        """Return SQL for the category's index within the group. Unseen categories map to one past the last index."""
        return self.look_up(range(len(self.inputs)), "int", len(self.inputs))

    def dense(self) -> str:
        if self.is_numeric:
            return f"array({self.inputs[0].scaled_sql()})"
        size = len(self.inputs)
        padded_one_hot = array_literal_sql(
            [0] * size + [1] + [0] * size, "array<double>"
        )
        return f"nvl(slice({padded_one_hot}, {size + 1} - {self.place()}, {size}), array_repeat(double(NULL), {size}))"

    def sparse(self) -> tuple[str, str]:
        if self.is_numeric:
            return str(self.first), self.inputs[0].scaled_sql()
        index_sql, size = self.place(), len(self.inputs)
        return (
            f"{self.first} + least({index_sql}, {size - 1})",
            f"double({index_sql} < {size})",
        )


def _group_by_source_column(inputs: Sequence[InputFeature]) -> list[_FeatureGroup]:
    groups = groupby(
        range(len(inputs)),
        lambda i: i if inputs[i].category is None else inputs[i].source_column,
    )
    return [
        _FeatureGroup(indices[0], [inputs[i] for i in indices])
        for indices in (list(group) for _, group in groups)
    ]


def scaling_stats(columns: Sequence[str] = NUMERIC_FEATURES) -> Column:
    """Return the aggregate for ``build_scaled_inputs``, so callers can compute other statistics in the same scan."""
    stat_exprs = [
        f"IF(min({name}) < max({name}), array(avg({name}), stddev_pop({name})), array(min({name}), 1D))"
        for name in map(quoted, columns)
    ]
    return F.expr(f"array({', '.join(stat_exprs)})")


def build_scaled_inputs(
    stats: Sequence[Sequence[float]], columns: Sequence[str] = NUMERIC_FEATURES
) -> list[InputFeature]:
    if any(center is None for center, _ in stats):
        raise ValueError("There are no usable rows to learn from.")
    return [
        InputFeature(f"num__{name}", name, None, *column_stats)
        for name, column_stats in zip(columns, stats)
    ]


def fit_scaling(
    df: DataFrame, columns: Sequence[str] = NUMERIC_FEATURES
) -> list[InputFeature]:
    """Fit standard scaling on finite columns, using the mean and population standard deviation (1 if constant)."""
    return build_scaled_inputs(df.agg(scaling_stats(columns)).first()[0], columns)


def fit_one_hot_encoding(
    df: DataFrame,
    columns: Sequence[str] = CATEGORY_FEATURES,
    max_categories: int = DEFAULT_MAX_CATEGORIES,
) -> list[InputFeature]:
    """Return one indicator per distinct value of each column, sorted by code point. Unseen values encode as zeros."""
    distinct_df = df.unpivot([], list(columns), "name", "value").dropna().distinct()
    categories = sorted(
        collect_bounded(
            distinct_df, max_categories, f"distinct values in {', '.join(columns)}"
        )
    )
    return [
        InputFeature(f"cat__{name}_{value}", name, value)
        for name in columns
        for source, value in categories
        if source == name
    ]


def fit_inputs(
    df: DataFrame, max_categories: int = DEFAULT_MAX_CATEGORIES
) -> list[InputFeature]:
    """Fit the inputs of a churn or revenue model on complete rows: numeric features first, then one-hot indicators."""
    scaled, indicators = run_concurrently(
        df.sparkSession,
        lambda: fit_scaling(df),
        lambda: fit_one_hot_encoding(df, max_categories=max_categories),
    )
    return scaled + indicators


def encode_dense(inputs: Sequence[InputFeature]) -> Column:
    """Encode a row's inputs as an array of doubles."""
    return F.expr(
        f"concat({', '.join(group.dense() for group in _group_by_source_column(inputs))})"
    )


def encode_sparse(inputs: Sequence[InputFeature]) -> list[Column]:
    """Encode a row's inputs as index and value arrays, with one entry per source column. All other inputs are 0."""
    entries = [group.sparse() for group in _group_by_source_column(inputs)]
    return [F.expr(f"array({', '.join(exprs)})") for exprs in zip(*entries)]


def encode_vector(inputs: Sequence[InputFeature]) -> Column:
    """Encode a complete row's inputs as an MLlib vector, using a sparse vector if most entries are 0."""
    if len(inputs) <= 4 * len(_group_by_source_column(inputs)):
        return array_to_vector(encode_dense(inputs))
    indices, values = encode_sparse(inputs)
    # No built-in function creates a sparse vector, but from_json accepts its serialized form.
    udt_fields = {
        "type": F.lit(0),
        "size": F.lit(len(inputs)),
        "indices": indices,
        "values": values,
    }
    vector = F.struct(*[value.alias(name) for name, value in udt_fields.items()]).alias(
        "vector"
    )
    return F.from_json(F.to_json(F.struct(vector)), struct_of(vector=VectorUDT()))[
        "vector"
    ]


def weighted_sum(inputs: Sequence[InputFeature], weights: Sequence[float]) -> Column:
    terms = [
        (
            f"{double_literal(weights[group.first])} * {group.inputs[0].scaled_sql()}"
            if group.is_numeric
            else group.look_up(weights[group.first :], "double", 0)
        )
        for group in _group_by_source_column(inputs)
    ]
    return F.expr(sum_sql(terms))


def collect_feature_matrix(
    sample_df: DataFrame, inputs: Sequence[InputFeature], max_rows: int
) -> np.ndarray:
    """Collect the encoded inputs of a sample of at most ``max_rows`` rows to the driver.

    Collecting through an aggregate merges a top-N on an executor instead of fetching partial results from
    every task.
    """
    (collected_rows,) = (
        sample_df.limit(max_rows + 1).agg(F.collect_list(encode_dense(inputs))).first()
    )
    if len(collected_rows) > max_rows:
        raise ValueError(f"Too many sampled rows: the limit is {max_rows}.")
    return np.array(collected_rows, float).reshape(-1, len(inputs))


def feature_name(inputs: Sequence[InputFeature], index_col: str = "input_no") -> Column:
    return F.expr(
        f"{array_literal_sql([feature.feature for feature in inputs], 'array<string>')}[{index_col}] AS feature"
    )


def encode_wide(
    df: DataFrame, inputs: Sequence[InputFeature], keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``keep_cols`` and one column per scaled input, named after its source column."""
    return df.selectExpr(
        *keep_cols,
        *[
            f"{feature.scaled_sql()} AS {quoted(feature.source_column)}"
            for feature in inputs
        ],
    )


def encode_long(
    df: DataFrame, inputs: Sequence[InputFeature], keep_cols: Sequence[str]
) -> DataFrame:
    """Explode to one row per input, including zeros, with ``keep_cols``, ``input_no``, ``feature`` and ``value``."""
    exploded_df = df.select(
        *keep_cols, F.posexplode(encode_dense(inputs)).alias("input_no", "value")
    )
    return exploded_df.select(*keep_cols, "input_no", feature_name(inputs), "value")
