"""Helpers for building small test tables and comparing results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loyalens.schemas import Table

NAN, INF = math.nan, math.inf


def arrow_table(schema: StructType | Table | str, rows) -> pa.Table:
    """Convert tuples to an Arrow table. Dates, timestamps and amounts may be given as strings."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    fields = to_arrow_schema(schema.schema if isinstance(schema, Table) else schema)
    columns = list(zip(*rows)) or [[] for _ in fields]
    return pa.table(
        [pa.array(values).cast(field.type) for values, field in zip(columns, fields)],
        fields,
    )


def create_df(spark, schema, rows) -> DataFrame:
    table = arrow_table(schema, rows)
    return spark.createDataFrame(
        table, schema.schema if isinstance(schema, Table) else schema
    )


def append_rows(data_dir: str, table: Table, rows) -> None:
    """Append the rows to the table's directory as a new Parquet file."""
    table_dir = Path(data_dir, f"{table.name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    data = rows if isinstance(rows, pa.Table) else arrow_table(table, rows)
    pq.write_table(data, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with every Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "**" / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{source}'")
        return connection.sql(sql).to_arrow_table()


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*[column.to_pylist() for column in table.columns]))


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 1000
        )
    return actual == expected


def assert_rows_equal(actual, expected, tolerance: float = 1e-8) -> None:
    """Assert that two results contain the same rows in any order. Floats may differ by ``tolerance``."""
    actual, expected = (
        sorted(r if isinstance(r, list) else collect_tuples(r), key=_sort_key)
        for r in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, expected {len(expected)}: {actual[:10]}"
    for row, expected_row in zip(actual, expected):
        matches = len(row) == len(expected_row) and all(
            _values_match(a, b, tolerance) for a, b in zip(row, expected_row)
        )
        assert matches, f"got {row}, expected {expected_row}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the SQL result."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_rows_equal(actual, expected)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
