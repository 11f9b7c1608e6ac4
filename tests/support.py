"""Helpers for building small inputs and comparing results."""

import io
import math
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path
from typing import Self

import duckdb
from pyspark.sql import DataFrame, Row, SparkSession

from cupel.frames import as_schema, create_local_df
from cupel.plans.bronze import ingest
from cupel.plans.discovery import IngestJob
from cupel.retail import settings
from cupel.sources.settings import TableSettings
from cupel.workspace import Workspace

SALES_LINE_SCHEMA = """
    product_key bigint, order_date_key bigint, customer_key bigint, sales_order_number string,
    order_quantity int, sales_amount decimal(19,4), total_product_cost decimal(19,4)
"""
_DUCKDB_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence] = ()
) -> DataFrame:
    columns = as_schema(schema).fieldNames()
    return create_local_df(
        spark, [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def make_star_schema(
    spark: SparkSession, internet_sales: Sequence, trade: Sequence = ()
) -> dict[str, DataFrame]:
    """Build a star schema with two products and sequential date keys (1 is 2024-01-01).

    Rows in ``internet_sales`` and ``trade`` (reseller sales) must match ``SALES_LINE_SCHEMA``.
    """
    dates_by_key = {key: date(2023, 12, 31) + timedelta(key) for key in range(1, 400)}
    return {
        "fact_internet_sales": make_df(spark, SALES_LINE_SCHEMA, internet_sales),
        "fact_reseller_sales": make_df(spark, SALES_LINE_SCHEMA, trade),
        "dim_date": make_df(
            spark,
            "date_key bigint, full_date date, calendar_year int, month_number_of_year int",
            [(key, day, day.year, day.month) for key, day in dates_by_key.items()],
        ),
        "dim_product": make_df(
            spark,
            "product_key bigint, product_subcategory_key bigint",
            [(1, 1), (2, 2)],
        ),
        "dim_product_subcategory": make_df(
            spark, settings.SUBCATEGORY_SCHEMA, [(1, "Tents", 1), (2, "Stoves", 1)]
        ),
        "dim_product_category": make_df(
            spark, settings.CATEGORY_SCHEMA, [(1, "Camping")]
        ),
    }


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action, this is the final adaptive (AQE) plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


def write_files(root: Path, files: Mapping[str, str | bytes]) -> str:
    """Write each file under ``root``, byte for byte, and return the root path."""
    root.mkdir(parents=True, exist_ok=True)
    for rel_path, content in files.items():
        path = root / rel_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(root)


class LandingZone:
    """A landing folder to drop files into, and the bronze schema that they load into."""

    def __init__(self, workspace: Workspace, folder: Path):
        self.workspace = workspace
        self.folder = folder
        self.job = IngestJob(
            write_files(folder, {}), workspace.bronze, mode="load", method="batch"
        )

    def drop(self, files: Mapping[str, str | bytes]) -> Self:
        write_files(self.folder, files)
        return self

    def ingest(self, **job_overrides) -> dict[str, Row]:
        report_df = ingest(self.workspace.spark, replace(self.job, **job_overrides))
        return {row.table_name: row for row in report_df.collect()}

    def load(self, files: Mapping[str, str | bytes], **settings) -> DataFrame:
        """Write files under ``t/``, ingest them with ``settings`` and return the bronze table."""
        self.drop({f"t/{name}": content for name, content in files.items()})
        result = self.ingest(overrides={"t": TableSettings(**settings)})["t"]
        assert result.status == "OK", result.exception
        return self.table("t")

    def table(self, name: str) -> DataFrame:
        return self.workspace.read(f"{self.workspace.bronze}.{name}")


def run_duckdb_query(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run ``sql`` in DuckDB against the Parquet tables in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection.sql(sql)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, selecting only ``columns`` if given."""
    return sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows with nulls first, comparing floats last because they may differ slightly."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (v is not None, 0 if isinstance(v, float) else _to_sortable(v)) for v in row
        ]
        return exact_key, [v for v in row if isinstance(v, float)]

    return sorted(map(tuple, rows), key=sort_key)


def _to_sortable(value):
    return repr(value) if isinstance(value, dict | list | tuple) else value


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-11)
    return got == wanted


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the DuckDB result for ``sql``."""
    expected = run_duckdb_query(data_dir, sql)
    types = [str(data_type).lower() for data_type in expected.types]
    expected_dtypes = [
        (n, _DUCKDB_TYPES.get(t, t))
        for n, t in zip(expected.columns, types, strict=True)
    ]
    assert (
        result_df.dtypes == expected_dtypes
    ), f"{result_df.dtypes} != {expected_dtypes}"
    assert_same_rows(result_df.collect(), expected.fetchall())
