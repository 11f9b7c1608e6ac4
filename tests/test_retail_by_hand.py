"""Test retail jobs against hand-computed results on small inputs with ties, nulls and edge cases.

All contact details and file contents are synthetic.
"""

import os
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cupel.retail import customers, discovery, gold, quality, silver
from tests.support import collect_tuples

JAN, FEB, MAR = (datetime(2024, month, 1) for month in (1, 2, 3))
DAYS = {
    1: date(2023, 12, 31),
    2: date(2024, 2, 1),
    3: date(2024, 12, 31),
    4: date(2025, 1, 1),
}
DEFAULT_TABLES = {
    "dim_date": (
        "date_key full_date calendar_year month_number_of_year",
        [
            (-1, None, None, None),
            *((key, day, day.year, day.month) for key, day in DAYS.items()),
        ],
    ),
    "dim_product": ("product_key product_subcategory_key", [(1, 1), (2, 2), (3, None)]),
    "dim_product_subcategory": (
        "product_subcategory_key english_product_subcategory_name product_category_key",
        [(1, "Tents", 1), (2, "Stoves", 9)],
    ),
    "dim_product_category": (
        "product_category_key english_product_category_name",
        [(1, "Camp")],
    ),
    "dim_geography": (
        "geography_key country_name state_province_name",
        [(1, "Peru", "Lima"), (2, "Peru", None)],
    ),
    **dict.fromkeys(
        ["fact_internet_sales", "fact_reseller_sales", "dim_customer"], ("", [])
    ),
    "stock_counts": ("", []),
}


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on tables given as (column names, rows). Unspecified data columns are null."""

    def run_job(job, **overrides):
        for name, (columns, rows) in (DEFAULT_TABLES | overrides).items():
            schema = pq.read_schema(
                Path(os.environ["TEST_DATA_DIR"], "sf0.001", f"{name}.parquet")
            )
            records = [
                {"_ingest_ts": JAN} | dict(zip(columns.split(), row)) for row in rows
            ]
            pq.write_table(
                pa.Table.from_pylist(records, schema), tmp_path / f"{name}.parquet"
            )
        return collect_tuples(job(spark, str(tmp_path)))

    return run_job


def test_customer_summary(run):
    columns = (
        "customer_key sales_order_number order_date_key order_quantity sales_amount"
    )
    lines = [
        (1, "A", 2, 3, 10),
        (1, "A", 2, 3, 10),
        (1, "a", 99, -1, None),
        (None, *[None] * 4),
    ]
    assert run(customers.customer_summary, fact_internet_sales=(columns, lines)) == [
        (None, None, None, 0, None, None, None),
        (1, 20, 5, 2, None, 2, 99),
    ]


def test_cohort_retention(run):
    lines = [
        (1, 1),
        (1, 1),
        (1, 2),
        (2, 1),
        (2, -1),
        (3, 2),
        (3, 4),
        (None, 1),
        (4, 99),
    ]
    sales = "customer_key order_date_key", lines
    assert run(customers.cohort_retention, fact_internet_sales=sales) == [
        ("202312", 0, 2, 2, 1.0),
        ("202312", 2, 1, 2, 0.5),
        ("202402", 0, 1, 1, 1.0),
        ("202402", 11, 1, 1, 1.0),
    ]


def test_rfm_scores(run):
    lines = [
        (1, 3, "A", 5),
        (1, 1, "B", 5),
        (2, 3, "C", 7),
        (3, 2, None, None),
        (4, 1, "D", -2),
    ]
    lines += [(4, 4, "too late", 100), (5, 4, "E", 1), (None, 3, "F", 1)]
    sales = "customer_key order_date_key sales_order_number sales_amount", lines
    assert run(customers.rfm_scores, fact_internet_sales=sales) == [
        (1, 1, 2, 10, 3, 4, 4),
        (2, 1, 1, 7, 3, 2, 3),
        (3, 335, 0, 0, 2, 1, 2),
        (4, 367, 1, -2, 1, 2, 1),
    ]


def test_ltv_by_geography(run):
    lines = [
        (1, "A", 1),
        (1, "B", 1),
        (2, "C", 3),
        (2, "C", 3),
        (3, None, None),
        (4, "D", 100),
    ]
    history = [
        (1, 2, JAN),
        (1, 1, FEB),
        (2, None, FEB),
        (2, 1, FEB),
        (3, 1, JAN),
        (4, 1, JAN),
    ]
    assert run(
        customers.ltv_by_geography,
        fact_internet_sales=(
            "customer_key sales_order_number sales_amount",
            [*lines, (5, "E", 8), (6, "F", 9), (None, "G", 1)],
        ),
        dim_customer=(
            "customer_key geography_key _ingest_ts",
            [*history, (5, 1, JAN), (5, 2, JAN)],
        ),
    ) == [
        (None, None, 1, 0, 9, 9, 9),
        ("Peru", None, 1, 0, 8, 8, 8),
        ("Peru", "Lima", 4, 1, 108, 27, 4),
    ]


def test_customer_duplicate_groups(run):
    linked = [
        (3, " A@x.test ", None),
        (1, "a@x.test", "555-0100"),
        (2, "none", "(555) 0100"),
    ]
    unlinked = [(4, "none", "123456"), (5, None, "123456"), (None, "a@x.test", None)]
    at_limit, over_limit = (
        [(key, f"{n}@x.test", None) for key in range(10 * n, 11 * n)] for n in (5, 6)
    )
    accounts = (
        "customer_key email_address phone",
        linked + unlinked + at_limit * 2 + over_limit,
    )
    assert run(customers.customer_duplicate_groups, dim_customer=accounts) == [
        *[(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)],
        *((key, 50, 5) for key in range(50, 55)),
        *((key, key, 1) for key in range(60, 66)),
    ]


def test_promo_lift(run):
    columns = "product_key order_quantity discount_pct"
    internet = [
        (1, 4, 10),
        (1, 2, 1),
        (1, 3, 0),
        (1, 1, -5),
        (1, None, 10),
        (1, 50, None),
        (9, 1, 5),
    ]
    reseller = [(2, 1, 0), (2, -1, 0), (2, 7, 20)]
    facts = {
        "fact_internet_sales": (columns, internet),
        "fact_reseller_sales": (columns, reseller),
    }
    assert run(gold.promo_lift, **facts) == [
        ("Internet", None, None, 1, 0, 1, None, None),
        ("Internet", "Camp", "Tents", 2, 2, 3, 2, 0.5),
        ("Reseller", None, "Stoves", 1, 2, 7, 0, None),
    ]


def test_top_sales_preview(run):
    columns = "order_date_key product_key sales_amount"
    internet = [
        (4, 1, 5),
        (4, 2, 5),
        (4, 3, 5),
        (3, 1, 90),
        (3, 2, 80),
        (3, 3, 70),
        (-1, 1, 999),
    ]
    reseller = [(4, 1, 5), (4, 2, 6), (4, 3, None), (3, 1, 60), (3, 2, 50)]
    facts = {
        "fact_internet_sales": (columns, internet),
        "fact_reseller_sales": (columns, reseller),
    }
    assert [(*row[:3], *row[4:6]) for row in run(gold.top_sales_preview, **facts)] == [
        (1, "202501", "Reseller", "Stoves", 6),
        (2, "202501", "Internet", "Tents", 5),
        (3, "202501", "Internet", "Stoves", 5),
        (4, "202501", "Internet", None, 5),
        (5, "202501", "Reseller", "Tents", 5),
        (6, "202501", "Reseller", None, None),
        (7, "202412", "Internet", "Tents", 90),
        (8, "202412", "Internet", "Stoves", 80),
        (9, "202412", "Internet", None, 70),
        (10, "202412", "Reseller", "Tents", 60),
    ]


def test_layer_reconciliation(run):
    lines = [("A", 1, 1, JAN), ("A", 1, 1, MAR), ("A", 1, 20, FEB)]
    lines += [("B", 1, 300, JAN), ("B", 1, None, JAN), *[("C", None, 4000, JAN)] * 2]
    columns = "sales_order_number sales_order_line_number sales_amount _ingest_ts"
    reseller = columns, lines + [(None, None, None, JAN)] * 2
    assert run(silver.layer_reconciliation, fact_reseller_sales=reseller) == [
        ("Reseller", "blank", 2, 0),
        ("Reseller", "copy", 2, 4001),
        ("Reseller", "kept", 2, 301),
        ("Reseller", "null_key", 1, 4000),
        ("Reseller", "superseded", 2, 20),
    ]


def test_star_integrity(run):
    actual = run(
        quality.star_integrity,
        fact_internet_sales=(
            "customer_key",
            [(1,), (1,), (2,), (8,), (8,), (9,), (None,)],
        ),
        dim_customer=(
            "customer_key geography_key",
            [(1, 1), (1, 1), (1, 7), (2, None), (None, 2)],
        ),
    )
    assert actual == [
        ("dim_customer", "geography_key", 5, 1, 1, 1, 0),
        ("dim_product", "product_subcategory_key", 3, 1, 0, 0, 0),
        ("dim_product_subcategory", "product_category_key", 2, 0, 1, 1, 0),
        ("fact_internet_sales", "customer_key", 7, 1, 3, 2, 2),
        ("fact_internet_sales", "order_date_key", 7, 7, 0, 0, 0),
        ("fact_internet_sales", "product_key", 7, 7, 0, 0, 0),
        ("fact_reseller_sales", "order_date_key", 0, 0, 0, 0, 0),
        ("fact_reseller_sales", "product_key", 0, 0, 0, 0, 0),
    ]


def test_candidate_keys(run):
    lines = [
        (1, 1, True),
        (1, 1, True),
        (1, 2, None),
        (None, 3, True),
        (None, None, None),
    ]
    reseller = "product_key reseller_key paid", lines
    actual = run(quality.candidate_keys, fact_reseller_sales=reseller)
    assert [row[1:] for row in actual if row[0] == "fact_reseller_sales"] == [
        ("order_date_key", False, 3, 3, 0, 3, False),
        ("paid", False, 3, 1, 1, 2, False),
        ("product_key", True, 3, 1, 1, 2, False),
        ("reseller_key", False, 3, 0, 3, 0, True),
    ]


def test_header_drift_report(run):
    files = [("t/2.csv", JAN, "b,a,z,c\n"), ("t/1.csv", JAN, "a,b,d\n1,2,3")]
    files += [
        ("T!/3.CSV", MAR, "A,B,D\r\n"),
        ("t/4.csv", FEB, "a,d"),
        ("t/_5.csv", JAN, "x"),
    ]
    assert run(
        discovery.header_drift_report, landing_files=("rel_path landed_at body", files)
    ) == [
        ("t", "a,b,d", 2, JAN, MAR, "", "", False),
        ("t", "a,d", 1, FEB, FEB, "", "b", False),
        ("t", "b,a,z,c", 1, JAN, JAN, "c,z", "d", True),
    ]


def test_infer_csv_schemas(run):
    first = "n,big,day,at,no,flag,void\n007,1,2024-02-29,2024-01-01,2024-01-01,TRUE,\n"
    second = (
        "AT,N,big,no\n2024-01-01 23:59:59,-1,9223372036854775808,2023-02-29,surplus\n"
    )
    files = [
        ("t/a.csv", JAN, first),
        ("t/b.csv", JAN, second),
        ("-.csv", JAN, "n\n 1\n"),
    ]
    assert run(
        discovery.infer_csv_schemas, landing_files=("rel_path landed_at body", files)
    ) == [
        ("", "n", "string", 1),
        ("t", "at", "timestamp", 2),
        ("t", "big", "double", 2),
        ("t", "day", "date", 1),
        ("t", "flag", "boolean", 1),
        ("t", "n", "bigint", 2),
        ("t", "no", "string", 2),
        ("t", "void", "string", 0),
    ]


def test_infer_json_schemas(run):
    json_lines = '{"n":1,"x":1,"q":"1","At":{"ok":true},"gone":null}\n{"n":"cut\n{"n":2},"x":"late"\n'
    json_array = (
        '[{"N": 2, "x": 1.0, "at": {"OK": false}, "tags": [1, null, "a"], "none": []}]'
    )
    files = [("t/a.json", JAN, json_lines), ("t/b.json", JAN, json_array)]
    assert run(
        discovery.infer_json_schemas, landing_files=("rel_path landed_at body", files)
    ) == [
        ("t", "at.ok", "boolean", 2),
        ("t", "n", "bigint", 2),
        ("t", "q", "string", 1),
        ("t", "tags[]", "string", 2),
        ("t", "x", "double", 2),
    ]
