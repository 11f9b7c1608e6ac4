"""DuckDB reference queries that independently verify :mod:`cupel.retail.pipelines`."""

from cupel.retail import settings
from cupel.retail.gold_sql import monthly_sales_sql
from cupel.retail.landing_zone_sql import RECORDS, typed
from cupel.retail.silver_sql import LINE_KEY, format_columns


def _field_list_sql(source: str) -> str:
    return ", ".join(settings.field_names(settings.STAR_SOURCES[source].schema))


def _validated_records_sql(source: str, file_filter: str) -> str:
    cast_check = "(? IS NOT NULL OR texts[list_position(names, '?')] IS NULL)"
    return f"""
    SELECT *, ext = 'json' OR len(texts) = len(names) AND {format_columns(_field_list_sql(source), cast_check, " AND ")}
        AS is_good
    FROM (
        SELECT *, {typed(settings.STAR_SOURCES[source].schema)}
        FROM any_records
        WHERE source = '{source}' AND {file_filter}
    )
    """


def _bronze_sql(source: str, file_filter: str, dedupe_order: str) -> str:
    return f"""
    SELECT
        {_field_list_sql(source)}, first(rel_path ORDER BY {dedupe_order}) AS kept_path,
        min(first_run) AS stored_in
    FROM ({_validated_records_sql(source, file_filter)})
    WHERE is_good
    GROUP BY {_field_list_sql(source)}
    """


def _silver_sql(source: str, file_filter: str, dedupe_order: str) -> str:
    fields = _field_list_sql(source)
    key = LINE_KEY if source.startswith("Fact") else fields.split(",")[0]
    return f"""
    FROM ({_bronze_sql(source, file_filter, dedupe_order)})
    WHERE {format_columns(key, "? IS NOT NULL", " AND ")}
    QUALIFY row_number() OVER (
        PARTITION BY {key} ORDER BY kept_path DESC, {format_columns(fields, "? DESC NULLS LAST", ", ")}
    ) = 1
    """


def _gold_sql(file_filter: str, dedupe_order: str) -> str:
    sales_lines_sql = f"""
    SELECT *, 'Internet' AS channel FROM ({_silver_sql("FactInternetSales", file_filter, dedupe_order)})
    UNION ALL BY NAME
    SELECT *, 'Reseller' AS channel FROM ({_silver_sql("FactResellerSales", file_filter, dedupe_order)})
    """
    return f"""
    WITH dim_date AS ({_silver_sql("DimDate", file_filter, dedupe_order)}),
    dim_product AS ({_silver_sql("DimProduct", file_filter, dedupe_order)}),
    dim_product_subcategory AS ({_silver_sql("DimProductSubcategory", file_filter, dedupe_order)}),
    dim_product_category AS ({_silver_sql("DimProductCategory", file_filter, dedupe_order)})
    {monthly_sales_sql(sales_lines_sql)}
    """


def _gold_after_run_sql(run_no: int) -> str:
    return _gold_sql(f"first_run <= {run_no}", "first_run, rel_path")


_ALL_RECORDS_CTE = f"""
{RECORDS}, any_records AS MATERIALIZED (
    FROM csv_records UNION ALL BY NAME FROM json_records WHERE NOT broken
)
"""

MONTHLY_SALES_FROM_FILES = (
    f"{_ALL_RECORDS_CTE} SELECT * FROM ({_gold_sql('true', 'rel_path')})"
)

MONTHLY_TOTALS_BY_RUN = _ALL_RECORDS_CTE + " UNION ALL ".join(f"""
    SELECT
        {run_no} AS run_no,
        channel,
        yyyymm,
        count(*) AS gold_rows,
        sum(revenue::DECIMAL(29, 4))::DOUBLE AS revenue,
        sum(units)::BIGINT AS units,
        sum(gross_margin::DECIMAL(29, 4))::DOUBLE AS gross_margin
    FROM ({_gold_after_run_sql(run_no)})
    GROUP BY channel, yyyymm
    """ for run_no in (1, 2))


def _layer_counts_sql(source: str, run_no: int) -> str:
    file_filter = f"first_run <= {run_no}"
    return f"""
    SELECT
        {run_no} AS seen_run,
        '{source.lower()}' AS table_name,
        (SELECT count(*) FROM json_records WHERE source = '{source}' AND {file_filter} AND broken)
            + (SELECT count(*) FROM ({_validated_records_sql(source, file_filter)}) WHERE NOT is_good) AS bad_records,
        (SELECT count(*) FROM ({_bronze_sql(source, file_filter, "rel_path")})) AS bronze_rows,
        (SELECT count(*) FROM ({_silver_sql(source, file_filter, "rel_path")})) AS silver_rows
    WHERE EXISTS (FROM data_files WHERE source = '{source}' AND {file_filter})
    """


_LAYER_COUNTS = [
    _layer_counts_sql(name, run) for name in settings.STAR_SOURCES for run in (1, 2)
]
_GOLD_COUNTS = [
    f"""SELECT {run} AS seen_run, count(*) AS gold_rows,
    sum(revenue::DECIMAL(29, 4))::DOUBLE AS revenue FROM ({_gold_after_run_sql(run)})"""
    for run in (1, 2)
]

RUN_VALIDATION_COUNTS = f"""
{_ALL_RECORDS_CTE}, counts AS MATERIALIZED ({" UNION ALL ".join(_LAYER_COUNTS)}),
gold AS ({" UNION ALL ".join(_GOLD_COUNTS)}),
runs AS (
    SELECT
        run_no, seen_run, gold_rows, revenue,
        bool_or(bronze_rows = 0 OR run_no = 2 AND bad_records > 0) IS NOT TRUE AS cleans,
        cleans AND bool_or(silver_rows = 0) IS NOT TRUE AS builds
    FROM (VALUES (1, 1), (2, 2), (3, 2)) AS schedule (run_no, seen_run)
    JOIN gold USING (seen_run) LEFT JOIN counts USING (seen_run)
    GROUP BY run_no, seen_run, gold_rows, revenue
)
SELECT
    run_no, 'bronze' AS layer, table_name,
    if(bronze_rows = 0 OR run_no = 2 AND bad_records > 0, 'FAILED', 'OK') AS status,
    bad_records, bronze_rows AS table_rows, NULL::DOUBLE AS revenue
FROM runs JOIN counts USING (seen_run)
UNION ALL
SELECT
    run_no, 'silver', table_name, if(cleans, if(silver_rows = 0, 'FAILED', 'OK'), 'SKIPPED'), NULL,
    max(if(cleans, silver_rows, 0)) OVER (PARTITION BY table_name ORDER BY run_no), NULL
FROM runs JOIN counts USING (seen_run)
UNION ALL
SELECT
    run_no, 'gold', 'gold_sales_monthly', if(builds, if(gold_rows = 0, 'FAILED', 'OK'), 'SKIPPED'),
    NULL, coalesce(arg_max(gold_rows, run_no) FILTER (builds) OVER (ORDER BY run_no), 0),
    arg_max(revenue, run_no) FILTER (builds) OVER (ORDER BY run_no)
FROM runs
"""

_BRONZE_INSERTS = [
    f"""SELECT stored_in AS run_no, '{name.lower()}' AS table_name, 'insert' AS _change_type,
    {"sales_amount" if name.startswith("Fact") else "NULL"} AS amount
    FROM ({_bronze_sql(name, "true", "rel_path")})"""
    for name in settings.STAR_SOURCES
]

FEED_TOTALS_BY_RUN = f"""
{_ALL_RECORDS_CTE}, earlier AS MATERIALIZED ({_gold_after_run_sql(1)}),
later AS MATERIALIZED ({_gold_after_run_sql(2)}),
changes AS (
    {" UNION ALL ".join(_BRONZE_INSERTS)}
    UNION ALL
    SELECT 1, 'gold_sales_monthly', 'insert', revenue::DECIMAL(29, 4) FROM earlier
    UNION ALL
    SELECT 2, 'gold_sales_monthly', if(
        count(*) OVER (PARTITION BY yyyymm, channel, product_category, product_subcategory) = 1,
        alone, paired
    ), revenue::DECIMAL(29, 4)
    FROM (
        SELECT *, 'delete' AS alone, 'update_preimage' AS paired
        FROM (FROM earlier EXCEPT FROM later)
        UNION ALL SELECT *, 'insert', 'update_postimage' FROM (FROM later EXCEPT FROM earlier)
    )
)
SELECT run_no, table_name, _change_type, count(*) AS row_count, sum(amount)::DOUBLE AS amount
FROM changes
GROUP BY ALL
"""
