"""DuckDB reference queries for independently validating :mod:`cupel.retail.gold`."""

from cupel.retail.silver_sql import LATEST_RESELLER_LINES, LATEST_WEB_LINES, PAYLOADS

_LINE_COLUMNS = """
    product_key, order_date_key, sales_order_number, order_quantity, sales_amount,
    total_product_cost, discount_pct, _ingest_ts
"""
_MEASURES = """
    sum(sales_amount)::DOUBLE AS revenue,
    sum(order_quantity)::BIGINT AS units,
    count(DISTINCT sales_order_number) AS orders,
    sum(sales_amount - total_product_cost)::DOUBLE AS gross_margin,
    sum(sales_amount)::DOUBLE / nullif(count(DISTINCT sales_order_number), 0) AS avg_order_value
"""
_GRAIN = "yyyymm, channel, product_category, product_subcategory"


def union_channels_sql(web_source: str, reseller_source: str) -> str:
    return f"""
    SELECT 'Internet' AS channel, {_LINE_COLUMNS} FROM {web_source}
    UNION ALL SELECT 'Reseller', {_LINE_COLUMNS} FROM {reseller_source}
    """


def enrich_lines_sql(lines_query: str) -> str:
    return f"""
    SELECT
        line.*,
        calendar_year,
        month_number_of_year,
        calendar_year || lpad(month_number_of_year::VARCHAR, 2, '0') AS yyyymm,
        english_product_category_name AS product_category,
        english_product_subcategory_name AS product_subcategory
    FROM ({lines_query}) AS line
    LEFT JOIN dim_date ON order_date_key = date_key
    LEFT JOIN dim_product USING (product_key)
    LEFT JOIN dim_product_subcategory USING (product_subcategory_key)
    LEFT JOIN dim_product_category USING (product_category_key)
    """


def monthly_sales_sql(lines_query: str, condition: str = "true") -> str:
    return f"SELECT {_GRAIN}, {_MEASURES} FROM ({enrich_lines_sql(lines_query)}) WHERE {condition} GROUP BY ALL"


_ALL_LINES = union_channels_sql("fact_internet_sales", "fact_reseller_sales")

MONTHLY_SALES = monthly_sales_sql(_ALL_LINES)

CLEANED_MONTHLY_SALES = monthly_sales_sql(
    union_channels_sql(f"({LATEST_WEB_LINES})", f"({LATEST_RESELLER_LINES})")
)

SALES_LINES = f"""
SELECT {_GRAIN}, sales_amount, order_quantity, sales_order_number, total_product_cost
FROM ({enrich_lines_sql(_ALL_LINES)})
"""

REFRESHED_MONTHLY_SALES = f"""
SELECT
    {_GRAIN},
    {_MEASURES},
    max(max(_ingest_ts)) OVER (PARTITION BY channel, yyyymm) >= TIMESTAMP '2024-12-01' AS refreshed
FROM ({enrich_lines_sql(_ALL_LINES)})
GROUP BY {_GRAIN}
"""

MONTHLY_SALES_CHANGES = f"""
WITH earlier AS ({monthly_sales_sql(_ALL_LINES, "_ingest_ts < TIMESTAMP '2024-07-01'")}),
later AS ({MONTHLY_SALES}),
differing AS (
    SELECT *, false AS is_later FROM (FROM earlier EXCEPT FROM later)
    UNION ALL SELECT *, true FROM (FROM later EXCEPT FROM earlier)
)
SELECT
    * EXCLUDE (is_later),
    CASE
        WHEN count(*) OVER (PARTITION BY {_GRAIN}) = 1 THEN 'insert'
        WHEN is_later THEN 'update_postimage'
        ELSE 'update_preimage'
    END AS _change_type
FROM differing
"""

TOP_GOLD_ROWS = f"""
SELECT
    row_number() OVER (
        ORDER BY yyyymm DESC NULLS LAST, revenue DESC NULLS LAST, channel,
            product_category NULLS LAST, product_subcategory NULLS LAST
    )::INT AS row_no,
    *
FROM ({MONTHLY_SALES})
QUALIFY row_no <= 10
"""

SALES_ROLLUP = f"""
SELECT
    CASE grouping(yyyymm, channel, product_category)
        WHEN 0 THEN 'category' WHEN 1 THEN 'channel' WHEN 3 THEN 'month' ELSE 'total'
    END AS grain,
    yyyymm, channel, product_category, {_MEASURES}
FROM ({enrich_lines_sql(_ALL_LINES)})
GROUP BY ROLLUP (yyyymm, channel, product_category)
"""

EXACT_ORDERS_BY_YEAR = f"""
SELECT
    CASE grouping(calendar_year, channel, product_category)
        WHEN 0 THEN 'category' WHEN 1 THEN 'channel' WHEN 3 THEN 'year' ELSE 'total'
    END AS grain,
    calendar_year, channel, product_category,
    count(*) AS line_count,
    count(DISTINCT sales_order_number) AS orders
FROM ({enrich_lines_sql(_ALL_LINES)})
GROUP BY ROLLUP (calendar_year, channel, product_category)
"""

REVENUE_TREND = f"""
WITH months AS (
    SELECT
        channel, yyyymm, calendar_year, calendar_year * 12 + month_number_of_year AS month_no,
        coalesce(sum(sales_amount), 0) AS revenue
    FROM ({enrich_lines_sql(_ALL_LINES)})
    WHERE yyyymm IS NOT NULL
    GROUP BY ALL
)
SELECT
    this.channel,
    this.yyyymm,
    this.revenue::DOUBLE AS revenue,
    month_ago.revenue::DOUBLE AS prior_month_revenue,
    year_ago.revenue::DOUBLE AS prior_year_revenue,
    sum(this.revenue) OVER (
        PARTITION BY this.channel, this.calendar_year ORDER BY this.month_no
    )::DOUBLE AS year_to_date_revenue,
    this.revenue::DOUBLE / nullif(year_ago.revenue, 0)::DOUBLE - 1 AS yearly_growth
FROM months AS this
LEFT JOIN months AS month_ago
    ON month_ago.channel = this.channel AND month_ago.month_no = this.month_no - 1
LEFT JOIN months AS year_ago
    ON year_ago.channel = this.channel AND year_ago.month_no = this.month_no - 12
"""

PROMOTION_LIFT = f"""
SELECT
    channel, product_category, product_subcategory,
    count(*) FILTER (discount_pct > 0) AS promoted_lines,
    count(*) FILTER (discount_pct <= 0) AS base_lines,
    avg(order_quantity) FILTER (discount_pct > 0) AS promoted_mean_units,
    avg(order_quantity) FILTER (discount_pct <= 0) AS base_mean_units,
    promoted_mean_units / nullif(base_mean_units, 0) - 1 AS lift
FROM ({enrich_lines_sql(_ALL_LINES)})
WHERE order_quantity IS NOT NULL AND discount_pct IS NOT NULL
GROUP BY channel, product_category, product_subcategory
"""


def _changed_latest_records_sql(fact_table: str, latest_query: str) -> str:
    """Build SQL for the symmetric difference of the latest payloads per key, mid-2024 vs. final."""
    cutoff_query = latest_query.replace(
        fact_table, f"(FROM {fact_table} WHERE _ingest_ts < TIMESTAMP '2024-07-01')"
    )
    before, after = (
        f"(SELECT {PAYLOADS[fact_table]} FROM ({query}))"
        for query in (cutoff_query, latest_query)
    )
    diff_query = f"({before} EXCEPT {after}) UNION ALL ({after} EXCEPT {before})"
    return f"(SELECT *, NULL AS _ingest_ts FROM ({diff_query}))"


_CHANGED_LINES = union_channels_sql(
    _changed_latest_records_sql("fact_internet_sales", LATEST_WEB_LINES),
    _changed_latest_records_sql("fact_reseller_sales", LATEST_RESELLER_LINES),
)

RESTATED_MONTHLY_SALES = f"""
SELECT *, EXISTS (
    FROM ({enrich_lines_sql(_CHANGED_LINES)}) AS changed
    WHERE changed.channel = gold.channel AND changed.yyyymm IS NOT DISTINCT FROM gold.yyyymm
) AS refreshed
FROM ({CLEANED_MONTHLY_SALES}) AS gold
"""
