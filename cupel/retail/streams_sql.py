"""DuckDB reference queries to independently verify :mod:`cupel.retail.streams`."""

from cupel.retail.silver_sql import LATEST_CUSTOMERS, PAYLOADS

DISTINCT_WEB_RECORDS = (
    f"SELECT DISTINCT {PAYLOADS['fact_internet_sales']} FROM fact_internet_sales"
)

MAX_EMISSIONS_PER_RESELLER_RECORD = f"""
SELECT
    {PAYLOADS["fact_reseller_sales"]},
    if(max(_ingest_ts) < min(_ingest_ts) + INTERVAL 30 DAY, 1, count(DISTINCT _ingest_ts))
        AS most_emissions
FROM fact_reseller_sales
GROUP BY ALL
"""

OPEN_CUSTOMERS = f"SELECT * FROM ({LATEST_CUSTOMERS}) WHERE is_closed IS NOT TRUE"

VALIDATION_RESULTS_BY_INGEST_DATE = """
SELECT
    _ingest_ts::DATE AS ingest_date,
    CASE
        WHEN sales_order_number IS NULL OR sales_order_line_number IS NULL THEN 'no_key'
        WHEN dim_date.date_key IS NULL THEN 'unknown_date'
        WHEN dim_product.product_key IS NULL THEN 'unknown_product'
        WHEN sales_amount IS NULL THEN 'no_amount'
        ELSE 'accepted'
    END AS verdict,
    count(*) AS row_count,
    sum(sales_amount)::DOUBLE AS sales_amount
FROM fact_internet_sales AS line
LEFT JOIN dim_date ON line.order_date_key = dim_date.date_key
LEFT JOIN dim_product ON line.product_key = dim_product.product_key
GROUP BY ALL
"""
