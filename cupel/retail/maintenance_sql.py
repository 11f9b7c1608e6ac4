"""DuckDB reference queries that independently verify :mod:`cupel.retail.maintenance`."""

from cupel.retail.silver_sql import latest_records_sql


def _open_customers_sql(cutoff: str) -> str:
    latest_sql = latest_records_sql(
        "dim_customer", "customer_key", f"_ingest_ts < TIMESTAMP '{cutoff}'"
    )
    return (
        f"SELECT * EXCLUDE (_ingest_ts) FROM ({latest_sql}) WHERE is_closed IS NOT TRUE"
    )


CUSTOMER_CHANGES = f"""
WITH earlier AS ({_open_customers_sql("2024-01-01")}), later AS ({_open_customers_sql("infinity")})
SELECT
    *,
    if(customer_key IN (SELECT customer_key FROM later), 'update_preimage', 'delete')
        AS _change_type
FROM (FROM earlier EXCEPT FROM later)
UNION ALL
SELECT *, if(customer_key IN (SELECT customer_key FROM earlier), 'update_postimage', 'insert')
FROM (FROM later EXCEPT FROM earlier)
"""

CUSTOMERS_BY_LOCATION_AND_VERSION = " UNION ALL ".join(
    f"""
    SELECT
        {version} AS version,
        geography_key,
        count(*) AS customers,
        coalesce(sum(yearly_income), 0)::DOUBLE AS total_income
    FROM ({_open_customers_sql(cutoff)})
    GROUP BY geography_key
    """
    for version, cutoff in enumerate(["2023-01-01", "2024-01-01", "infinity"], start=1)
)
