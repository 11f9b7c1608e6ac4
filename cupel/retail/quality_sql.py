"""DuckDB reference queries that independently verify :mod:`cupel.retail.quality`."""

from itertools import combinations

from cupel.retail.dataset import BRONZE_TABLES
from cupel.retail.settings import FOREIGN_KEYS, KEY_CANDIDATES
from cupel.retail.silver_sql import PAYLOADS, distinct_payloads_sql, format_columns

_KEY_LIKE_COLUMNS = {
    "fact_internet_sales": ["product_key", "order_date_key", "customer_key"],
    "fact_reseller_sales": ["product_key", "order_date_key", "reseller_key", "paid"],
    "dim_customer": ["customer_key", "geography_key"],
    "dim_product": ["product_key", "product_subcategory_key"],
}

KEY_COLUMN_PROFILES = " UNION ALL ".join(f"""
    SELECT
        '{table}' AS table_name,
        '{column}' AS column_name,
        {column == columns[0]} AS chosen,
        count(*) AS distinct_rows,
        count(*) - count({column}) AS null_rows,
        count(DISTINCT {column}) AS distinct_values,
        distinct_rows - distinct_values AS rows_lost,
        rows_lost = 0 AS is_key
    FROM ({distinct_payloads_sql(table)})
    """ for table, columns in _KEY_LIKE_COLUMNS.items() for column in columns)

_COLUMN_COMBINATION_STATS = " UNION ALL ".join(
    f"""
    SELECT
        '{table}' AS table_name,
        {list(key_columns)} AS names,
        count(DISTINCT ({", ".join(key_columns)}))
            FILTER ({format_columns(", ".join(key_columns), "? IS NOT NULL", " AND ")}) AS distinct_keys,
        count(*) AS distinct_rows
    FROM distinct_{table}
    """
    for table, columns in KEY_CANDIDATES.items()
    for key_size in range(1, len(columns) + 1)
    for key_columns in combinations(columns, key_size)
)

MINIMAL_CANDIDATE_KEYS = f"""
WITH {", ".join(f"distinct_{table} AS ({distinct_payloads_sql(table)})" for table in KEY_CANDIDATES)},
qualifying AS (
    FROM ({_COLUMN_COMBINATION_STATS}) WHERE distinct_keys > 0 AND distinct_keys * 100 >= distinct_rows * 95
)
SELECT
    table_name,
    array_to_string(names, ',') AS key_columns,
    len(names)::INT AS key_size,
    distinct_keys,
    distinct_rows
FROM qualifying AS this
WHERE NOT EXISTS (
    FROM qualifying AS other
    WHERE other.table_name = this.table_name
        AND len(other.names) < len(this.names)
        AND list_has_all(this.names, other.names)
)
"""

FOREIGN_KEY_CHECK_RESULTS = " UNION ALL ".join(f"""
    SELECT
        '{fk.child_table}' AS child_table,
        '{fk.child_column}' AS child_column,
        count(*) AS child_rows,
        count(*) - count({fk.child_column}) AS null_rows,
        count({fk.child_column}) FILTER (parents IS NULL) AS orphan_rows,
        count(DISTINCT {fk.child_column}) FILTER (parents IS NULL) AS orphan_keys,
        count(*) FILTER (parents > 1) AS ambiguous_rows
    FROM {fk.child_table}
    LEFT JOIN (
        SELECT {fk.parent_column} AS parent, count(*) AS parents
        FROM {fk.parent_table}
        GROUP BY ALL
    ) ON parent = {fk.child_column}
    """ for fk in FOREIGN_KEYS)

LOAD_HISTORY = " UNION ALL ".join(f"""
    SELECT
        '{table}' AS table_name,
        row_number() OVER (ORDER BY _ingest_ts) - 1 AS version,
        _ingest_ts AS loaded_at,
        count(DISTINCT _ingest_file_path) AS file_count,
        count(*) AS rows_written,
        sum(count(*)) OVER (ORDER BY _ingest_ts)::BIGINT AS table_rows,
        _ingest_ts = max(_ingest_ts) OVER () AS is_latest
    FROM {table}
    GROUP BY _ingest_ts
    """ for table in BRONZE_TABLES)

BRONZE_INVENTORY = " UNION ALL ".join(f"""
    SELECT
        '{table}' AS table_name,
        (SELECT count(*) FROM (DESCRIBE {table})) AS column_count,
        {len(PAYLOADS[table].split(","))}::BIGINT AS payload_columns,
        count(*) AS row_count,
        'OK' AS status
    FROM {table}
    """ for table in BRONZE_TABLES)

EXACT_COLUMN_PROFILES = " UNION ALL ".join(f"""
    SELECT
        '{table}' AS table_name,
        column_name,
        count(*) AS row_count,
        count(*) - count(cell) AS null_rows,
        count(DISTINCT cell) AS distinct_values
    FROM (SELECT COLUMNS(*)::VARCHAR FROM {table})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
    """ for table in BRONZE_TABLES)
