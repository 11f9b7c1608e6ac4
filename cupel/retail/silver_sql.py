"""DuckDB reference queries that independently verify :mod:`cupel.retail.silver`."""

LINE_KEY = "sales_order_number, sales_order_line_number"
_LINE_VALUES = "order_quantity, sales_amount, total_product_cost, discount_pct"

PAYLOADS = {
    "fact_internet_sales": f"product_key, order_date_key, customer_key, {LINE_KEY}, {_LINE_VALUES}",
    "fact_reseller_sales": (
        f"product_key, order_date_key, reseller_key, {LINE_KEY}, {_LINE_VALUES}, paid"
    ),
    "dim_customer": (
        "customer_key, geography_key, full_name, email_address, phone, birth_date, "
        "yearly_income, is_closed, notes"
    ),
    "stock_counts": (
        "warehouse, sku, counted_on, scanned_at, units_on_hand, pallet_serial, unit_weight, "
        "audited, shelf, remark, legacy_code"
    ),
    "dim_product": "product_key, product_subcategory_key, english_product_name, list_price",
    "dim_product_subcategory": (
        "product_subcategory_key, english_product_subcategory_name, product_category_key"
    ),
    "dim_product_category": "product_category_key, english_product_category_name",
    "dim_date": "date_key, full_date, calendar_year, month_number_of_year",
    "dim_geography": "geography_key, city, state_province_name, country_name",
}
_LOADED_AT = "TIMESTAMP '2025-02-01' AS _silver_loaded_at"


def format_columns(columns: str, template: str, separator: str) -> str:
    """Substitute each comma-separated column for ``?`` in ``template`` and join the results."""
    return separator.join(template.replace("?", name) for name in columns.split(", "))


def distinct_payloads_sql(table: str) -> str:
    any_not_null = format_columns(PAYLOADS[table], "? IS NOT NULL", " OR ")
    return f"SELECT DISTINCT {PAYLOADS[table]} FROM {table} WHERE {any_not_null}"


def _latest_first_order_sql(table: str) -> str:
    return format_columns(f"_ingest_ts, {PAYLOADS[table]}", "? DESC NULLS LAST", ", ")


def latest_records_sql(table: str, key: str, condition: str = "true") -> str:
    return f"""
    SELECT {PAYLOADS[table]}, _ingest_ts
    FROM {table}
    WHERE {format_columns(key, "? IS NOT NULL", " AND ")} AND {condition}
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {_latest_first_order_sql(table)}) = 1
    """


LATEST_WEB_LINES = latest_records_sql("fact_internet_sales", LINE_KEY)
LATEST_RESELLER_LINES = latest_records_sql("fact_reseller_sales", LINE_KEY)
LATEST_CUSTOMERS = latest_records_sql("dim_customer", "customer_key")

SILVER_CUSTOMERS = (
    f"SELECT * EXCLUDE (_ingest_ts), {_LOADED_AT} FROM ({LATEST_CUSTOMERS})"
)
SILVER_WEB_LINES = (
    f"SELECT * EXCLUDE (_ingest_ts), {_LOADED_AT} FROM ({LATEST_WEB_LINES})"
)
SILVER_STOCK_COUNTS = (
    f"SELECT *, {_LOADED_AT} FROM ({distinct_payloads_sql('stock_counts')})"
)


def _load_counts_sql(table: str) -> str:
    key = LINE_KEY if table.startswith("fact") else PAYLOADS[table].split(",")[0]
    key_count_sql = f"count(DISTINCT ({key})) FILTER ({format_columns(key, '? IS NOT NULL', ' AND ')})"
    is_keyless = table == "stock_counts"
    return f"""
    SELECT
        '{table}' AS table_name,
        {"NULL" if is_keyless else repr(key.replace(" ", ""))} AS key_columns,
        (SELECT count(*) FROM {table}) AS bronze_rows,
        count(*) AS distinct_rows,
        {"count(*)" if is_keyless else key_count_sql} AS silver_rows,
        'OK' AS status
    FROM ({distinct_payloads_sql(table)})
    """


SILVER_LOAD_COUNTS = " UNION ALL ".join(map(_load_counts_sql, PAYLOADS))

CLEANED_CUSTOMERS = f"""
SELECT
    customer_key,
    geography_key,
    nullif(trim(regexp_replace(full_name, ' +', ' ', 'g'), ' '), '') AS full_name,
    CASE WHEN contains(email_address, '@') THEN lower(trim(email_address, ' ')) END
        AS email_address,
    CASE WHEN yearly_income >= 0 THEN yearly_income END AS yearly_income
FROM ({LATEST_CUSTOMERS})
WHERE is_closed IS NOT TRUE
"""

_UNPIVOTED_STOCK_COUNTS = format_columns(
    PAYLOADS["stock_counts"],
    "SELECT '?' AS column_name, nullif(?, '') AS cell FROM stock_counts",
    " UNION ALL ",
)

STOCK_COUNT_TYPES = rf"""
WITH readings AS (
    SELECT
        column_name,
        cell,
        CASE WHEN lower(cell) IN ('true', 'false') THEN lower(cell) END AS as_boolean,
        CASE WHEN regexp_full_match(cell, '[+-]?(0|[1-9]\d*)')
            THEN try_cast(cell AS BIGINT) END AS as_bigint,
        try_cast(as_bigint AS INT) AS as_int,
        CASE WHEN regexp_full_match(cell, '[+-]?(0|[1-9]\d*)?(\.\d*)?')
            AND length(regexp_replace(cell, '\D', '', 'g')) BETWEEN 1 AND 15
            THEN try_cast(cell AS DOUBLE) END AS as_double,
        CASE WHEN regexp_full_match(cell, '\d\d\d\d-\d\d-\d\d')
            THEN try_cast(cell AS DATE) END AS as_date,
        CASE WHEN regexp_full_match(cell, '\d\d\d\d-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?')
            THEN try_cast(cell AS TIMESTAMP) END AS as_timestamp
    FROM ({_UNPIVOTED_STOCK_COUNTS})
)
SELECT
    column_name,
    CASE
        WHEN count(cell) = 0 THEN 'string'
        {format_columns("boolean, int, bigint, double, date, timestamp",
              "WHEN count(as_?) = count(cell) THEN '?'", " ")}
        ELSE 'string'
    END AS data_type,
    count(cell) AS filled,
    CASE data_type
        {format_columns("boolean, int, bigint, double, date, timestamp",
              "WHEN '?' THEN count(DISTINCT as_?)", " ")}
        ELSE count(DISTINCT cell)
    END AS distinct_values
FROM readings
GROUP BY column_name
"""

RULE_VIOLATIONS = """
WITH tally AS (
    SELECT
        count(*) AS checked_rows,
        count(*) FILTER (sales_order_number IS NOT NULL AND order_quantity <> 0) AS kept_rows,
        [
            count(_ingest_ts),
            count(sales_order_number),
            count(*) FILTER (order_quantity <> 0),
            count(*) FILTER (sales_amount >= total_product_cost),
            count(*) FILTER (discount_pct BETWEEN 0 AND 100)
        ] AS met
    FROM fact_internet_sales
)
SELECT
    unnest(['has_load_time', 'has_order', 'nonzero_quantity', 'covers_cost', 'discount_in_range'])
        AS rule_name,
    unnest(['fail', 'drop', 'drop', 'warn', 'warn']) AS action,
    checked_rows,
    checked_rows - unnest(met) AS violations,
    kept_rows
FROM tally
"""

PROTECTED_CUSTOMERS = r"""
SELECT
    customer_key,
    geography_key,
    regexp_replace(full_name, '\pL', 'x', 'g') AS full_name,
    sha256('demo:' || nullif(lower(trim(email_address, ' ')), '')) AS email_hash,
    regexp_replace(left(phone, length(phone) - length(ending)), '\d', '*', 'g') || ending AS phone,
    year(birth_date)::INT AS birth_year,
    is_closed
FROM (SELECT *, regexp_extract(phone, '(\d\D*){0,4}$') AS ending FROM dim_customer)
"""


def _row_outcomes_sql(channel: str, table: str) -> str:
    return f"""
    SELECT
        '{channel}' AS channel,
        sales_amount,
        CASE
            WHEN {format_columns(PAYLOADS[table], "? IS NULL", " AND ")} THEN 'blank'
            WHEN copy_no > 1 THEN 'copy'
            WHEN {format_columns(LINE_KEY, "? IS NULL", " OR ")} THEN 'null_key'
            WHEN row_number() OVER (
                PARTITION BY {LINE_KEY}, copy_no ORDER BY {_latest_first_order_sql(table)}
            ) > 1 THEN 'superseded'
            ELSE 'kept'
        END AS fate
    FROM (
        SELECT
            *,
            row_number() OVER (PARTITION BY {PAYLOADS[table]} ORDER BY _ingest_ts DESC) AS copy_no
        FROM {table}
    )
    """


ROW_OUTCOMES = f"""
SELECT channel, fate, count(*) AS row_count, coalesce(sum(sales_amount), 0)::DOUBLE AS sales_amount
FROM (
    {_row_outcomes_sql("Internet", "fact_internet_sales")}
    UNION ALL {_row_outcomes_sql("Reseller", "fact_reseller_sales")}
)
GROUP BY ALL
"""
