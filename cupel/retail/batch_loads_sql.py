"""DuckDB reference queries for independently validating :mod:`cupel.retail.batch_loads`."""

from cupel.retail import settings
from cupel.retail.landing_zone_sql import (
    RECORD_IDENTITIES,
    RECORDS,
    json_text_sql,
    json_integer_sql,
    typed,
)
from cupel.retail.silver_sql import PAYLOADS, format_columns

WEB_FIELDS = ", ".join(settings.field_names(settings.WEB_SALES_SCHEMA))
_TRADE_FIELDS = ", ".join(settings.field_names(settings.RESELLER_SALES_SCHEMA))
_PRODUCT_FIELDS = ", ".join(settings.field_names(settings.PRODUCT_SCHEMA))


def _record_hash_sql(columns: str) -> str:
    string_columns = ("sales_order_number", "coupon_code")
    json_fields = ", ".join(
        f"""'"{name}":' || {f"to_json({name})" if name in string_columns else name}::VARCHAR"""
        for name in sorted(columns.split(", "))
    )
    return f"sha1('{{' || concat_ws(',', {json_fields}) || '}}')"


def _address_field_sql(name: str) -> str:
    address = f"try_cast({json_text_sql('address')} AS JSON)"
    position = f"list_position([lower(k) FOR k IN json_keys({address})], '{name}')"
    return f"json_extract_string({address}, '$.*')[{position}]"


WEB_RECORDS = f"""
{RECORDS}, web_files AS (FROM data_files WHERE source = 'FactInternetSales' AND ext = 'csv'),
web_records AS (
    SELECT {typed(settings.WEB_SALES_SCHEMA)}, rel_path, file_name, landed_at, first_run
    FROM csv_records
    WHERE source = 'FactInternetSales'
)
"""

_TRADE_RECORDS = f"""
{RECORDS}, trade_records AS (
    SELECT
        rel_path, line, texts, {typed(settings.RESELLER_SALES_SCHEMA, "texts[{position}]")},
        [{format_columns(_TRADE_FIELDS, "? IS NOT NULL", ", ")}] AS is_typed
    FROM csv_records
    WHERE source = 'FactResellerSales'
)
"""

BRONZE_WEB_SALES = f"""
{WEB_RECORDS}
SELECT
    {WEB_FIELDS},
    TIMESTAMP '2025-02-01' AS _ingest_ts,
    min(rel_path) AS _ingest_file_path,
    arg_min(file_name, rel_path) AS _ingest_file_name,
    'csv' AS _source_format,
    {_record_hash_sql(WEB_FIELDS)} AS _input_record_hash,
    DATE '2025-02-01' AS p_ingest_date
FROM web_records
GROUP BY {WEB_FIELDS}
"""

BATCH_LOAD_COUNTS = f"""
{RECORD_IDENTITIES}, plans AS (
    SELECT
        table_name,
        count(*) AS file_count,
        min(ext) AS format,
        if(min(ext) = 'csv', count(*) FILTER (ext = 'json'), 0) AS files_skipped,
        regexp_full_match(table_name, '[a-z0-9_]+') AS is_valid
    FROM data_files
    GROUP BY table_name
)
SELECT
    * EXCLUDE (is_valid),
    (
        SELECT count(DISTINCT fields) FROM identities
        WHERE is_valid AND identities.table_name = plans.table_name AND ext = plans.format
    ) AS rows_written,
    if(is_valid, 'OK', 'ERROR') AS status
FROM plans
"""

FLATTENED_CUSTOMERS = f"""
{RECORDS}
SELECT
    rel_path,
    {json_integer_sql("customer_key")} AS customer_key,
    {json_text_sql("full_name")} AS full_name,
    {json_text_sql("yearly_income")} AS yearly_income,
    {_address_field_sql("city")} AS city,
    {_address_field_sql("postal_code")} AS postal_code,
    CASE WHEN kinds[list_position(names, 'tags')] = 'ARRAY' THEN coalesce(
        array_to_string(json_extract_string({json_text_sql("tags")}, '$[*]'), '|'), ''
    ) END AS tags,
    {json_text_sql("loyalty_tier")} AS loyalty_tier
FROM json_records
WHERE source = 'DimCustomer' AND NOT broken
"""

PRODUCTS_AS_TEXT = f"""
{RECORDS}
SELECT rel_path, {typed(format_columns(_PRODUCT_FIELDS, "? string", ", "))}
FROM csv_records
WHERE source = 'DimProduct'
"""

PINNED_TRADE_SALES = (
    f"{_TRADE_RECORDS} SELECT rel_path, {_TRADE_FIELDS} FROM trade_records"
)

RESCUED_CSV_VALUES = f"""
{_TRADE_RECORDS}
SELECT
    rel_path,
    sales_order_number,
    coalesce([{format_columns(_TRADE_FIELDS, "'?'", ", ")}][place], '_c' || (place - 1)) AS field_name,
    texts[place] AS raw_value
FROM (SELECT *, generate_subscripts(texts, 1) AS place FROM trade_records)
WHERE texts[place] IS NOT NULL AND is_typed[place] IS NOT TRUE
"""

RESCUED_JSON_ITEMS = f"""
{RECORDS}, members AS (
    SELECT
        rel_path,
        {json_integer_sql("customer_key")} AS customer_key,
        unnest(names) AS field_name,
        unnest(texts) AS raw_value,
        unnest(kinds) AS held
    FROM json_records
    WHERE source = 'DimCustomer'
), judged AS (
    SELECT *, CASE
        WHEN field_name IN ('customer_key', 'yearly_income')
            THEN held LIKE '%BIGINT' AND try_cast(raw_value AS BIGINT) IS NOT NULL
        WHEN field_name = 'full_name' THEN held = 'VARCHAR'
        WHEN field_name = 'address' THEN held = 'OBJECT'
        WHEN field_name = 'tags' THEN held = 'ARRAY'
    END AS fits
    FROM members
    WHERE held <> 'NULL'
)
SELECT
    rel_path, customer_key, if(fits IS NULL, 'extra', 'mismatch') AS kind, field_name, raw_value
FROM judged
WHERE fits IS NOT TRUE
UNION ALL
SELECT rel_path, NULL, 'broken', NULL, line
FROM json_records
WHERE source = 'DimCustomer' AND broken
"""

DEALER_RETURNS = f"""
{RECORDS}
SELECT
    {typed(settings.RETURNS_SCHEMA, "nullif(texts[list_position(names, '{name}')], '')")},
    count(*) AS copies,
    min(rel_path) AS _ingest_file_path,
    arg_min(ext, rel_path) AS _source_format
FROM (FROM csv_records UNION ALL BY NAME FROM json_records WHERE NOT broken)
WHERE table_name = 'dealer_returns'
GROUP BY ALL
"""

QUARANTINED_RECORDS = f"""
{_TRADE_RECORDS}, judged AS (
    SELECT
        'factresellersales' AS table_name,
        rel_path,
        CASE
            WHEN len(texts) > 8 THEN 'too_many_fields'
            WHEN len(texts) < 8 THEN 'too_few_fields'
            WHEN list_count(texts) > list_sum(is_typed::INT[]) THEN 'bad_value'
        END AS reason,
        line AS raw_line
    FROM trade_records
    UNION ALL
    SELECT
        table_name,
        rel_path,
        CASE
            WHEN broken THEN 'broken'
            WHEN {json_text_sql("customer_key")} IS NOT NULL
                AND {json_integer_sql("customer_key")} IS NULL THEN 'bad_value'
            WHEN {json_text_sql("yearly_income")} IS NOT NULL
                AND {json_integer_sql("yearly_income")} IS NULL THEN 'bad_value'
        END,
        CASE WHEN is_line THEN line END
    FROM json_records
    WHERE source = 'DimCustomer'
)
SELECT * FROM judged WHERE reason IS NOT NULL
"""

COLUMNS_BY_LOAD = f"""
{RECORDS}, cells AS (
    SELECT column_name, min(first_run) AS added_in, unnest([1, 2]) AS load_no
    FROM (
        SELECT unnest(names) AS column_name, first_run
        FROM csv_headers
        WHERE source = 'FactInternetSales'
    )
    GROUP BY column_name
)
SELECT
    load_no,
    column_name,
    added_in,
    count(rel_path) AS row_count,
    count(texts[list_position(names, column_name)]) AS filled,
    count(DISTINCT texts[list_position(names, column_name)]) AS distinct_values
FROM cells
LEFT JOIN csv_records ON first_run = load_no AND source = 'FactInternetSales'
GROUP BY ALL
"""

ROWS_PER_FILE_AFTER_RELOAD = f"""
{RECORDS}
SELECT
    table_name, rel_path, if(table_name = 'factinternetsales', 2, 1) AS run_no,
    count(*) AS row_count
FROM csv_records
WHERE table_name = 'factinternetsales'
    OR table_name IN ('factresellersales', 'dimproduct') AND first_run = 1
GROUP BY ALL
"""

HASHES_PER_LOAD = f"""
SELECT
    _ingest_ts,
    {_record_hash_sql(PAYLOADS["fact_internet_sales"])} AS _input_record_hash,
    count(*) AS copies,
    min(_ingest_file_path) AS _ingest_file_path
FROM fact_internet_sales
GROUP BY ALL
"""

ROWS_PER_PARTITION = """
SELECT
    'fact_internet_sales' AS table_name,
    'p_ingest_date' AS partition_column,
    strftime(_ingest_ts, '%Y-%m-%d') AS partition_value,
    count(*) AS row_count
FROM fact_internet_sales
GROUP BY ALL
UNION ALL
SELECT 'stock_counts', 'warehouse', nullif(warehouse, ''), count(*) FROM stock_counts GROUP BY ALL
UNION ALL
SELECT 'dim_customer', NULL, NULL, count(*) FROM dim_customer
"""

TOTALS_BY_PARSE_MODE = f"""
{_TRADE_RECORDS}, judged AS (
    SELECT
        'factresellersales' AS table_name,
        len(texts) <> 8 OR list_count(texts) > list_sum(is_typed::INT[]) AS malformed,
        sales_amount::DECIMAL(28, 4) AS amount
    FROM trade_records
    UNION ALL
    SELECT
        table_name,
        broken
            OR {json_text_sql("customer_key")} IS NOT NULL
                AND {json_integer_sql("customer_key")} IS NULL
            OR {json_text_sql("yearly_income")} IS NOT NULL
                AND {json_integer_sql("yearly_income")} IS NULL,
        {json_integer_sql("yearly_income")}
    FROM json_records
    WHERE source = 'DimCustomer'
), loads AS (
    SELECT
        *,
        mode = 'FAILFAST' AND table_name IN (SELECT table_name FROM judged WHERE malformed) AS fails
    FROM (VALUES ('PERMISSIVE'), ('DROPMALFORMED'), ('FAILFAST')) AS modes (mode),
        (VALUES ('factresellersales'), ('dimcustomer')) AS names (table_name)
)
SELECT
    mode, loads.table_name, if(fails, 'ERROR', 'OK') AS status, count(malformed) AS rows_written,
    sum(amount)::DOUBLE AS total
FROM loads
LEFT JOIN judged
    ON judged.table_name = loads.table_name AND NOT fails AND (mode = 'PERMISSIVE' OR NOT malformed)
GROUP BY ALL
"""

_WIDER_TRADE_TYPES = settings.RESELLER_SALES_SCHEMA.replace(
    "quantity int", "quantity decimal(19,4)"
)

RECOVERED_TRADE_SALES = f"""
{RECORDS}, widened AS (
    SELECT
        texts, {typed(_WIDER_TRADE_TYPES, "texts[{position}]")},
        [{format_columns(_TRADE_FIELDS, "? IS NOT NULL", ", ")}] AS is_typed
    FROM csv_records
    WHERE source = 'FactResellerSales' AND list_count(texts) > 0
)
SELECT DISTINCT {_TRADE_FIELDS}, list_aggregate(list_transform(texts, lambda text, place: if(
    is_typed[place], NULL,
    coalesce([{format_columns(_TRADE_FIELDS, "'?'", ", ")}][place], '_c' || (place - 1)) || '=' || text
)), 'string_agg', '|') AS still_rescued
FROM widened
"""

ROWS_PER_SOURCE_AND_RUN = f"""
{RECORDS}, named AS (
    SELECT
        source,
        nullif(table_name, '') AS base_name,
        row_number() OVER (PARTITION BY table_name ORDER BY min(landed_at), source) AS turn,
        if(regexp_full_match(table_name, '[a-z0-9_]+'), 'OK', 'ERROR') AS status
    FROM data_files
    GROUP BY source, table_name
)
SELECT
    source,
    if(turn = 1, base_name, base_name || '__' || turn) AS table_name,
    status,
    count(*) FILTER (first_run = 1 AND status = 'OK') AS run1_rows,
    count(*) FILTER (first_run = 2 AND status = 'OK') AS run2_rows
FROM named LEFT JOIN (
    SELECT source, first_run FROM csv_records UNION ALL SELECT source, first_run FROM json_records
) USING (source)
GROUP BY ALL
"""
