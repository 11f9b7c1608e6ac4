"""DuckDB reference queries for independently validating :mod:`cupel.retail.discovery`."""

from cupel.retail.landing_zone_sql import (
    DATA_FILES,
    RECORDS,
    normalize_name_sql,
    safe_cast_sql,
)

FILE_MANIFEST = f"""
{DATA_FILES}
SELECT rel_path, file_name, ext, strlen(body) AS size_bytes, ext IN ('csv', 'json') AS supported
FROM visible_files
"""

ROUTES_BY_FILENAME = f"""
{DATA_FILES}
SELECT rel_path, named AS table_name, count(*) OVER same AS file_count, min(ext) OVER same AS format
FROM (SELECT *, {normalize_name_sql("stem")} AS named FROM data_files)
WINDOW same AS (PARTITION BY named)
"""

ROUTES_BY_FOLDER = f"""
{DATA_FILES}
SELECT
    rel_path, source, table_name,
    count(*) OVER same AS file_count,
    min(ext) OVER same AS format,
    ext <> min(ext) OVER same AS skipped
FROM data_files
WINDOW same AS (PARTITION BY table_name)
"""

SEPARATED_TABLE_NAMES = f"""
{DATA_FILES}, sources AS (
    SELECT
        source,
        table_name AS base_name,
        count(*) AS file_count,
        row_number() OVER (PARTITION BY table_name ORDER BY min(landed_at), source) AS namesake,
        row_number() OVER (PARTITION BY table_name = '' ORDER BY min(landed_at), source) AS arrival
    FROM data_files
    GROUP BY source, table_name
)
SELECT
    source,
    base_name,
    nullif(base_name, '') || if(namesake = 1, '', '__' || namesake) AS table_name,
    file_count,
    CASE WHEN base_name = '' THEN 'ERROR' WHEN arrival <= 12 THEN 'OK' ELSE 'OVER_CAP' END AS status
FROM sources
"""

INGEST_PLAN_WITHOUT_PATHS = f"""
{DATA_FILES}
SELECT
    table_name,
    count(*) AS file_count,
    min(ext) AS format,
    CASE
        WHEN table_name = 'factresellersales' THEN '|'
        WHEN table_name = 'dimproduct' THEN ';'
        WHEN min(ext) = 'csv' THEN ','
    END AS delimiter,
    min(ext) = 'json' OR table_name = 'dimproduct' AS multiline,
    CASE WHEN table_name = 'dimproduct' THEN false WHEN min(ext) = 'csv' THEN true END
        AS infer_schema,
    if(table_name = 'dimproduct', '', 'p_ingest_date') AS partition_by,
    'SKIPPED' AS status,
    0::BIGINT AS rows_written
FROM data_files
GROUP BY table_name
"""

CSV_COLUMN_TYPES = rf"""
{RECORDS}, cells AS (
    SELECT table_name, unnest(names) AS column_name, unnest(texts[:len(names)]) AS cell
    FROM csv_records
    UNION ALL SELECT table_name, unnest(names), NULL FROM csv_headers
)
SELECT
    table_name,
    column_name,
    CASE count(cell)
        WHEN 0 THEN 'string'
        WHEN count({safe_cast_sql("cell", "bigint")}) THEN 'bigint'
        WHEN count(*) FILTER (regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
            THEN 'double'
        WHEN count({safe_cast_sql("cell", "boolean")}) THEN 'boolean'
        WHEN count({safe_cast_sql("cell", "date")}) THEN 'date'
        WHEN count(try_cast(cell AS TIMESTAMP))
            FILTER (regexp_full_match(cell, '\d\d\d\d-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?'))
            THEN 'timestamp'
        ELSE 'string'
    END AS data_type,
    count(cell) AS filled
FROM cells
GROUP BY table_name, column_name
"""

JSON_FIELD_TYPES = rf"""
{RECORDS}
SELECT
    table_name,
    lower(replace(regexp_replace(fullkey[3:], '\[\d+\]', '[]', 'g'), '"', '')) AS field_path,
    CASE
        WHEN bool_and(type LIKE '%BIGINT' AND try_cast(atom::VARCHAR AS BIGINT) IS NOT NULL)
            THEN 'bigint'
        WHEN bool_and(type IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
        WHEN bool_and(type = 'BOOLEAN') THEN 'boolean'
        ELSE 'string'
    END AS data_type,
    count(*) AS filled
FROM json_records, LATERAL json_tree(content)
WHERE type NOT IN ('OBJECT', 'ARRAY', 'NULL')
GROUP BY table_name, field_path
"""

HEADER_DRIFT = f"""
{RECORDS}, compared AS (
    SELECT
        *,
        first(names) OVER (PARTITION BY table_name ORDER BY landed_at, rel_path) AS baseline
    FROM csv_headers
)
SELECT
    table_name,
    array_to_string(names, ',') AS layout,
    count(*) AS file_count,
    min(landed_at) AS first_seen,
    max(landed_at) AS last_seen,
    array_to_string(list_sort([n FOR n IN names IF n NOT IN baseline]), ',') AS added,
    array_to_string(list_sort([n FOR n IN baseline IF n NOT IN names]), ',') AS missing,
    [n FOR n IN names IF n IN baseline] <> [n FOR n IN baseline IF n IN names] AS reordered
FROM compared
GROUP BY table_name, names, baseline
"""
