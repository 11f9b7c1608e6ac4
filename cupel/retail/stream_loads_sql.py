"""DuckDB reference queries to independently verify :mod:`cupel.retail.stream_loads`."""

from cupel.retail.batch_loads_sql import WEB_FIELDS, WEB_RECORDS
from cupel.retail.landing_zone_sql import RECORD_IDENTITIES, RECORDS

STREAMED_WEB_SALES = f"""
{WEB_RECORDS}
SELECT
    {WEB_FIELDS},
    if(min(first_run) = 1, TIMESTAMP '2024-01-01', TIMESTAMP '2025-02-01') AS _ingest_ts,
    first(rel_path ORDER BY first_run, rel_path) AS _ingest_file_path,
    'csv' AS _source_format,
    _ingest_ts::DATE AS p_ingest_date
FROM web_records
GROUP BY {WEB_FIELDS}
"""

STREAM_LOAD_COUNTS = f"""
{RECORD_IDENTITIES}, plans AS (
    SELECT run_no, table_name, count(*) AS file_count, min(ext) AS format
    FROM (SELECT *, unnest(range(first_run, 4))::INT AS run_no FROM data_files)
    GROUP BY ALL
), stored AS (
    SELECT table_name, min(run_no) AS stored_in
    FROM identities JOIN plans USING (table_name)
    WHERE ext = format AND first_run <= run_no AND regexp_full_match(table_name, '[a-z0-9_]+')
    GROUP BY table_name, fields
)
SELECT
    run_no, table_name, file_count, format,
    count(*) FILTER (stored_in = run_no) AS rows_written,
    count(*) FILTER (stored_in <= run_no) AS table_rows,
    if(regexp_full_match(table_name, '[a-z0-9_]+'), 'OK', 'ERROR') AS status
FROM plans LEFT JOIN stored USING (table_name)
GROUP BY run_no, table_name, file_count, format
"""

CUSTOMER_FIELDS_BY_RUN = f"""
{RECORDS}, seen AS (
    SELECT *, count(*) OVER (PARTITION BY run_no) AS table_rows
    FROM (
        SELECT *, unnest(range(first_run, 3))::INT AS run_no
        FROM json_records
        WHERE source = 'DimCustomer' AND NOT broken
    )
)
SELECT run_no, column_name, min(first_run) AS first_run, table_rows, count(*) AS filled
FROM (SELECT *, unnest(names) AS column_name, unnest(kinds) AS held FROM seen)
WHERE held <> 'NULL'
GROUP BY run_no, column_name, table_rows
"""

_ARRIVAL_BATCH = "least(greatest(year(min(landed_at)) - 2021, 1), 3)"

ROWS_PER_ARRIVAL_BATCH = f"""
{WEB_RECORDS},
files AS (SELECT {_ARRIVAL_BATCH} AS came_in FROM web_files GROUP BY rel_path),
stored AS (SELECT {_ARRIVAL_BATCH} AS came_in FROM web_records GROUP BY {WEB_FIELDS})
SELECT
    wave,
    (SELECT count(*) FROM files WHERE came_in = wave) AS file_count,
    (SELECT count(*) FROM stored WHERE came_in = wave) AS rows_added,
    (SELECT count(*) FROM stored WHERE came_in <= wave) AS table_rows
FROM (VALUES (1), (2), (3)) AS waves (wave)
"""

ROWS_PER_SWITCHED_RUN = f"""
{WEB_RECORDS}, stored AS (SELECT min(first_run) AS came_in FROM web_records GROUP BY {WEB_FIELDS})
SELECT
    run_no,
    ingest_mode,
    (SELECT count(*) FROM web_files WHERE first_run <= run_no) AS file_count,
    (SELECT count(*) FROM stored WHERE run_no IN (came_in, 4)) AS rows_written,
    (SELECT count(*) FROM stored WHERE came_in <= run_no) AS table_rows
FROM (VALUES (1, 'batch'), (2, 'stream'), (3, 'batch'), (4, 'stream')) AS runs (run_no, ingest_mode)
"""

INGEST_HISTORY_WITHOUT_ERRORS = f"""
{RECORD_IDENTITIES}, plans AS (
    SELECT
        run_no, table_name, min(ext) AS format, regexp_full_match(table_name, '[a-z0-9_]+') AS loads
    FROM (SELECT *, unnest(range(wave, 5))::INT AS run_no FROM data_files)
    WHERE run_no < 4 OR table_name = 'dimproduct'
    GROUP BY ALL
), stored AS (
    SELECT table_name, min(run_no) AS stored_in
    FROM identities JOIN plans USING (table_name)
    WHERE ext = format AND wave <= run_no AND loads
    GROUP BY table_name, fields, run_no = 4
), counted AS (
    SELECT
        run_no, table_name, loads,
        if(loads, row_number() OVER (PARTITION BY table_name ORDER BY run_no) - 1, NULL) AS version,
        count(*) FILTER (stored_in = run_no) AS rows_written,
        count(*) FILTER (stored_in = run_no OR stored_in < run_no AND run_no < 4) AS table_rows
    FROM plans LEFT JOIN stored USING (table_name)
    GROUP BY run_no, table_name, loads
)
SELECT
    run_no, table_name, ['batch', 'stream', 'continuous', 'batch'][run_no] AS ingest_mode,
    CASE WHEN version = 0 THEN 'Created' WHEN run_no = 4 THEN 'Overwritten'
        WHEN loads THEN 'Appended' END AS operation,
    version, rows_written, table_rows, if(loads, 'OK', 'ERROR') AS status
FROM counted
"""
