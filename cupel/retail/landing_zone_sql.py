"""DuckDB SQL that reads records directly from the landing archive, without extracting files."""

_TYPE_PATTERNS = {
    "bigint": r"[+-]?\d+",
    "int": r"[+-]?\d+",
    "decimal(19,4)": r"[+-]?\d+(\.\d+)?",
    "date": r"\d{4}-\d\d-\d\d",
    "boolean": "(?i)true|false",
}


def normalize_name_sql(name_expr: str) -> str:
    return rf"trim(regexp_replace(lower({name_expr}), '[^\pL\pN]+', '_', 'g'), '_')"


def safe_cast_sql(expr: str, data_type: str) -> str:
    if data_type == "string":
        return expr
    cast = f"try_cast({expr} AS {data_type})"
    return f"CASE WHEN regexp_full_match({expr}, '{_TYPE_PATTERNS[data_type]}') THEN {cast} END"


def typed(schema: str, template: str = "texts[list_position(names, '{name}')]") -> str:
    """Build a SELECT list that casts each field to its type in ``schema``.

    ``template`` is the SQL expression that looks up a raw field by ``name`` or ``position``.
    """
    tokens = [token.removesuffix(",") for token in schema.split()]
    return ", ".join(
        f"{safe_cast_sql(template.format(name=name, position=position), data_type)} AS {name}"
        for position, (name, data_type) in enumerate(
            zip(tokens[::2], tokens[1::2], strict=True), 1
        )
    )


DATA_FILES = rf"""
WITH visible_files AS (
    SELECT
        *,
        regexp_extract(rel_path, '[^/]*$') AS file_name,
        lower(regexp_extract(file_name, '\.([^.]*)$', 1)) AS ext,
        regexp_replace(file_name, '\.[^.]*$', '') AS stem,
        if(contains(rel_path, '/'), split_part(rel_path, '/', 1), stem) AS source,
        {normalize_name_sql("source")} AS table_name,
        if(landed_at < TIMESTAMP '2024-01-01', 1, 2) AS first_run,
        least(greatest(year(landed_at) - 2021, 1), 3) AS wave
    FROM landing_files
    WHERE body <> '' AND NOT regexp_matches(rel_path, '(^|/)[_.]')
), data_files AS (FROM visible_files WHERE ext IN ('csv', 'json'))
"""

_FILE_COLUMNS = (
    "rel_path, file_name, ext, source, table_name, landed_at, first_run, wave"
)

# CSV and JSON records both expose lowercase field names in ``names`` and raw values in ``texts``.
RECORDS = rf"""
{DATA_FILES}, csv_lines AS (
    SELECT
        {_FILE_COLUMNS},
        CASE table_name WHEN 'factresellersales' THEN '|' WHEN 'dimproduct' THEN ';' ELSE ',' END
            AS mark,
        rtrim(unnest(lines), chr(13)) AS line,
        generate_subscripts(lines, 1) AS line_no
    FROM (
        SELECT *, if(
            table_name = 'dimproduct',
            regexp_extract_all(body, '(?:"[^"]*"|[^"\n])+'),
            string_split(body, chr(10))
        ) AS lines
        FROM data_files
        WHERE ext = 'csv'
    )
), csv_rows AS MATERIALIZED (
    SELECT
        *,
        list_transform(
            regexp_extract_all(
                mark || line, '[' || mark || ']("(?:[^"]|"")*"|[^' || mark || ']*)', 1
            ),
            lambda f: nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '')
        ) AS texts,
        line_no = min(line_no) OVER (PARTITION BY rel_path) AS is_header
    FROM csv_lines
    WHERE regexp_matches(line, '\S')
), csv_headers AS (
    SELECT {_FILE_COLUMNS}, list_transform(texts, lambda f: lower(coalesce(f, ''))) AS names
    FROM csv_rows
    WHERE is_header
), csv_records AS MATERIALIZED (
    SELECT csv_rows.*, names FROM csv_rows JOIN csv_headers USING (rel_path) WHERE NOT is_header
), json_texts AS (
    SELECT {_FILE_COLUMNS}, is_line, unnest(CASE
        WHEN is_line THEN list_filter(
            regexp_split_to_array(body, '\r?\n'), lambda l: regexp_matches(l, '\S')
        )
        WHEN json_type(whole) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(whole, '$[*]'))
            THEN json_extract(whole, '$[*]')::VARCHAR[]
        ELSE [body]
    END) AS line
    FROM (
        SELECT
            *,
            try_cast(body AS JSON) AS whole,
            json_type(try_cast(split_part(body, chr(10), 1) AS JSON))
                IS NOT DISTINCT FROM 'OBJECT' AS is_line
        FROM data_files
        WHERE ext = 'json'
    )
), json_records AS MATERIALIZED (
    SELECT
        *,
        content IS NULL AS broken,
        list_transform(json_keys(content), lambda k: lower(k)) AS names,
        json_extract_string(content, '$.*') AS texts,
        json_type(content, '$.*') AS kinds
    FROM (
        SELECT *, if(regexp_matches(line, '^\s*[{{]'), try_cast(line AS JSON), NULL) AS content
        FROM json_texts
    )
)
"""


def json_text_sql(name: str) -> str:
    return f"texts[list_position(names, '{name}')]"


def json_integer_sql(name: str) -> str:
    is_integer = f"kinds[list_position(names, '{name}')] IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN try_cast({json_text_sql(name)} AS BIGINT) END"


# Deduplication key for tables without a declared schema: each record's non-null values by name.
RECORD_IDENTITIES = f"""
{RECORDS}, identities AS (
    SELECT table_name, ext, first_run, wave, list_sort(list_filter(
        list_transform(texts, lambda f, i: coalesce(names[i], i::VARCHAR) || '=' || f),
        lambda pair: pair IS NOT NULL
    )) AS fields
    FROM csv_records
    UNION ALL
    SELECT table_name, ext, first_run, wave, if(broken, [line], coalesce((
        SELECT list(lower(fullkey) || '=' || coalesce(atom::VARCHAR, type) ORDER BY lower(fullkey))
        FROM json_tree(content)
        WHERE type <> 'NULL' OR path <> '$'
    ), []))
    FROM json_records
)
"""
