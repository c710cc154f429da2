"""DuckDB SQL equivalents of the source ingestion, delivery parsing and upsert queries."""

from __future__ import annotations

from loanlens.queries.marts_sql import bureau_features_sql
from loanlens.sources.schemas import BUREAU, SOURCE_SCHEMAS

_NUMBER_PATTERNS = {"bigint": "-?[0-9]{1,18}", "double": r"-?[0-9]{1,18}(\.[0-9]+)?"}
_COLUMN_TYPES = list(
    enumerate((field.dataType.simpleString() for field in BUREAU), start=1)
)
_COLUMNS = ", ".join(BUREAU.names)


def _split_csv_sql(line_column: str) -> str:
    return f"""[CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
                FOR f IN regexp_extract_all({line_column} || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]"""


_CP1252_CODE_POINTS = [
    ord(bytes([byte]).decode("cp1252", errors="replace")) for byte in range(256)
]

COLUMN_DESCRIPTIONS = f"""
WITH decoded AS (
    SELECT array_to_string([chr({_CP1252_CODE_POINTS}[('0x' || pair)::INT + 1])
                            FOR pair IN regexp_extract_all(hex(line_bytes), '..')], '') AS line
    FROM dictionary_lines)
SELECT fields[1]::BIGINT AS source_row, nullif(fields[2], '') AS source_table_pattern,
       nullif(fields[3], '') AS column_name, nullif(fields[4], '') AS description,
       nullif(fields[5], '') AS special
FROM (SELECT {_split_csv_sql("line")} AS fields FROM decoded)
WHERE len(fields) = 5 AND regexp_full_match(fields[1], '[0-9]{{1,18}}')"""

_PARSED_LINES = (
    f"(SELECT *, {_split_csv_sql('line_text')} AS fields FROM bureau_delivery_lines)"
)

DELIVERY_FILE_SUMMARY = f"""
SELECT file_name, count(*) FILTER (line_number != 1 AND line_text != '') AS row_count,
       max(len(fields)) FILTER (line_number = 1 AND line_text != '') AS column_count,
       sum(strlen(line_text) + 1)::BIGINT AS size_bytes,
       round_even(size_bytes * 100 / 1048576, 0) / 100 AS size_mb
FROM {_PARSED_LINES} GROUP BY file_name"""

DELIVERY_TYPE_INFERENCE = f"""
WITH cells AS (
    SELECT file_name, line_number, len(fields) AS width,
           generate_subscripts(fields, 1)::INT AS column_index, unnest(fields) AS content
    FROM {_PARSED_LINES} WHERE line_text != '')
SELECT file_name, column_index, header.content AS column_name,
       CASE WHEN bool_and(regexp_full_match(body.content, '{_NUMBER_PATTERNS["bigint"]}')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(body.content, '{_NUMBER_PATTERNS["double"]}')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(body.content) AS value_count
FROM (FROM cells WHERE line_number = 1) AS header
LEFT JOIN (FROM cells WHERE line_number != 1 AND content != '') AS body
    USING (file_name, width, column_index)
GROUP BY file_name, column_index, header.content"""

_HAS_VALID_NUMBERS = " AND ".join(
    f"regexp_full_match(fields[{i}], '({_NUMBER_PATTERNS[data_type]})?')"
    for i, data_type in _COLUMN_TYPES
    if data_type in _NUMBER_PATTERNS
)
_TYPED_COLUMNS = ", ".join(
    f"(CASE WHEN reject_reason IS NULL THEN nullif(fields[{i}], '') END)::{data_type} AS {name}"
    for (i, data_type), name in zip(_COLUMN_TYPES, BUREAU.names, strict=True)
)

VALIDATED_LINES = f"""
SELECT sent_at, file_name, line_number, reject_reason, {_TYPED_COLUMNS}
FROM (SELECT *, CASE WHEN len(fields) != 17 THEN 'field_count'
                     WHEN NOT ({_HAS_VALID_NUMBERS}) THEN 'bad_number'
                     WHEN fields[1] = '' OR fields[2] = '' THEN 'missing_key' END AS reject_reason
      FROM {_PARSED_LINES} WHERE line_number != 1 AND line_text != '')"""

DELIVERY_TYPED_LOAD = f"SELECT * EXCLUDE (sent_at) FROM ({VALIDATED_LINES})"

BUREAU_DELIVERY_UPSERT = f"""
SELECT {_COLUMNS},
       CASE WHEN file_name IS NULL THEN 'kept'
            WHEN sk_id_bureau IN (SELECT sk_id_bureau FROM bureau) THEN 'updated'
            ELSE 'inserted' END AS change_type
FROM (FROM bureau UNION ALL BY NAME FROM ({VALIDATED_LINES}) WHERE reject_reason IS NULL)
QUALIFY row_number() OVER (
    PARTITION BY sk_id_bureau
    ORDER BY days_credit_update DESC NULLS LAST, sent_at DESC NULLS LAST, file_name DESC,
             line_number DESC) = 1"""

BUREAU_FEATURES_REFRESH = f"""
WITH merged AS MATERIALIZED ({BUREAU_DELIVERY_UPSERT}),
changed AS (FROM merged WHERE change_type != 'kept')
SELECT *, sk_id_curr IN (
    SELECT sk_id_curr FROM changed
    UNION SELECT sk_id_curr FROM bureau SEMI JOIN changed USING (sk_id_bureau)) AS refreshed
FROM ({bureau_features_sql("merged")})"""


def _load_report_sql(table: str) -> str:
    key = "sk_id_bureau" if table == "bureau_balance" else "sk_id_curr"
    return f"""
    SELECT '{table}' AS table_name, count(*) AS row_count,
           (SELECT count(*) FROM (DESCRIBE {table})) AS column_count,
           count(*) - count({key}) AS null_keys, min({key}) AS lowest_key, max({key}) AS highest_key
    FROM {table}"""


RAW_LOAD_REPORT = " UNION ALL ".join(map(_load_report_sql, SOURCE_SCHEMAS))
