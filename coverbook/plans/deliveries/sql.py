"""DuckDB reference queries for the delivery jobs."""

from coverbook.plans.deliveries.drift import CATEGORICAL_COLUMNS
from coverbook.plans.sql_parts import CSV_RECORDS, LOADED_LINES, PARSED_LINES
from coverbook.schemas import RECORD_COLUMNS, RECORD_SCHEMA, TEXT

TYPED_CSV_RECORDS = f"SELECT * FROM {CSV_RECORDS}"

_EMPTY_AS_NULL = ", ".join(
    f"nullif({field.name}, '') AS {field.name}"
    for field in RECORD_SCHEMA
    if field.dataType == TEXT
)
EXPORTED_RECORDS = f"SELECT * REPLACE ({_EMPTY_AS_NULL}) FROM insurance_records"

_UNPARSED = " ".join(
    f"WHEN cells[{position}] IS NOT NULL AND {name} IS NULL THEN '{name}'"
    for position, name in enumerate(RECORD_COLUMNS, start=1)
)
REJECTED_LINES = f"""
SELECT file_name, line_no, line_text,
       CASE WHEN len(cells) < 50 THEN 'too_few_cells'
            WHEN len(cells) > 50 THEN 'too_many_cells'
            WHEN unparsed IS NOT NULL THEN 'bad_cell'
            WHEN missing IS NOT NULL THEN 'missing_required' END AS reason,
       CASE WHEN len(cells) = 50 THEN coalesce(unparsed, missing) END AS bad_column
FROM (
    SELECT *, CASE {_UNPARSED} END AS unparsed,
           CASE WHEN id IS NULL THEN 'id'
                WHEN nld_id IS NULL THEN 'nld_id'
                WHEN so_so_bhxh IS NULL THEN 'so_so_bhxh'
                WHEN created_at IS NULL THEN 'created_at' END AS missing
    FROM {PARSED_LINES}
)
WHERE reason IS NOT NULL
"""

_AS_TEXT = ", ".join(f"{name}::VARCHAR" for name in RECORD_COLUMNS)
_CELLS = f"unnest({list(RECORD_COLUMNS)}) AS column_name, unnest([{_AS_TEXT}]) AS value"
COLUMN_DRIFT = f"""
WITH delivered AS MATERIALIZED (
    SELECT *, count(*) AS n FROM (SELECT file_name, {_CELLS} FROM {LOADED_LINES}) GROUP BY ALL
), archived AS (
    SELECT *, count(*) AS m FROM (SELECT {_CELLS} FROM insurance_records) GROUP BY ALL
), shares AS (
    SELECT file_name, column_name, value, sum(n) AS file_rows, sum(m) AS archive_rows,
           sum(n) / sum(sum(n)) OVER whole AS p, sum(m) / nullif(sum(sum(m)) OVER whole, 0) AS q
    FROM (
        SELECT *, 0 AS m FROM delivered
        UNION ALL SELECT file_name, column_name, value, 0, m
        FROM archived, (SELECT DISTINCT file_name FROM delivered)
    )
    GROUP BY file_name, column_name, value
    WINDOW whole AS (PARTITION BY file_name, column_name)
)
SELECT file_name, column_name, sum(p * (value IS NULL)::INTEGER) AS null_share,
       sum(q * (value IS NULL)::INTEGER) AS archive_null_share,
       if(column_name IN {CATEGORICAL_COLUMNS}, fsum(abs(p - q)) / 2, NULL) AS distance,
       if(column_name IN {CATEGORICAL_COLUMNS},
          sum(if(value IS NOT NULL AND archive_rows = 0, file_rows, 0)), NULL
       )::BIGINT AS unseen_rows
FROM shares GROUP BY file_name, column_name
"""
