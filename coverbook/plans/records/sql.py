"""DuckDB reference queries for the raw record jobs."""

from coverbook.plans.sql_parts import (
    DISTINCT_RECORDS,
    NEWEST_FIRST,
    month,
    months,
    with_bucket,
)
from coverbook.schemas import RECORD_COLUMNS, RECORD_SCHEMA, TEXT

COLUMN_PROFILES = " UNION ALL ".join(f"""
    SELECT '{field.name}' AS column_name, count(*) AS row_count,
           count(*) - count(cell) AS null_count, count(DISTINCT cell) AS distinct_count,
           CASE WHEN {field.dataType == TEXT}
                THEN count(*) FILTER (trim(cell::VARCHAR, ' ') = '') END AS blank_count,
           CASE WHEN {field.dataType == TEXT}
                THEN max(length(cell::VARCHAR))::INTEGER END AS max_length
    FROM (SELECT {field.name} AS cell FROM insurance_records)
    """ for field in RECORD_SCHEMA)

RULE_VIOLATIONS = f"""
SELECT * FROM (
    SELECT id, unnest([
        CASE WHEN nld_id IS NULL OR so_so_bhxh IS NULL OR created_at IS NULL
             THEN 'missing_required' END,
        CASE WHEN thang_bd IS NOT NULL AND {month("thang_bd")} IS NULL
               OR thang_kt IS NOT NULL AND {month("thang_kt")} IS NULL THEN 'bad_month' END,
        CASE WHEN {month("thang_bd")} > {month("thang_kt")} THEN 'reversed_period' END,
        CASE WHEN {months("tg_bhxh_bb")} > {months("tg_bhxh")} THEN 'compulsory_above_total' END,
        CASE WHEN is_errors NOT IN (0, 1) OR nghi_viec NOT IN (0, 1)
               OR is_continue NOT IN (0, 1) OR truy_dong NOT IN (0, 1) THEN 'bad_flag' END,
        CASE WHEN dd_ty_le_no_bhxh NOT BETWEEN 0 AND 1 OR dd_ty_le_no_bhyt NOT BETWEEN 0 AND 1
               OR dd_ty_le_no_bhtn NOT BETWEEN 0 AND 1 OR dd_ty_le_no_tnld NOT BETWEEN 0 AND 1
             THEN 'bad_ratio' END
    ]) AS rule, so_so_bhxh
    FROM {DISTINCT_RECORDS}
)
WHERE rule IS NOT NULL
"""

LATE_RECORDS = f"""
SELECT id, so_so_bhxh, created_at, seen_until,
       (epoch_us(seen_until) - epoch_us(created_at)) // 1000000 AS late_seconds,
       coalesce(so_so_bhxh IS NOT NULL AND number_seen_until > created_at, false) AS stale
FROM (
    SELECT *,
           max(created_at) OVER (
               ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS seen_until,
           max(created_at) OVER (
               PARTITION BY so_so_bhxh ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS number_seen_until
    FROM {DISTINCT_RECORDS}
)
WHERE epoch_us(seen_until) - epoch_us(created_at) > 86400000000
"""

_NUMBER_COUNTS = """(
    SELECT trim(so_so_bhxh, ' ') AS number, count(*) AS n
    FROM insurance_records WHERE so_so_bhxh IS NOT NULL GROUP BY ALL
)"""
BUCKET_STATS = f"""
SELECT hash_partition, coalesce(sum(n), 0)::BIGINT AS row_count, count(number) AS number_count,
       first(number ORDER BY n DESC, number) AS top_number, coalesce(max(n), 0) AS top_number_rows
FROM (SELECT range::INTEGER AS hash_partition FROM range(200))
LEFT JOIN {with_bucket(_NUMBER_COUNTS, "number")} USING (hash_partition)
GROUP BY hash_partition
"""

EXACT_DISTINCT_NUMBERS = """
SELECT period, count(*) AS row_count, count(DISTINCT so_so_bhxh) AS number_count
FROM (
    SELECT so_so_bhxh, created_at AT TIME ZONE 'UTC' AS made,
           unnest([strftime(made, '%Y-%m'), strftime(made, '%Y'), 'all']) AS period
    FROM insurance_records WHERE so_so_bhxh IS NOT NULL AND created_at IS NOT NULL
)
GROUP BY period
"""

HOT_NUMBERS = """
SELECT so_so_bhxh, count(*) AS row_estimate, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM insurance_records WHERE so_so_bhxh IS NOT NULL
GROUP BY so_so_bhxh QUALIFY row_estimate * 1000 >= total_rows
"""

RANKED_VERSIONS = f"""
SELECT id, nld_id, so_so_bhxh, created_at,
       row_number() OVER (PARTITION BY so_so_bhxh ORDER BY {NEWEST_FIRST})::INTEGER AS rank
FROM insurance_records
"""

VALIDITY_INTERVALS = f"""
WITH marked AS (
    SELECT *, lag(id) OVER history IS NULL
              OR nld_id IS DISTINCT FROM lag(nld_id) OVER history
              OR dd_ma_don_vi IS DISTINCT FROM lag(dd_ma_don_vi) OVER history
              OR nghi_viec IS DISTINCT FROM lag(nghi_viec) OVER history AS opens
    FROM {DISTINCT_RECORDS} WHERE so_so_bhxh IS NOT NULL AND created_at IS NOT NULL
    WINDOW history AS (PARTITION BY so_so_bhxh ORDER BY created_at, id)
), numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY so_so_bhxh ORDER BY created_at, id) AS run
    FROM marked
), runs AS (
    SELECT so_so_bhxh, run::INTEGER AS version_no, nld_id, dd_ma_don_vi, nghi_viec,
           first(id ORDER BY created_at, id) AS first_id, min(created_at) AS valid_from,
           count(*) AS record_count
    FROM numbered GROUP BY ALL
)
SELECT * EXCLUDE (record_count),
       lead(valid_from) OVER (PARTITION BY so_so_bhxh ORDER BY version_no) AS valid_to, record_count
FROM runs
"""

_CHANGED = ", ".join(
    f"CASE WHEN {name} IS DISTINCT FROM lag({name}) OVER history THEN '{name}' END"
    for name in RECORD_COLUMNS
    if name not in ("id", "so_so_bhxh", "created_at")
)
FIELD_CHANGES = f"""
SELECT id, so_so_bhxh, previous_id, list_count(changed)::INTEGER AS changed_count,
       coalesce(list_aggregate(changed, 'string_agg', ','), '') AS changed_columns
FROM (
    SELECT id, so_so_bhxh, lag(id) OVER history AS previous_id, [{_CHANGED}] AS changed
    FROM {DISTINCT_RECORDS} WHERE so_so_bhxh IS NOT NULL
    WINDOW history AS (PARTITION BY so_so_bhxh ORDER BY created_at NULLS FIRST, id)
)
WHERE previous_id IS NOT NULL
"""

COVERAGE_REGRESSIONS = f"""
SELECT id, nld_id, so_so_bhxh, created_at, {months("tg_bhxh")} AS social_months,
       max(social_months) OVER (PARTITION BY nld_id ORDER BY created_at, id) AS peak_months
FROM {DISTINCT_RECORDS} WHERE nld_id IS NOT NULL AND created_at IS NOT NULL
QUALIFY social_months < peak_months
"""

RECORDS_AS_OF_REQUESTS = f"""
SELECT change_id, request.so_so_bhxh, changed_at, id AS record_id,
       created_at AS record_created_at, nld_id, dd_ma_don_vi
FROM person_changes AS request
LEFT JOIN insurance_records AS record
    ON record.so_so_bhxh = request.so_so_bhxh AND created_at <= changed_at
QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY {NEWEST_FIRST}) = 1
"""

RESPONSE_PERIODS = rf"""
SELECT id, period_no::INTEGER AS period_no, so_so_bhxh, period ->> 'unit' AS unit,
       period ->> 'from' AS from_month, period ->> 'to' AS to_month,
       CASE WHEN regexp_full_match(period ->> 'wage', '\d{{1,18}}')
            THEN try_cast(period ->> 'wage' AS BIGINT) END AS wage
FROM (
    SELECT id, so_so_bhxh, unnest(periods) AS period, generate_subscripts(periods, 1) AS period_no
    FROM (
        SELECT *, json_extract(CASE WHEN json_valid(raw_response) THEN raw_response END,
                               '$.periods[*]') AS periods
        FROM {DISTINCT_RECORDS}
    )
)
"""

_LINKABLE_RECORDS = """(
    SELECT id, nld_id, trim(so_so_bhxh, ' ') AS so_so_bhxh, created_at FROM insurance_records
    WHERE nld_id IS NOT NULL AND trim(so_so_bhxh, ' ') <> ''
)"""

# Label each worker ID in the "linking" relation with the smallest ID in its connected component.
_WORKER_LABELS = """
anchored AS (
    SELECT DISTINCT nld_id, min(nld_id) OVER (PARTITION BY so_so_bhxh) AS anchor FROM linking
), edges(here, there) AS (
    SELECT nld_id, anchor FROM anchored UNION SELECT anchor, nld_id FROM anchored
), reached(nld_id, origin) AS (
    SELECT nld_id, anchor FROM anchored
    UNION
    SELECT there, origin FROM reached JOIN edges ON here = nld_id WHERE origin < there
), labels AS (
    SELECT nld_id, min(origin) AS label FROM reached GROUP BY nld_id
)"""

WORKER_GROUPS = f"""
WITH RECURSIVE linking AS {_LINKABLE_RECORDS}, {_WORKER_LABELS}
SELECT nld_id, label AS group_id, worker_count, number_count
FROM labels JOIN (
    SELECT label, count(DISTINCT nld_id) AS worker_count, count(DISTINCT so_so_bhxh) AS number_count
    FROM linking JOIN labels USING (nld_id) GROUP BY label
) USING (label)
"""

GOLDEN_RECORDS = f"""
WITH RECURSIVE linking AS (
    FROM {_LINKABLE_RECORDS} QUALIFY count(DISTINCT nld_id) OVER (PARTITION BY so_so_bhxh) <= 5
), {_WORKER_LABELS}
SELECT label AS person_id, id, nld_id, so_so_bhxh, created_at,
       count(DISTINCT id) OVER (PARTITION BY label) AS record_count,
       count(DISTINCT so_so_bhxh) OVER (PARTITION BY label) AS number_count
FROM linking JOIN labels USING (nld_id)
QUALIFY row_number() OVER (PARTITION BY label ORDER BY {NEWEST_FIRST}) = 1
"""
