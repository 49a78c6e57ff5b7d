"""DuckDB reference queries that compute each streaming job's final result from the full input."""

from coverbook.plans.sql_parts import (
    DISTINCT_RECORDS,
    LATEST_REQUESTS,
    LOADED_LINES,
    code,
    select_masters,
    with_bucket,
)

LANDED_FILE_STATS = f"""
SELECT file_name, count(*) AS row_count, count(*) - count(so_so_bhxh) AS no_number_rows,
       count(*) - count(nld_id) AS no_worker_rows,
       min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM {LOADED_LINES} GROUP BY file_name
"""

DEDUPLICATED_RECORDS = f"SELECT * FROM {DISTINCT_RECORDS}"

_RECORDS_WITH_COUNTS = "(SELECT *, count(*) OVER (PARTITION BY so_so_bhxh) AS rows_seen FROM insurance_records)"
LIVE_MASTERS = f"""
SELECT id, nld_id, so_so_bhxh, created_at, rows_seen, hash_partition
FROM {with_bucket(select_masters(_RECORDS_WITH_COUNTS))}
"""

APPENDED_FORMS = f"""
SELECT intake_id, so_so_bhxh, ho_ten, gioi_tinh, {code("ma_tinh")} AS ma_tinh, tuoi, nghe_nghiep
FROM person_intake
"""

PERSON_STATES = f"""
SELECT so_so_bhxh, if(deleted, NULL, ho_ten) AS ho_ten, if(deleted, NULL, gioi_tinh) AS gioi_tinh,
       if(deleted, NULL, ma_tinh) AS ma_tinh, if(deleted, NULL, tuoi) AS tuoi,
       deleted, change_id, changed_at
FROM (SELECT *, change_type = 'delete' AS deleted FROM {LATEST_REQUESTS})
"""

HOURLY_STATS = """
SELECT date_trunc('hour', created_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
       count(*) AS row_count, count(*) - count(so_so_bhxh) AS no_number_rows,
       count(*) - count(nld_id) AS no_worker_rows, count(*) FILTER (is_errors = 1) AS flagged_rows
FROM insurance_records GROUP BY hour_start
"""

RECORD_BURSTS = """
WITH gaps AS (
    SELECT so_so_bhxh, created_at, epoch_us(created_at)
           - lag(epoch_us(created_at)) OVER (PARTITION BY so_so_bhxh ORDER BY created_at) AS gap
    FROM insurance_records WHERE so_so_bhxh IS NOT NULL AND created_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000000)
              OVER (PARTITION BY so_so_bhxh ORDER BY created_at) AS burst
    FROM gaps
)
SELECT so_so_bhxh, min(created_at) AS first_at, max(created_at) AS last_at, count(*) AS row_count
FROM numbered GROUP BY so_so_bhxh, burst HAVING count(*) >= 3
"""

UNREGISTERED_RECORDS = """
SELECT id, nld_id, trim(record.so_so_bhxh, ' ') AS so_so_bhxh, created_at
FROM insurance_records AS record
ANTI JOIN insured_persons AS person ON trim(person.so_so_bhxh, ' ') = trim(record.so_so_bhxh, ' ')
WHERE trim(record.so_so_bhxh, ' ') <> ''
"""
