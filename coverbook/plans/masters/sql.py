"""DuckDB SQL queries for the expected results of the master jobs."""

from coverbook.plans.sql_parts import (
    CSV_RECORDS,
    DISTINCT_RECORDS,
    MASTERS,
    NEWEST_FIRST,
    select_masters,
    month,
    months,
    with_bucket,
)

ARCHIVE_MASTERS = f"SELECT * FROM {MASTERS}"
BUCKETED_ARCHIVE_MASTERS = f"SELECT * FROM {with_bucket(MASTERS)}"
CSV_MASTERS = f"SELECT * FROM {select_masters(CSV_RECORDS)}"
BUCKETED_CSV_MASTERS = f"SELECT * FROM {with_bucket(select_masters(CSV_RECORDS))}"

RAW_AND_CLEAN_COUNTS = f"""
SELECT (SELECT count(*) FROM {CSV_RECORDS}) AS raw_rows,
       (SELECT count(*) FROM {select_masters(CSV_RECORDS)}) AS clean_rows
"""

CSV_BUCKET_SUMMARY = f"""
SELECT hash_partition, count(*) AS row_count, count(DISTINCT so_so_bhxh) AS number_count,
       min(id) AS min_id, max(id) AS max_id
FROM ({BUCKETED_CSV_MASTERS})
GROUP BY hash_partition
"""

UNIQUE_MASTERS = f"""
SELECT * REPLACE (nld_id::VARCHAR AS nld_id, trim(so_so_bhxh, ' ') AS so_so_bhxh)
FROM insurance_records
WHERE nld_id IS NOT NULL AND trim(so_so_bhxh, ' ') <> ''
QUALIFY row_number() OVER (PARTITION BY trim(so_so_bhxh, ' ') ORDER BY {NEWEST_FIRST}) = 1
"""

_MERGED = f"""(
    SELECT * REPLACE (nld_id::VARCHAR AS nld_id, trim(so_so_bhxh, ' ') AS so_so_bhxh)
    FROM (SELECT *, 'archive' AS origin FROM insurance_records
          UNION ALL SELECT *, 'delivery' FROM {CSV_RECORDS}) AS record
    WHERE nld_id IS NOT NULL AND trim(so_so_bhxh, ' ') <> ''
    QUALIFY row_number() OVER (
        PARTITION BY trim(so_so_bhxh, ' ') ORDER BY {NEWEST_FIRST}, origin, record.nld_id DESC
    ) = 1
)"""
MERGED_MASTERS = f"SELECT * FROM {with_bucket(_MERGED)}"

_REQUESTED = "(SELECT unnest(['XH9999999999', ' N/A ', '', 'XH99999']) AS requested)"
LOOKED_UP_MASTERS = f"""
SELECT requested, hash_partition, id, nld_id, created_at
FROM {with_bucket(_REQUESTED, "trim(requested, ' ')")}
LEFT JOIN {MASTERS} ON so_so_bhxh = trim(requested, ' ')
"""

PUBLISHED_MASTERS = " UNION ALL ".join(
    f"SELECT DATE '{day}' AS cutoff, id, so_so_bhxh, nld_id, created_at FROM "
    + select_masters(
        f"(FROM insurance_records WHERE created_at < TIMESTAMPTZ '{day} 00:00:00+00')"
    )
    for day in ("2023-07-01", "2024-01-01", "2024-07-01", "2025-01-01")
)

STANDARDIZED_MASTERS = rf"""
SELECT id, nld_id::BIGINT AS nld_id, so_so_bhxh,
       {month("thang_bd")} AS first_month, {month("thang_kt")} AS last_month,
       CASE WHEN regexp_full_match(den_ngay, '\d\d/\d\d/(19|20)\d\d')
            THEN try_strptime(den_ngay, '%d/%m/%Y')::DATE END AS leaving_date,
       {months("tg_bhxh")} AS social_months, {months("tg_bhtn")} AS unemployment_months,
       {months("tg_bhyt")} AS health_months, {months("no_bhxh")} AS arrears_months,
       CASE nghi_viec WHEN 1 THEN true WHEN 0 THEN false END AS has_left
FROM {MASTERS}
"""

RECORD_OUTCOMES = f"""
SELECT id, so_so_bhxh, copies, if(so_so_bhxh IS NULL, NULL, newest) AS newest_id,
       CASE WHEN so_so_bhxh IS NULL THEN 'no_number' WHEN id <> newest THEN 'superseded'
            WHEN nld_id IS NULL THEN 'no_worker' ELSE 'kept' END AS outcome
FROM (
    SELECT *, first(id) OVER (PARTITION BY so_so_bhxh ORDER BY {NEWEST_FIRST}) AS newest
    FROM (SELECT id, so_so_bhxh, nld_id, created_at, count(*) AS copies
          FROM insurance_records GROUP BY ALL)
)
"""

DROPPED_NUMBERS = f"""
WITH versions AS (
    SELECT *, row_number() OVER (PARTITION BY so_so_bhxh ORDER BY {NEWEST_FIRST}) AS place,
           count(*) OVER (PARTITION BY so_so_bhxh) AS record_count
    FROM {DISTINCT_RECORDS} WHERE so_so_bhxh IS NOT NULL
), fallback AS (
    FROM versions WHERE nld_id IS NOT NULL
    QUALIFY place = min(place) OVER (PARTITION BY so_so_bhxh)
)
SELECT so_so_bhxh, newest.id AS newest_id, newest.record_count, fallback.id AS fallback_id,
       fallback.nld_id AS fallback_nld_id, fallback.created_at AS fallback_created_at
FROM versions AS newest LEFT JOIN fallback USING (so_so_bhxh)
WHERE newest.place = 1 AND newest.nld_id IS NULL
"""

DUPLICATE_NUMBERS = f"""
SELECT so_so_bhxh, count(*) AS master_count, count(DISTINCT nld_id) AS worker_count,
       first(id ORDER BY {NEWEST_FIRST}) AS newest_id
FROM {MASTERS}
GROUP BY so_so_bhxh HAVING count(*) > 1
"""

LOAD_DIFFERENCES = f"""
WITH earlier AS (
    FROM insurance_records WHERE created_at < TIMESTAMPTZ '2024-01-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY so_so_bhxh ORDER BY {NEWEST_FIRST}) = 1
        AND nld_id IS NOT NULL AND so_so_bhxh IS NOT NULL
), later AS (
    FROM insurance_records
    QUALIFY row_number() OVER (PARTITION BY so_so_bhxh ORDER BY {NEWEST_FIRST}) = 1
        AND nld_id IS NOT NULL AND so_so_bhxh IS NOT NULL
)
SELECT so_so_bhxh,
       CASE WHEN earlier.id IS NULL THEN 'added' WHEN later.id IS NULL THEN 'removed'
            ELSE 'replaced' END AS change,
       earlier.id AS old_id, later.id AS new_id,
       coalesce(earlier.nld_id <> later.nld_id, false) AS worker_changed
FROM earlier FULL JOIN later USING (so_so_bhxh)
WHERE earlier.id IS DISTINCT FROM later.id
"""
