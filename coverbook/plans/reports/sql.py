"""DuckDB reference queries for the reports."""

from string import ascii_lowercase, ascii_uppercase

from coverbook.plans.sql_parts import (
    DISTINCT_RECORDS,
    MASTERS,
    NEWEST_FIRST,
    PERSON_SELECT_LIST,
    with_numeric_province,
    code,
    month,
    months,
)

_NORMALIZED_EMPLOYER = (
    f"translate(trim(dd_ma_don_vi, ' '), '{ascii_lowercase}', '{ascii_uppercase}')"
)


def _unnest_months(start_column: str, end_column: str) -> str:
    return f"unnest(generate_series({month(start_column)}, {month(end_column)}, INTERVAL 1 MONTH))::DATE"


ENRICHED_PERSONS = f"""
SELECT {PERSON_SELECT_LIST}, master_id, nld_id, dd_ma_don_vi, social_months
FROM insured_persons LEFT JOIN (
    SELECT so_so_bhxh AS number, id AS master_id, nld_id, dd_ma_don_vi,
           {months("tg_bhxh")} AS social_months
    FROM {MASTERS} WHERE so_so_bhxh <> ''
    QUALIFY row_number() OVER (PARTITION BY so_so_bhxh ORDER BY {NEWEST_FIRST}) = 1
) ON number = trim(so_so_bhxh, ' ')
"""

RECONCILED_NUMBERS = f"""
SELECT number AS so_so_bhxh, coalesce(m, 0) AS master_rows, coalesce(p, 0) AS person_rows,
       CASE WHEN p IS NULL THEN 'master_only' WHEN m IS NULL THEN 'person_only'
            WHEN m = 1 AND p = 1 THEN 'matched' ELSE 'ambiguous' END AS status
FROM (SELECT so_so_bhxh AS number, count(*) AS m FROM {MASTERS} GROUP BY number)
FULL JOIN (SELECT trim(so_so_bhxh, ' ') AS number, count(*) AS p FROM insured_persons GROUP BY ALL)
USING (number)
WHERE number <> ''
"""

DEMOGRAPHICS = f"""
SELECT ['province', 'region', 'total'][1 + grouping(vung) + grouping(listed.ma_tinh)] AS level,
       vung, listed.ma_tinh, count(*) AS person_rows,
       count(*) FILTER (gioi_tinh = 'M') AS male_rows,
       count(*) FILTER (gioi_tinh = 'F') AS female_rows,
       avg(tuoi) FILTER (tuoi BETWEEN 0 AND 120) AS mean_age
FROM {with_numeric_province("insured_persons")} AS person
LEFT JOIN (
    SELECT *, {code("ma_tinh")} AS code FROM provinces
    QUALIFY ma_tinh = min(ma_tinh) OVER (PARTITION BY code)
) AS listed ON code = person.ma_tinh
GROUP BY ROLLUP (vung, listed.ma_tinh)
"""

COVERAGE_BY_PROVINCE = f"""
SELECT ma_tinh, count(*) AS master_count,
       count(*) FILTER (nam_no_bhxh > 0 OR thang_no_bhxh > 0) AS in_arrears,
       avg({months("tg_bhxh")}) AS mean_months, median({months("tg_bhxh")}) AS median_months
FROM {MASTERS} LEFT JOIN (
    SELECT trim(so_so_bhxh, ' ') AS number, min(ma_tinh) AS ma_tinh
    FROM {with_numeric_province("insured_persons")} WHERE number <> '' GROUP BY number
) ON number = so_so_bhxh
GROUP BY ma_tinh
"""

AUDIT_SAMPLE = f"""
SELECT ma_tinh, number AS so_so_bhxh,
       row_number() OVER (PARTITION BY ma_tinh ORDER BY sha256(number))::INTEGER AS draw_no,
       count(*) OVER (PARTITION BY ma_tinh) AS stratum_size
FROM (SELECT DISTINCT ma_tinh, trim(so_so_bhxh, ' ') AS number
      FROM {with_numeric_province("insured_persons")} WHERE number <> '')
QUALIFY draw_no <= ceil(stratum_size / 20)
"""

DEBTORS = f"""
SELECT employer AS dd_ma_don_vi, fund, count(*) AS master_count,
       count(*) FILTER (ratio > 0) AS owing_count, avg(ratio) FILTER (ratio > 0) AS mean_ratio,
       max(ratio) AS max_ratio,
       rank() OVER (PARTITION BY fund ORDER BY owing_count DESC) AS debtor_rank
FROM (
    SELECT {_NORMALIZED_EMPLOYER} AS employer, unnest(['bhxh', 'bhyt', 'bhtn', 'tnld']) AS fund,
           unnest([dd_ty_le_no_bhxh, dd_ty_le_no_bhyt, dd_ty_le_no_bhtn, dd_ty_le_no_tnld]) AS ratio
    FROM {MASTERS} WHERE employer <> ''
)
GROUP BY employer, fund HAVING owing_count > 0
"""

EMPLOYER_TRANSITIONS = f"""
SELECT from_employer, to_employer, count(*) AS move_count, count(DISTINCT nld_id) AS worker_count,
       max(created_at) AS last_move_at
FROM (
    SELECT nld_id, created_at, {_NORMALIZED_EMPLOYER} AS to_employer,
           lag(to_employer) OVER (PARTITION BY nld_id ORDER BY created_at, id) AS from_employer
    FROM {DISTINCT_RECORDS}
    WHERE nld_id IS NOT NULL AND created_at IS NOT NULL AND to_employer <> ''
)
WHERE from_employer <> to_employer
GROUP BY from_employer, to_employer
"""

WAGE_BILLS = rf"""
WITH careers AS (
    SELECT nld_id, json_extract(CASE WHEN json_valid(raw_response) THEN raw_response END,
                                '$.periods[*]') AS periods
    FROM insurance_records WHERE nld_id IS NOT NULL AND len(periods) > 0
    QUALIFY row_number() OVER (PARTITION BY nld_id ORDER BY {NEWEST_FIRST}) = 1
), listed AS (
    SELECT nld_id, period ->> 'unit' AS dd_ma_don_vi, period ->> 'from' AS since,
           period ->> 'to' AS through, period ->> 'wage' AS wage
    FROM (SELECT nld_id, unnest(periods) AS period FROM careers)
), paid AS (
    SELECT nld_id, {_NORMALIZED_EMPLOYER} AS employer, {_unnest_months("since", "through")} AS paid_month,
           if(regexp_full_match(wage, '\d{{1,18}}'), try_cast(wage AS BIGINT), 0) AS wage
    FROM listed WHERE employer <> ''
)
SELECT employer AS dd_ma_don_vi, year(paid_month)::INTEGER AS year,
       count(DISTINCT nld_id) AS worker_count, count(*) AS worker_months,
       sum(wage)::DECIMAL(38, 0) AS wage_total
FROM paid GROUP BY ALL
"""

MONTHLY_HEADCOUNT = f"""
WITH periods AS (
    SELECT {month("thang_bd")} AS since, {month("thang_kt")} AS through
    FROM {MASTERS} WHERE since <= through
), calendar AS (
    SELECT unnest(generate_series(min(since), max(through), INTERVAL 1 MONTH))::DATE AS month_start
    FROM periods
)
SELECT month_start, count(since) AS headcount, count(*) FILTER (since = month_start) AS starts,
       count(*) FILTER (through = month_start) AS ends
FROM calendar LEFT JOIN periods ON month_start BETWEEN since AND through
GROUP BY month_start
"""

CONTRIBUTION_SPELLS = f"""
WITH covered AS (
    SELECT DISTINCT nld_id, {_unnest_months("tu_thang_dvi", "den_thang_dvi")} AS covered_month
    FROM insurance_records WHERE nld_id IS NOT NULL
), islands AS (
    SELECT *, 12 * year(covered_month) + month(covered_month)
              - row_number() OVER (PARTITION BY nld_id ORDER BY covered_month) AS island
    FROM covered
)
SELECT nld_id, row_number() OVER spells::INTEGER AS spell_no, min(covered_month) AS first_month,
       max(covered_month) AS last_month, count(*)::INTEGER AS month_count,
       (island - lag(island) OVER spells)::INTEGER AS gap_months
FROM islands GROUP BY nld_id, island
WINDOW spells AS (PARTITION BY nld_id ORDER BY island)
"""

OVERLAPPING_CONTRIBUTIONS = f"""
WITH doubled AS (
    SELECT nld_id, covered_month, count(DISTINCT employer) AS employers,
           12 * year(covered_month) + month(covered_month)
           - row_number() OVER (PARTITION BY nld_id ORDER BY covered_month) AS island
    FROM (
        SELECT nld_id, {_NORMALIZED_EMPLOYER} AS employer,
               {_unnest_months("tu_thang_dvi", "den_thang_dvi")} AS covered_month
        FROM insurance_records WHERE nld_id IS NOT NULL AND employer <> ''
    )
    GROUP BY nld_id, covered_month HAVING employers > 1
)
SELECT nld_id, min(covered_month) AS first_month, max(covered_month) AS last_month,
       count(*)::INTEGER AS month_count, max(employers) AS max_employers
FROM doubled GROUP BY nld_id, island
"""

COVERAGE_MONTHS = f"""
SELECT * FROM (
    SELECT unnest(['bhxh', 'bhtn', 'bhyt']) AS fund,
           unnest([{months("tg_bhxh")}, {months("tg_bhtn")}, {months("tg_bhyt")}]) AS months
    FROM {MASTERS}
)
WHERE months IS NOT NULL
"""
