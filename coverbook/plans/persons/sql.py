"""DuckDB reference queries for the person table jobs."""

from coverbook.plans.sql_parts import (
    LATEST_REQUESTS,
    PERSON_SELECT_LIST,
    with_numeric_province,
    code,
)

# CTEs after_1 to after_4 hold the table state after each write of the pipeline.
_ROUTINE_CTES = f"""
after_1 AS (
    SELECT {PERSON_SELECT_LIST} FROM insured_persons
), after_2 AS (
    FROM after_1 UNION ALL SELECT {PERSON_SELECT_LIST} FROM person_intake
), deletes AS (
    FROM person_changes WHERE change_type = 'delete'
), after_3 AS (
    FROM after_2 ANTI JOIN deletes USING (so_so_bhxh)
), updates AS (
    SELECT so_so_bhxh, change_id, ho_ten AS new_name
    FROM person_changes WHERE change_type = 'update'
    QUALIFY row_number() OVER (PARTITION BY so_so_bhxh ORDER BY changed_at DESC, change_id DESC) = 1
), after_4 AS (
    SELECT so_so_bhxh, if(change_id IS NULL, ho_ten, new_name) AS ho_ten, gioi_tinh, ma_tinh, tuoi
    FROM after_3 LEFT JOIN updates USING (so_so_bhxh)
)"""

PERSON_TABLE_COLUMNS = """
SELECT 'masters' AS table_name, *, (SELECT count(*) FROM insured_persons) AS row_count
FROM (VALUES (1, 'so_so_bhxh', 'string'), (2, 'ho_ten', 'string'), (3, 'gioi_tinh', 'string'),
             (4, 'ma_tinh', 'string'), (5, 'tuoi', 'int')) AS t(position, column_name, data_type)
"""

APPENDED_PERSONS = f"WITH {_ROUTINE_CTES} SELECT * FROM after_2"

BATCH_WRITE_HISTORY = """
SELECT batch_no, row_number() OVER (ORDER BY batch_no)::INTEGER AS write_no, count(*) AS added_rows,
       (sum(count(*)) OVER (ORDER BY batch_no))::BIGINT AS total_rows
FROM insured_persons GROUP BY batch_no
"""

PERSONS_WITHOUT_INVALID_AGES = f"""
SELECT {PERSON_SELECT_LIST} FROM insured_persons WHERE (tuoi < 0 OR tuoi > 120) IS NOT TRUE
"""

PERSONS_WITH_INCREMENTED_AGE = """
SELECT so_so_bhxh, ho_ten, gioi_tinh, ma_tinh, if(tuoi BETWEEN 0 AND 120, tuoi + 1, tuoi) AS tuoi
FROM insured_persons
"""

PERSONS_AFTER_SCHEMA_EVOLUTION = f"""
SELECT {PERSON_SELECT_LIST}, NULL::VARCHAR AS nghe_nghiep FROM insured_persons
UNION ALL SELECT {PERSON_SELECT_LIST}, nghe_nghiep FROM person_intake
"""

PERSONS_SORTED_BY_NAME = f"""
SELECT rank() OVER (ORDER BY ho_ten NULLS FIRST) AS position, {PERSON_SELECT_LIST}
FROM insured_persons ORDER BY position
"""

PARTITIONED_PERSONS = f"SELECT * FROM {with_numeric_province('insured_persons')}"
FIRST_PROVINCE = f"{PARTITIONED_PERSONS} WHERE ma_tinh = 1"

REPLACED_PROVINCES = f"""
SELECT * FROM {with_numeric_province("insured_persons")} AS kept
ANTI JOIN {with_numeric_province("person_intake")} AS form ON form.ma_tinh IS NOT DISTINCT FROM kept.ma_tinh
UNION ALL FROM {with_numeric_province("person_intake")}
"""

MERGED_PROVINCES = f"""
SELECT so_so_bhxh, ho_ten, gioi_tinh, coalesce(new_code, ma_tinh) AS ma_tinh, tuoi
FROM {with_numeric_province("insured_persons")}
LEFT JOIN (
    SELECT {code("ma_tinh")} AS old_code, min({code("ma_tinh_moi")}) AS new_code
    FROM provinces GROUP BY old_code
) ON old_code = ma_tinh
"""

SNAPSHOT_HISTORY = f"""
WITH {_ROUTINE_CTES}, sizes AS (
    SELECT (SELECT count(*) FROM after_1) AS n1, (SELECT count(*) FROM after_2) AS n2,
           (SELECT count(*) FROM after_3) AS n3,
           (SELECT count(*) FROM after_3 JOIN updates USING (so_so_bhxh)) AS renamed
)
SELECT * FROM (
    SELECT 1, 'append', n1, 0, n1 FROM sizes
    UNION ALL SELECT 2, 'append', n2 - n1, 0, n2 FROM sizes
    UNION ALL SELECT 3, 'delete', 0, n2 - n3, n3 FROM sizes
    UNION ALL SELECT 4, 'overwrite', renamed, renamed, n3 FROM sizes
) AS t(write_no, operation, added_rows, removed_rows, total_rows)
WHERE added_rows + removed_rows > 0
"""

PERSONS_AT_LATEST_SNAPSHOT = (
    f"WITH {_ROUTINE_CTES} SELECT *, NULL::VARCHAR AS nghe_nghiep FROM after_4"
)
PERSONS_BEFORE_RENAMING = f"WITH {_ROUTINE_CTES} SELECT * FROM after_3"

EARLIER_SNAPSHOTS = f"""
WITH {_ROUTINE_CTES}
SELECT 1 AS write_no, * FROM after_1
UNION ALL SELECT 2, * FROM after_2 UNION ALL SELECT 3, * FROM after_3
"""

UNEXPIRED_SNAPSHOTS = f"""
WITH {_ROUTINE_CTES} SELECT 3 AS write_no, * FROM after_3 UNION ALL SELECT 4, * FROM after_4
"""

RESTORED_AND_ROLLED_BACK_SNAPSHOTS = f"""
WITH {_ROUTINE_CTES} SELECT 'current' AS state, * FROM after_2 UNION ALL SELECT 'undone', * FROM after_4
"""

NET_CHANGES = f"""
WITH {_ROUTINE_CTES}, weighted AS (
    SELECT 2 AS write_no, 1 AS weight, * FROM after_2 UNION ALL SELECT 2, -1, * FROM after_1
    UNION ALL SELECT 3, 1, * FROM after_3 UNION ALL SELECT 3, -1, * FROM after_2
    UNION ALL SELECT 4, 1, * FROM after_4 UNION ALL SELECT 4, -1, * FROM after_3
)
SELECT write_no, if(sum(weight) > 0, 'added', 'removed') AS change, {PERSON_SELECT_LIST},
       abs(sum(weight))::BIGINT AS copies
FROM weighted GROUP BY write_no, {PERSON_SELECT_LIST} HAVING sum(weight) <> 0
"""

SNAPSHOTS_AFTER_ERASURE = f"""
WITH {_ROUTINE_CTES}
SELECT * FROM (SELECT 1 AS write_no, * FROM after_1 UNION ALL SELECT 2, * FROM after_2) AS person
ANTI JOIN deletes ON nullif(trim(deletes.so_so_bhxh, ' '), '') = trim(person.so_so_bhxh, ' ')
"""

PERSONS_MERGED_WITH_FORMS = f"""
WITH forms AS (
    SELECT {PERSON_SELECT_LIST} FROM person_intake WHERE so_so_bhxh IS NOT NULL
    QUALIFY intake_id = max(intake_id) OVER (PARTITION BY so_so_bhxh)
)
SELECT {PERSON_SELECT_LIST} FROM insured_persons ANTI JOIN forms USING (so_so_bhxh)
UNION ALL SELECT forms.* FROM forms LEFT JOIN insured_persons USING (so_so_bhxh)
"""

PERSONS_WITH_OCCUPATIONS = f"""
SELECT {PERSON_SELECT_LIST}, nghe_nghiep
FROM insured_persons LEFT JOIN (
    SELECT so_so_bhxh, arg_max(nghe_nghiep, intake_id) AS nghe_nghiep
    FROM person_intake WHERE trim(nghe_nghiep, ' ') <> '' GROUP BY so_so_bhxh
) USING (so_so_bhxh)
"""

FORM_VALIDATION_RESULTS = """
WITH checked AS (
    SELECT intake_id, so_so_bhxh,
           CASE WHEN coalesce(trim(so_so_bhxh, ' '), '') = '' THEN 'no_number'
                WHEN (ma_tinh IN (SELECT ma_tinh FROM provinces)) IS NOT TRUE
                    THEN 'unknown_province'
                WHEN tuoi < 0 OR tuoi > 120 THEN 'bad_age'
                WHEN so_so_bhxh IN (SELECT so_so_bhxh FROM insured_persons) THEN 'already_stored'
           END AS fault
    FROM person_intake
), judged AS (
    SELECT intake_id, so_so_bhxh, coalesce(fault, if(
        intake_id = max(intake_id) OVER (PARTITION BY so_so_bhxh, fault), 'accepted', 'superseded'
    )) AS verdict
    FROM checked
)
SELECT *, (SELECT count(*) FROM insured_persons)
          + (SELECT count(*) FROM judged WHERE verdict = 'accepted') AS table_rows
FROM judged
"""

PERSONS_AFTER_REQUESTS = f"""
SELECT {PERSON_SELECT_LIST} FROM insured_persons ANTI JOIN {LATEST_REQUESTS} USING (so_so_bhxh)
UNION ALL SELECT {PERSON_SELECT_LIST} FROM {LATEST_REQUESTS} WHERE change_type <> 'delete'
"""

# DuckDB measures edit distance in bytes, so single-character edits are checked explicitly.
MISTYPED_NUMBERS = """
WITH named AS (
    SELECT DISTINCT trim(so_so_bhxh, ' ') AS number, trim(
        regexp_replace(replace(lower(strip_accents(ho_ten)), 'đ', 'd'), ' +', ' ', 'g'), ' '
    ) AS folded_name
    FROM insured_persons WHERE number <> '' AND folded_name <> ''
), pairs AS (
    SELECT folded_name, one.number AS a, other.number AS b
    FROM named AS one JOIN named AS other USING (folded_name) WHERE one.number < other.number
)
SELECT folded_name, a AS number_a, b AS number_b
FROM pairs
WHERE list_bool_or([
    left(a, i - 1) = left(b, i - 1)
    AND (a[i + 1:] = b[i + 1:] OR a[i + 1:] = b[i:] OR a[i:] = b[i + 1:])
    FOR i IN range(1, length(a) + 2)
])
"""

ALL_SNAPSHOTS = f"{EARLIER_SNAPSHOTS} UNION ALL SELECT 4, * FROM after_4"

DELETED_AND_RENAMED = f"""
WITH {_ROUTINE_CTES}, judged AS (
    SELECT *, EXISTS (FROM after_4 c WHERE c.so_so_bhxh = t.so_so_bhxh) AS remains,
           EXISTS (
               FROM after_4 c
               WHERE c.so_so_bhxh = t.so_so_bhxh AND c.ho_ten IS NOT DISTINCT FROM t.ho_ten
           ) AS named
    FROM after_2 t
)
SELECT ma_tinh, count(*) AS rows_then,
       (SELECT count(*) FROM after_4 c WHERE c.ma_tinh IS NOT DISTINCT FROM j.ma_tinh) AS rows_now,
       count(so_so_bhxh) FILTER (NOT remains) AS deleted_rows,
       count(*) FILTER (remains AND NOT named) AS renamed_rows
FROM judged j GROUP BY ma_tinh
"""

PROVINCES_AFTER_EACH_BATCH = f"""
WITH ranked AS (
    SELECT *, dense_rank() OVER (ORDER BY batch_no)::INTEGER AS arrival FROM person_changes
), refreshes AS (
    SELECT 0 AS refresh_no UNION SELECT arrival FROM ranked
), decisive AS (
    FROM refreshes JOIN ranked ON arrival <= refresh_no
    WHERE so_so_bhxh IS NOT NULL AND change_type IN ('insert', 'update', 'delete')
    QUALIFY row_number() OVER (
        PARTITION BY refresh_no, so_so_bhxh ORDER BY changed_at DESC, change_id DESC
    ) = 1
), states AS (
    SELECT refresh_no, {code("ma_tinh")} AS province, tuoi
    FROM (FROM refreshes, insured_persons) ANTI JOIN decisive USING (refresh_no, so_so_bhxh)
    UNION ALL SELECT refresh_no, {code("ma_tinh")}, tuoi FROM decisive WHERE change_type <> 'delete'
)
SELECT refresh_no, province AS ma_tinh, count(*) AS person_rows,
       avg(tuoi) FILTER (tuoi BETWEEN 0 AND 120) AS mean_age
FROM states GROUP BY ALL
"""
