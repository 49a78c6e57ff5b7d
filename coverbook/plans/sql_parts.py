"""Pieces that the DuckDB statements of several jobs share.

The statements run over the input tables as views. They are written plainly, with none of the
jobs' provisions for scale, so that agreement between the two means something.
"""

from coverbook.schemas import BIGINT, INT, RATIO, RECORD_SCHEMA, TEXT, TIME

PERSON_SELECT_LIST = "so_so_bhxh, ho_ten, gioi_tinh, ma_tinh, tuoi"
NEWEST_FIRST = "created_at DESC NULLS LAST, id DESC NULLS LAST"

_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d+)?)?"
_CELL_CASTS = {
    TEXT: "CELL",
    INT: r"CASE WHEN regexp_full_match(CELL, '[+-]?\d+') THEN try_cast(CELL AS INTEGER) END",
    BIGINT: r"CASE WHEN regexp_full_match(CELL, '[+-]?\d+') THEN try_cast(CELL AS BIGINT) END",
    RATIO: r"""CASE WHEN regexp_full_match(CELL, '[+-]?[\d.]+')
                    THEN try_cast(CELL AS DECIMAL(10, 4)) END""",
    TIME: rf"""CASE WHEN regexp_full_match(CELL, '{_TIMESTAMP_PATTERN}')
                    THEN try_cast(CELL AS TIMESTAMP) AT TIME ZONE 'UTC'
                    WHEN regexp_full_match(CELL, '{_TIMESTAMP_PATTERN}(Z|[+-]\d\d:\d\d)')
                    THEN try_cast(CELL AS TIMESTAMPTZ) END""",
}


def code(column: str) -> str:
    """A province code as a number."""
    return rf"""CASE WHEN regexp_full_match(trim({column}, ' '), '\d{{1,18}}')
                     THEN try_cast({column} AS BIGINT) END"""


def month(column: str) -> str:
    """The first day of a valid month."""
    return rf"""CASE WHEN regexp_full_match({column}, '(0[1-9]|1[0-2])/(19|20)\d\d')
                     THEN try_strptime({column}, '%m/%Y')::DATE
                     WHEN regexp_full_match({column}, '(19|20)\d\d(0[1-9]|1[0-2])')
                     THEN try_strptime({column}, '%Y%m')::DATE END"""


def months(pair: str) -> str:
    """A pair of years and months as months."""
    return f"(12 * nam_{pair}::BIGINT + thang_{pair})"


def select_masters(records: str) -> str:
    """The master records of a relation of raw records."""
    return f"""(
        SELECT * REPLACE (nld_id::VARCHAR AS nld_id, trim(so_so_bhxh, ' ') AS so_so_bhxh)
        FROM (
            SELECT *, row_number() OVER (
                PARTITION BY so_so_bhxh ORDER BY {NEWEST_FIRST}, nld_id DESC NULLS LAST
            )::INTEGER AS rank
            FROM {records}
        )
        WHERE rank = 1 AND nld_id IS NOT NULL AND so_so_bhxh IS NOT NULL
    )"""


def with_bucket(relation: str, key: str = "so_so_bhxh") -> str:
    """A relation with ``hash_partition``: Murmur3 with seed 42, each tail byte as its own block."""

    def times(value: str, factor: int) -> str:
        return f"(({value})::HUGEINT * {factor} % 4294967296)::BIGINT"

    def rotated(value: str, bits: int) -> str:
        return f"((({value}) << {bits}) % 4294967296 + (({value}) >> {32 - bits}))"

    block = times(rotated(times("k", 0xCC9E2D51), 15), 0x1B873593)
    return f"""(
        SELECT * EXCLUDE (bytes, blocks, h0, h1, h2, h3),
               (least(h3, 4294967296 - h3) % 200)::INTEGER AS hash_partition
        FROM (
            SELECT *, {times("xor(h0, h0 >> 16)", 0x85EBCA6B)} AS h1,
                   {times("xor(h1, h1 >> 13)", 0xC2B2AE35)} AS h2, xor(h2, h2 >> 16) AS h3
            FROM (
                SELECT *, xor(len(bytes), list_reduce(
                    [42::BIGINT] || [{block} FOR k IN blocks],
                    lambda h, k: ({rotated("xor(h, k)", 13)} * 5 + {0xE6546B64}) % 4294967296
                )) AS h0
                FROM (
                    SELECT *,
                        [bytes[i] + 256 * (bytes[i + 1] + 256 * (bytes[i + 2] + 256 * bytes[i + 3]))
                         FOR i IN range(1, len(bytes) - 2, 4)]
                        || [if(b < 128, b, b + 4294967040) FOR b IN bytes[len(bytes) // 4 * 4 + 1:]]
                        AS blocks
                    FROM (
                        SELECT *, [('0x' || pair)::BIGINT
                                   FOR pair IN regexp_extract_all(hex({key}), '..')] AS bytes
                        FROM {relation}
                    )
                )
            )
        )
    )"""


def with_numeric_province(persons: str) -> str:
    """The person columns of a relation, with the province code as a number."""
    columns = PERSON_SELECT_LIST.replace("ma_tinh", f"{code('ma_tinh')} AS ma_tinh")
    return f"(SELECT {columns} FROM {persons})"


_TYPED_CELLS = ",\n".join(
    _CELL_CASTS[field.dataType].replace("CELL", f"cells[{place}]") + f" AS {field.name}"
    for place, field in enumerate(RECORD_SCHEMA, start=1)
)

PARSED_LINES = rf"""(
    SELECT *, {_TYPED_CELLS}
    FROM (
        SELECT *, [
            nullif(if(c LIKE '"%"', regexp_replace(c[2:-2], '\\(["\\])', '\1', 'g'), c), '')
            FOR c IN regexp_extract_all(line_text || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1)
        ] AS cells
        FROM insurance_csv
        WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
    )
)"""
LOADED_LINES = f"(FROM {PARSED_LINES} WHERE trim(line_text, ' ' || chr(9)) <> '')"
CSV_RECORDS = (
    f"(SELECT * EXCLUDE (file_name, line_no, line_text, cells) FROM {LOADED_LINES})"
)
DISTINCT_RECORDS = "(SELECT DISTINCT * FROM insurance_records)"
MASTERS = select_masters("insurance_records")

LATEST_REQUESTS = """(
    SELECT * FROM person_changes
    WHERE so_so_bhxh IS NOT NULL AND change_type IN ('insert', 'update', 'delete')
    QUALIFY row_number() OVER (PARTITION BY so_so_bhxh ORDER BY changed_at DESC, change_id DESC) = 1
)"""
