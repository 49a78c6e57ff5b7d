"""Typed CSV I/O in two dialects: one for office deliveries and RFC 4180 for exports."""

import re

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from coverbook.schemas import TEXT, extend_schema

MALFORMED = "_malformed"

# Deliveries: one record per line, embedded quotes escaped as \", timestamps default to UTC.
DELIVERY_DIALECT = {
    "mode": "PERMISSIVE",
    "sep": ",",
    "quote": '"',
    "escape": "\\",
    "timeZone": "UTC",
}
DELIVERY_FILE_OPTIONS = DELIVERY_DIALECT | {
    "header": "true",
    "recursiveFileLookup": "true",
}

# Lines never contain a carriage return, so this separator reads each line as a single field.
_WHOLE_LINE_OPTIONS = {"sep": "\r", "quote": ""}
# Spark's CSV parser fails the job if a line has more fields than this.
_MAX_PARSER_COLUMNS = 20_480

# RFC 4180: embedded quotes doubled, line breaks allowed in quoted fields, whitespace preserved.
STANDARD_FILE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
}
_MICROSECOND_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Possessive quantifiers prevent a stack overflow in the regex engine on long fields.
QUOTED_CELL_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_CELL_PATTERN = f"({QUOTED_CELL_PATTERN}|[^,]*+),"


def read_csv(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Read delivery files with a header row; ``options`` override the dialect.

    Fields map to ``schema`` by position. Missing, empty and unparseable fields become null without
    affecting the rest of the row. Any number of extra fields is ignored, as are lines containing
    only spaces and tabs.
    """
    return scan_deliveries(spark.read, path, schema, options)


def scan_deliveries(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    schema: StructType,
    options: dict,
) -> DataFrame:
    """Read delivery files like :func:`read_csv`, using a batch or streaming reader.

    Lines are read whole so that extra fields can be truncated before parsing. With ``multiLine``
    enabled, records may span lines, so parsing is delegated to the reader instead.
    """
    overrides = {
        "sep" if name == "delimiter" else name: value for name, value in options.items()
    }
    dialect = DELIVERY_FILE_OPTIONS | {
        name: str(value) for name, value in overrides.items()
    }
    if ("multiline", "true") in {
        (name.lower(), value.lower()) for name, value in dialect.items()
    }:
        return reader.options(**dialect).schema(schema).csv(path)
    lines_df = (
        reader.options(**dialect | _WHOLE_LINE_OPTIONS).schema("line string").csv(path)
    )
    # The inline generator stops the optimizer from re-parsing the line for each downstream filter.
    return lines_df.select(
        F.inline(F.array(_parse_with_dialect(F.col("line"), schema, dialect)))
    )


def parse_line(line: Column | str, schema: StructType) -> Column:
    """Parse a delivery line into a struct, using the same parser as :func:`read_csv`.

    A trailing ``MALFORMED`` field is set if a value is unparseable or the field count is wrong.
    """
    line_col = F.col(line) if isinstance(line, str) else line
    extended_schema = extend_schema(schema, **{MALFORMED: TEXT})
    return _parse_with_dialect(
        line_col,
        extended_schema,
        DELIVERY_DIALECT | {"columnNameOfCorruptRecord": MALFORMED},
    )


def split_line(line: Column | str) -> Column:
    """Split a delivery line into an array of all its raw fields, preserving quotes."""
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_CELL_PATTERN), 1)


def write_standard_csv(df: DataFrame, path: str, rows_per_file: int = 500_000) -> None:
    """Write ``df`` as RFC 4180 CSV, overwriting ``path``.

    Rows per file are capped because files with multiline fields are not splittable on read.
    """
    writer = df.write.options(**STANDARD_FILE_OPTIONS, maxRecordsPerFile=rows_per_file)
    writer.csv(path, mode="overwrite", timestampFormat=_MICROSECOND_TIMESTAMP_FORMAT)


def read_standard_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an RFC 4180 CSV export. Empty strings are read as null."""
    return spark.read.options(**STANDARD_FILE_OPTIONS).csv(
        path, schema=schema, multiLine=True
    )


def _parse_with_dialect(
    line: Column, schema: StructType, dialect: dict[str, str]
) -> Column:
    """Parse a line into a struct.

    Lines long enough to exceed the parser's column limit are truncated to one extra field.
    """
    sep, quote, escape = (
        re.escape(dialect[name] or "\0") for name in ("sep", "quote", "escape")
    )
    escape_pattern = f"{escape}{quote if escape == quote else '.'}"
    quoted_pattern = f"{quote}(?:[^{quote}{escape}]++|{escape_pattern})*+{quote}"
    fields_pattern = (
        f"(?s)^(?:(?:{quoted_pattern}|(?:(?!{sep}).)*+){sep}){{{len(schema)}}}+"
    )
    truncated = F.when(
        F.octet_length(line) >= _MAX_PARSER_COLUMNS,
        F.regexp_substr(line, F.lit(fields_pattern)),
    )
    return F.from_csv(F.coalesce(truncated, line), schema.toDDL(), dialect)
