"""Convert CSV delivery files to and from a table of numbered lines."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coverbook.schemas import RECORD_COLUMNS
from coverbook.sources.scratch import materialize, scratch_path

HEADER = ",".join(RECORD_COLUMNS).upper()
LINES_PER_CHUNK = 250_000


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under ``path`` as ``file_name``, ``line_no`` (1-based) and ``line_text``.

    Large files are read in parallel blocks. Each task numbers its own lines, and cumulative block
    line counts provide the offsets, so no file has to be sorted or processed by a single task.
    """
    raw_df = spark.read.text(path, recursiveFileLookup=True).select(
        delivery_file_name().alias("file_name"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("line_text"),
    )
    lines_df = materialize(raw_df, "lines")
    blocks_df = lines_df.groupBy("path", "block").agg(
        F.max("serial").alias("last"), F.count("*").alias("lines")
    )
    cumulative_lines = F.sum("lines").over(Window.partitionBy("path").orderBy("block"))
    offsets_df = blocks_df.select(
        "path", "block", (cumulative_lines - F.col("last")).alias("shift")
    )
    line_no = (F.col("serial") + F.col("shift")).alias("line_no")
    return lines_df.join(offsets_df, ["path", "block"]).select(
        "file_name", line_no, "line_text"
    )


def filter_data_lines(lines_df: DataFrame) -> DataFrame:
    """Drop each file's header and any lines that are empty or contain only spaces."""
    return lines_df.where((F.col("line_no") != 1) & (F.trim("line_text") != ""))


def restore_files(
    lines_df: DataFrame,
    output_dir: str | None = None,
    lines_per_piece: int = LINES_PER_CHUNK,
) -> str:
    """Append archived deliveries to ``output_dir`` as CSV files and return that path.

    ``output_dir`` defaults to a new scratch directory. Large deliveries are split into chunks so
    they can be written in parallel. Each chunk has a header row and its own directory,
    ``piece=<number>-<name>``, from which :func:`delivery_file_name` extracts the original name.
    """
    output_dir = output_dir or scratch_path(lines_df.sparkSession, "deliveries")
    line_text = F.col("line_text")
    chunk_index = F.floor(F.col("line_no") / lines_per_piece)
    body_df = lines_df.where(F.col("line_no") != 1).select(
        F.concat_ws("-", chunk_index, _encode_folder_name(F.col("file_name"))).alias(
            "piece"
        ),
        "line_no",
        "line_text",
    )
    is_chunk_start = (
        F.row_number().over(Window.partitionBy("piece").orderBy("line_no")) == 1
    )
    with_header_df = body_df.withColumn(
        "line_text", F.concat_ws("\n", F.when(is_chunk_start, HEADER), line_text)
    )
    sorted_df = with_header_df.sortWithinPartitions("piece", "line_no").drop("line_no")
    sorted_df.write.mode("append").partitionBy("piece").text(output_dir)
    return output_dir


def delivery_file_name() -> Column:
    """Return each row's original delivery file name, derived from the file metadata."""
    chunk_dir = F.regexp_substr(
        "_metadata.file_path", F.lit("/piece=-?[0-9]+-[^/]*(?=/[^/]*$)")
    )
    restored_name = F.translate(
        F.regexp_replace(chunk_dir, "^/piece=-?[0-9]+-", ""), "~", "%"
    )
    file_name = F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
    return F.url_decode(F.coalesce(restored_name, file_name))


def _encode_folder_name(name: Column) -> Column:
    """URL-encode ``name`` with ``~`` in place of ``%`` to avoid double escaping in paths or URIs."""
    return F.translate(
        F.replace(F.url_encode(name), F.lit("*"), F.lit("%2A")), "%", "~"
    )
