"""Parse the service responses stored in records as JSON strings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverbook.functions.text import digits_as_bigint
from coverbook.operators.cleaning import drop_null_rows
from coverbook.schemas import INSURANCE_NUMBER
from coverbook.sources.inputs import InputTables

_PERIOD_SCHEMA = "struct<unit: string, `from`: string, `to`: string, wage: string>"
_ENVELOPE_SCHEMA = f"array<struct<periods: array<{_PERIOD_SCHEMA}>, seal: string>>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_response_periods(response: Column | str) -> Column:
    """Return the ``periods`` array, or null if the response is not one complete JSON object.

    Spark's parser returns partial results for truncated JSON and ignores trailing content. To
    detect both, the response is wrapped in an array and followed by a sentinel (``seal``), which
    parses as the second of two elements only if the response is well formed. The sentinel holds
    the response's hash, so the response cannot spoof it.
    """
    checksum = F.hex(F.xxhash64(response))
    envelope = F.concat(
        F.lit("["), response, F.lit(',{"seal":"'), checksum, F.lit('"}]')
    )
    parsed = F.array(F.from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS))

    def extract_periods(elements: Column) -> Column:
        is_valid = (F.size(elements) == 2) & (F.get(elements, 1)["seal"] == checksum)
        return F.when(is_valid, F.get(elements, 0)["periods"])

    # Binding the result in a lambda keeps the optimizer from reparsing for each field access.
    return F.transform(parsed, extract_periods)[0]


def explode_contribution_periods(records: DataFrame) -> DataFrame:
    """Return one row per period in each distinct record's response, skipping failed responses."""
    responses = (
        drop_null_rows(records, ["raw_response"])
        .select("id", INSURANCE_NUMBER, "raw_response")
        .distinct()
    )
    periods = F.posexplode(parse_response_periods("raw_response")).alias("at", "period")
    return responses.select("id", INSURANCE_NUMBER, periods).select(
        "id",
        (F.col("at") + 1).alias("period_no"),
        INSURANCE_NUMBER,
        "period.unit",
        F.col("period.from").alias("from_month"),
        F.col("period.to").alias("to_month"),
        digits_as_bigint("period.wage").alias("wage"),
    )


def flatten_response_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the archive's service responses into employer, month and wage columns."""
    return explode_contribution_periods(InputTables(spark, data_dir).records())
