"""A materialized province summary, refreshed incrementally from the person table's change feed."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverbook.functions.text import numeric_code
from coverbook.plans.persons.requests import apply_requests
from coverbook.plans.persons.table import create_scratch_table
from coverbook.schemas import AGE, BIGINT, VALID_AGE_RANGE, PROVINCE, build_schema
from coverbook.sources.inputs import InputTables
from coverbook.sources.scratch import scratch_path
from coverbook.tables import Batch, VersionedTable

# Store sums rather than means, since only sums can be updated from added and removed rows.
SUMMARY_SCHEMA = build_schema(
    ma_tinh=BIGINT, person_rows=BIGINT, aged_rows=BIGINT, age_sum=BIGINT
)

_WRITER_ID = "province-summary"


def refresh_summary(table: VersionedTable, location: str) -> DataFrame:
    """Refresh the summary at ``location`` and return each province's row count and mean age.

    The aggregates and their source snapshot ID are committed atomically, so an interrupted run
    cannot lose or double-count a change. A full recompute happens only on the first refresh or
    when that snapshot has expired.
    """
    summary = VersionedTable.create(
        table.spark, location, SUMMARY_SCHEMA, if_not_exists=True
    )
    refreshes = summary.commits.latest().applied(_WRITER_ID)
    source_state = table.commits.latest()
    last_synced_id = refreshes[-1].number if refreshes else None
    if source_state.current_id != last_synced_id:
        if last_synced_id and last_synced_id >= source_state.first_kept:
            sign = F.when(F.col("change") == "added", 1).otherwise(-1)
            changes = table.changes(last_synced_id, source_state.current_id)
            terms = _weighted_summary_terms(changes, sign * F.col("copies")).union(
                summary.read()
            )
        else:
            terms = _weighted_summary_terms(
                table.read(source_state.current_id), F.lit(1)
            )
        totals = (
            terms.groupBy(PROVINCE)
            .sum(*SUMMARY_SCHEMA.names[1:])
            .toDF(*SUMMARY_SCHEMA.names)
        )
        summary.replace_all(
            totals.where("person_rows > 0"), Batch(_WRITER_ID, source_state.current_id)
        )
    mean_age = F.try_divide("age_sum", "aged_rows").alias("mean_age")
    return summary.read().select(PROVINCE, "person_rows", mean_age)


def refresh_province_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change requests batch by batch; return the summary before and after each."""
    inputs = InputTables(spark, data_dir)
    table = create_scratch_table(inputs.persons())
    requests = inputs.requests()
    ledger_path = scratch_path(spark, "ledger")
    summary_path = scratch_path(spark, "summary")
    summaries = [refresh_summary(table, summary_path)]
    for (batch_no,) in sorted(requests.select("batch_no").distinct().collect()):
        apply_requests(
            table, ledger_path, requests.where(F.col("batch_no") == batch_no)
        )
        summaries.append(refresh_summary(table, summary_path))
    numbered = (
        df.select(F.lit(n).alias("refresh_no"), "*") for n, df in enumerate(summaries)
    )
    return reduce(DataFrame.union, numbered)


def _weighted_summary_terms(persons: DataFrame, weight: Column) -> DataFrame:
    """Return each row's contribution to its province's sums, multiplied by ``weight``."""
    age_weight = F.when(F.col(AGE).between(*VALID_AGE_RANGE), weight).otherwise(0)
    terms = persons.select(
        numeric_code(PROVINCE), weight, age_weight, age_weight * F.zeroifnull(AGE)
    )
    return terms.toDF(*SUMMARY_SCHEMA.names)
