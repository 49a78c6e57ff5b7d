"""Apply change request batches to the person table, handling late and duplicate deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverbook.operators.cleaning import latest_per_key, drop_null_rows
from coverbook.plans.persons.table import person_rows, create_scratch_table
from coverbook.schemas import INSURANCE_NUMBER, REQUEST_RECENCY, REQUEST_SCHEMA
from coverbook.sources.inputs import InputTables
from coverbook.sources.scratch import scratch_path
from coverbook.tables import VersionedTable

_WRITER_ID = "change-requests"


def filter_valid_requests(requests: DataFrame) -> DataFrame:
    """Return the insert, update and delete requests with a non-null insurance number."""
    is_valid_type = F.col("change_type").isin("insert", "update", "delete")
    return drop_null_rows(requests, [INSURANCE_NUMBER]).where(is_valid_type)


def apply_requests(
    table: VersionedTable, ledger_location: str, requests: DataFrame
) -> None:
    """Apply each new ``batch_no`` as one snapshot, using the latest request per insurance number.

    A delete removes all rows for its number; an insert or update leaves exactly one. The ledger
    records applied requests, including deletes as tombstones, so a late, older request cannot
    restore a deleted row even if ``requests`` holds only the latest delivery. Batches may arrive
    out of order. Already applied batches are skipped unless a table rollback has reverted them.
    """
    ledger = VersionedTable.create(
        table.spark, ledger_location, REQUEST_SCHEMA, ["batch_no"], if_not_exists=True
    )
    requests = filter_valid_requests(requests)
    for batch in ledger.pending(_WRITER_ID, requests, "batch_no"):
        batch_requests = requests.where(F.col("batch_no") == batch.number)
        ledger.append(_latest_pending_requests(batch_requests, ledger.read()), batch)
    ledger_entries = ledger.read()
    for batch in ledger.commits.latest().applied(_WRITER_ID):
        changes = ledger_entries.where(F.col("batch_no") == batch.number)
        upserts = person_rows(changes.where(F.col("change_type") != "delete"))
        table.replace_keys(changes.select(INSURANCE_NUMBER), upserts, batch)


def apply_change_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the monthly change requests to the person table and return it."""
    inputs = InputTables(spark, data_dir)
    table = create_scratch_table(inputs.persons())
    apply_requests(table, scratch_path(spark, "ledger"), inputs.requests())
    return table.read()


def _latest_pending_requests(
    requests: DataFrame, ledger_entries: DataFrame
) -> DataFrame:
    """Return each number's latest request if it is strictly newer than its ledger entries."""
    recency = F.struct(*REQUEST_RECENCY)
    latest_requests = latest_per_key(
        requests, [INSURANCE_NUMBER], REQUEST_RECENCY
    ).select(REQUEST_SCHEMA.names)
    applied = ledger_entries.select(
        F.col(INSURANCE_NUMBER).alias("decided"), recency.alias("in_force")
    )
    is_superseded = (F.col(INSURANCE_NUMBER) == F.col("decided")) & (
        recency <= F.col("in_force")
    )
    return latest_requests.join(applied, is_superseded, "left_anti")
