"""Stream registration forms and change requests into versioned tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType

from coverbook.plans.persons.partitions import with_numeric_province
from coverbook.plans.persons.requests import filter_valid_requests
from coverbook.schemas import (
    BIGINT,
    INSURANCE_NUMBER,
    OCCUPATION,
    PERSON_COLUMNS,
    PERSON_SCHEMA,
    PROVINCE,
    REQUEST_RECENCY,
    TIME,
    extend_schema,
)
from coverbook.sources.inputs import InputTables
from coverbook.streaming.replay import replay_rows
from coverbook.streaming.runner import StreamRunner, ensure_live_table
from coverbook.tables import VersionedTable

PERSON_STATE_SCHEMA = extend_schema(
    PERSON_SCHEMA, deleted=BooleanType(), change_id=BIGINT, changed_at=TIME
)


def start_form_appends(
    forms: DataFrame, target: str, runner: StreamRunner
) -> StreamingQuery:
    """Append forms to a table partitioned by province, with one snapshot per micro-batch."""
    persons_df = with_numeric_province(
        forms.select("intake_id", *PERSON_COLUMNS, OCCUPATION)
    )
    table = VersionedTable.create(
        forms.sparkSession, target, persons_df.schema, [PROVINCE], if_not_exists=True
    )
    return runner.each_batch(persons_df, table.append)


def start_person_states(
    requests: DataFrame, target: str, runner: StreamRunner
) -> StreamingQuery:
    """Upsert the state of each insurance number from its latest valid change request.

    Deletes are kept as tombstones, with ``deleted`` set and the personal details nulled out.
    """
    detail_columns = [name for name in PERSON_COLUMNS if name != INSURANCE_NUMBER]
    is_deleted = F.col("change_type") == "delete"
    state = F.struct(
        *[F.when(~is_deleted, F.col(name)).alias(name) for name in detail_columns],
        is_deleted.alias("deleted"),
        *REQUEST_RECENCY,
    )
    latest_state = F.max_by(state, F.struct(*REQUEST_RECENCY)).alias("latest")
    states_df = (
        filter_valid_requests(requests)
        .groupBy(INSURANCE_NUMBER)
        .agg(latest_state)
        .select(INSURANCE_NUMBER, "latest.*")
    )
    table = ensure_live_table(requests.sparkSession, target, PERSON_STATE_SCHEMA)
    return runner.upsert_into(states_df, table, INSURANCE_NUMBER)


def stream_append_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the registration forms into the partitioned table and return its rows."""
    target = replay_rows(InputTables(spark, data_dir).forms(), start_form_appends)
    return VersionedTable(spark, target).read()


def stream_person_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change requests and return the final state of each insurance number."""
    target = replay_rows(InputTables(spark, data_dir).requests(), start_person_states)
    return VersionedTable(spark, target).read()
