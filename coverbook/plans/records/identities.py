"""Entity resolution for worker IDs and insurance numbers linked transitively through records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverbook.functions.text import non_blank
from coverbook.operators.cleaning import drop_null_rows
from coverbook.operators.components import connected_components
from coverbook.operators.skew import lookup_join
from coverbook.schemas import INSURANCE_NUMBER, RECORD_RECENCY, WORKER_ID
from coverbook.sources.inputs import InputTables
from coverbook.sources.scratch import materialize

# An insurance number shared by more worker IDs than this is a placeholder, not an identifier.
MAX_WORKERS_PER_NUMBER = 5


def find_worker_groups(records: DataFrame) -> DataFrame:
    """Return each worker ID with the minimum ID and size of its connected component."""
    links = _with_anchor(
        _filter_linkable_records(records).select(WORKER_ID, INSURANCE_NUMBER).distinct()
    )
    workers = links.groupBy(WORKER_ID).agg(F.count_if("is_anchor").alias("numbers"))
    workers = materialize(_with_component(workers, links), "workers")
    groups = workers.groupBy("component").agg(
        F.min(WORKER_ID).alias("group_id"),
        F.count("*").alias("worker_count"),
        F.sum("numbers").alias("number_count"),
    )
    return lookup_join(workers, groups, ["component"]).drop("component", "numbers")


def build_golden_records(
    records: DataFrame, max_workers: int = MAX_WORKERS_PER_NUMBER
) -> DataFrame:
    """Return each person's latest record across all their worker IDs and insurance numbers.

    Records whose number is shared by more than ``max_workers`` IDs are excluded, since such a
    placeholder would merge unrelated people into one entity.
    """
    record_columns = (*RECORD_RECENCY, WORKER_ID, INSURANCE_NUMBER)
    links = (
        _filter_linkable_records(records)
        .select(*record_columns)
        .distinct()
        .groupBy(WORKER_ID, INSURANCE_NUMBER)
    )
    links = links.agg(
        F.count("*").alias("records"), F.max(F.struct(*record_columns)).alias("newest")
    )
    links = _with_anchor(links).where(F.col("sharers") <= max_workers)
    workers = links.groupBy(WORKER_ID).agg(
        F.max("newest").alias("newest"),
        F.sum("records").alias("records"),
        F.count_if("is_anchor").alias("numbers"),
    )
    persons = _with_component(workers, links).groupBy("component")
    persons = persons.agg(
        F.min(WORKER_ID).alias("person_id"),
        F.max("newest").alias("newest"),
        F.sum("records").alias("record_count"),
        F.sum("numbers").alias("number_count"),
    )
    golden_columns = [
        f"newest.{name}" for name in ("id", WORKER_ID, INSURANCE_NUMBER, "created_at")
    ]
    return persons.select("person_id", *golden_columns, "record_count", "number_count")


def link_worker_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the archive's worker IDs that are transitively linked by shared insurance numbers."""
    return find_worker_groups(InputTables(spark, data_dir).records())


def golden_worker_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one golden record for each resolved person in the archive."""
    return build_golden_records(InputTables(spark, data_dir).records())


def _filter_linkable_records(records: DataFrame) -> DataFrame:
    return drop_null_rows(
        records.withColumn(INSURANCE_NUMBER, non_blank(INSURANCE_NUMBER)),
        [WORKER_ID, INSURANCE_NUMBER],
    )


def _with_anchor(links: DataFrame) -> DataFrame:
    """Add each insurance number's minimum worker ID (``anchor``) and worker count (``sharers``).

    Linking each worker to the anchor needs one edge per worker rather than one per pair.
    """
    links = materialize(links, "links")
    number_stats = links.groupBy(INSURANCE_NUMBER).agg(
        F.min(WORKER_ID).alias("anchor"), F.count("*").alias("sharers")
    )
    anchored = materialize(
        lookup_join(links, number_stats, [INSURANCE_NUMBER]), "anchored-links"
    )
    return anchored.withColumn("is_anchor", F.col(WORKER_ID) == F.col("anchor"))


def _with_component(workers: DataFrame, links: DataFrame) -> DataFrame:
    """Add a connected component label to ``workers``, which has one row per worker ID.

    Most IDs share no insurance number and form singleton components.
    """
    labels = connected_components(links.select(WORKER_ID, "anchor")).toDF(
        WORKER_ID, "component"
    )
    labelled = workers.join(labels, WORKER_ID, "left")
    return labelled.withColumn("component", F.coalesce("component", WORKER_ID))
