"""Row-level operations implemented as DataFrame transformations.

Each operation returns change log entries, so a write stores only its changes rather than the whole
table. ``existing_df`` holds table rows with their row ids; ``new_df`` holds rows without ids.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coverbook.operators.cleaning import latest_per_key, drop_null_rows
from coverbook.schemas import BIGINT, extend_schema
from coverbook.tables.changelog import ADD, CHANGE, REMOVE, ROW_ID, StoredRows


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Match columns by name and cast them by SQL insert rules, which reject string-to-number casts."""
    if sorted(map(str.lower, df.columns)) != sorted(map(str.lower, schema.names)):
        raise ValueError(f"expected the columns {schema.names}, got {df.columns}")
    return df.to(schema)


def insert(new_df: DataFrame, schema: StructType) -> DataFrame:
    """Return log entries that insert rows into a table with the given ``schema``."""
    null_row_id = {name: F.lit(None).cast("bigint") for name in ROW_ID}
    return conform_to_schema(new_df, schema).withColumns(
        null_row_id | {CHANGE: F.lit(ADD)}
    )


def delete(existing_df: DataFrame) -> DataFrame:
    """Return log entries that delete the given rows."""
    return existing_df.withColumn(CHANGE, F.lit(REMOVE))


def replace(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return log entries that delete ``existing_df`` and insert ``new_df``."""
    return delete(existing_df).unionByName(insert(new_df, _table_schema(existing_df)))


def update(existing_df: DataFrame, assignments: Mapping[str, Column]) -> DataFrame:
    """Return log entries that apply ``assignments``, each evaluated against the original row."""
    return _build_update_entries(existing_df, _table_schema(existing_df), assignments)


def update_from(
    stored: StoredRows, source_df: DataFrame, key: str, assignments: Mapping[str, str]
) -> DataFrame:
    """Return log entries that update rows with values from ``source_df``, joined on ``key``.

    ``assignments`` maps each target column to its source column.
    """
    matched_df = _join_source_rows(
        stored, source_df, key, list(dict.fromkeys(assignments.values()))
    )
    update_exprs = {
        target_col: F.col("_source")[source_col]
        for target_col, source_col in assignments.items()
    }
    return _build_update_entries(matched_df, _table_schema(stored.added), update_exprs)


def merge(stored: StoredRows, source_df: DataFrame, key: str) -> DataFrame:
    """Return log entries that upsert ``source_df`` by ``key``, skipping unchanged rows."""
    schema = _table_schema(stored.added)
    source_df = conform_to_schema(source_df, schema)
    matched_df = _join_source_rows(stored, source_df, key, schema.names)
    changed_df = matched_df.where(F.struct(*schema.names) != F.col("_source"))
    update_exprs = {name: F.col("_source")[name] for name in schema.names}
    unmatched_df = drop_null_rows(source_df, [key]).join(
        stored.all().select(key).distinct(), key, "left_anti"
    )
    inserts_df = insert(
        unmatched_df.unionByName(source_df.where(F.isnull(key))), schema
    )
    return _build_update_entries(changed_df, schema, update_exprs).unionByName(
        inserts_df
    )


def drop_copies(stored: StoredRows) -> DataFrame:
    """Return log entries that deduplicate the table, keeping one copy of each row."""
    existing_df = stored.all()
    retained_ids_df = latest_per_key(
        existing_df, _table_schema(existing_df).names, ROW_ID
    ).select(*ROW_ID)
    return delete(existing_df.join(retained_ids_df, list(ROW_ID), "left_anti"))


def _table_schema(existing_df: DataFrame) -> StructType:
    return StructType(
        [field for field in existing_df.schema if field.name not in ROW_ID]
    )


def _join_source_rows(
    stored: StoredRows, source_df: DataFrame, key: str, value_columns: Sequence[str]
) -> DataFrame:
    """Inner-join stored rows to the source, adding its ``value_columns`` as a ``_source`` struct."""
    grouped = drop_null_rows(source_df, [key]).groupBy(key)
    aggregated_df = grouped.agg(
        F.count("*").alias("_rows"), F.first(F.struct(*value_columns)).alias("_source")
    )
    unique_key_check = F.assert_true(
        F.col("_rows") == 1, f"several source rows have the same {key}"
    )
    lookup_df = aggregated_df.where(unique_key_check.isNull()).drop("_rows")
    return stored.matching(lookup_df, [key], "inner")


def _build_update_entries(
    existing_df: DataFrame, schema: StructType, assignments: Mapping[str, Column]
) -> DataFrame:
    """Emit a remove entry and an add entry for each row in a single pass."""
    updated_df, new_columns = _with_new_values(existing_df, schema, assignments)
    null_row_id = [F.lit(None).cast("bigint").alias(name) for name in ROW_ID]
    remove_entry = F.struct(*schema.names, *ROW_ID, F.lit(REMOVE).alias(CHANGE))
    add_entry = F.struct(*new_columns, *null_row_id, F.lit(ADD).alias(CHANGE))
    return updated_df.select(F.inline(F.array(remove_entry, add_entry)))


def _with_new_values(
    existing_df: DataFrame, schema: StructType, assignments: Mapping[str, Column]
) -> tuple[DataFrame, list[Column]]:
    """Return the rows with ``_new_*`` values, cast as on insert, and the columns that select them."""
    assignments = {name.lower(): value for name, value in assignments.items()}
    if unknown_columns := assignments.keys() - set(map(str.lower, schema.names)):
        raise ValueError(
            f"the table has no column {', '.join(sorted(unknown_columns))}"
        )
    new_types = {f"_new_{field.name}": field.dataType for field in schema}
    new_exprs = {
        f"_new_{name}": assignments.get(name.lower(), F.col(name))
        for name in schema.names
    }
    extended_schema = extend_schema(
        schema, **dict.fromkeys(ROW_ID, BIGINT), **new_types
    )
    new_columns = [F.col(f"_new_{name}").alias(name) for name in schema.names]
    return existing_df.withColumns(new_exprs).to(extended_schema), new_columns
