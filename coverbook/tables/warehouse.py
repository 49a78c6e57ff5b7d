"""A catalog of versioned tables: ``namespace.table`` maps to ``<warehouse>/namespace/table``."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from coverbook.schemas import BIGINT, INT, TEXT, build_schema
from coverbook.sources.files import Storage
from coverbook.sources.literals import from_rows
from coverbook.tables.versioned import VersionedTable

COLUMN_LIST_SCHEMA = build_schema(
    table_name=TEXT, position=INT, column_name=TEXT, data_type=TEXT, row_count=BIGINT
)


@dataclass(frozen=True)
class Pin:
    """A named view of a table, pinned to a specific snapshot."""

    view: str
    table: str
    snapshot_id: int


class Warehouse:
    """A folder of namespaces that separate applications can share without a catalog service."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self._storage = Storage(spark, self.location)

    def create_namespace(self, namespace: str) -> None:
        """Create the namespace if it does not exist."""
        self._storage.make_folder(self._folder(namespace))

    def create_table(
        self,
        namespace: str,
        name: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        if_not_exists: bool = False,
    ) -> VersionedTable:
        """Create an empty table in an existing namespace."""
        self._check_exists(namespace)
        location = self._folder(namespace, name)
        return VersionedTable.create(
            self.spark, location, schema, partition_by, if_not_exists
        )

    def table(self, namespace: str, name: str) -> VersionedTable:
        """Open a table by name."""
        return VersionedTable(self.spark, self._folder(namespace, name))

    def list_tables(self, namespace: str) -> list[str]:
        """Return the sorted names of the tables in a namespace."""
        self._check_exists(namespace)
        names = filter(
            _is_valid_name, self._storage.list_names(self._folder(namespace))
        )
        return [name for name in names if self.table(namespace, name).commits.started()]

    def describe(self, namespace: str) -> DataFrame:
        """Return one row per column of each table in a namespace, with the table's row count."""
        rows = []
        for name in self.list_tables(namespace):
            table = self.table(namespace, name)
            row_count = table.row_count()
            for position, field in enumerate(table.schema, start=1):
                data_type = field.dataType.simpleString()
                rows.append((name, position, field.name.lower(), data_type, row_count))
        return from_rows(self.spark, rows, COLUMN_LIST_SCHEMA)

    def query(
        self, namespace: str, statement: str, pins: Sequence[Pin] = ()
    ) -> DataFrame:
        """Run Spark SQL over the ``<table>`` and ``<table>_snapshots`` views and any pinned views.

        Each view is fixed at the current or pinned snapshot and is unaffected by later writes.
        """
        views = {}
        for name in self.list_tables(namespace):
            table = self.table(namespace, name)
            views.setdefault(f"{name}_snapshots", table.history())
            views[name] = table.read()
        for pin in pins:
            views[pin.view] = self.table(namespace, pin.table).read(pin.snapshot_id)
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        return self.spark.sql(statement)

    def _check_exists(self, namespace: str) -> None:
        if not self._storage.exists(self._folder(namespace)):
            raise FileNotFoundError(f"no namespace {namespace} in {self.location}")

    def _folder(self, *names: str) -> str:
        """Build a path from names, ignoring case as SQL does and preventing path traversal."""
        names = tuple(name.lower() for name in names)
        if not all(map(_is_valid_name, names)):
            raise ValueError(
                f"names consist of letters, digits and underscores: {names}"
            )
        return "/".join([self.location, *names])


def _is_valid_name(text: str) -> bool:
    return re.fullmatch("[a-z][a-z0-9_]*", text) is not None
