"""External, date-partitioned tables in the session catalog. This module never modifies data files."""

import datetime as dt
import json
import re
import time
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from shoptrail.functions.object_keys import NULL_PARTITION_VALUE, build_partition_path
from shoptrail.schema import PARTITION_COLUMNS
from shoptrail.sources.commits import has_pending_rewrite
from shoptrail.sources.filesystem import Folder

_DATE_PARTITION_PATTERN = re.compile(
    "/".join(rf"{name}=([\w.-]+)" for name in PARTITION_COLUMNS)
)
# Schema evolution only appends columns, so the column count identifies each schema version.
# Column names cannot be stored, because Spark redacts any property that mentions a URL.
_SCHEMA_VERSIONS_PROPERTY = "shoptrail.schema.column_counts"
# Each retention cutoff is an empty marker file named after its date, stored with the data so it survives catalog loss.
_RETENTION_CUTOFFS_PATH = "_journal/retired-before"
READER_TIMEOUT_SECONDS = 10


@dataclass(frozen=True)
class CatalogTable:
    """A handle to the catalog table ``database.name``, which may not exist yet."""

    spark: SparkSession
    database: str
    name: str

    @property
    def identifier(self) -> str:
        return f"{_quote_identifier(self.database)}.{_quote_identifier(self.name)}"

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.identifier)

    def read(self, patience_seconds: float = READER_TIMEOUT_SECONDS) -> DataFrame:
        """Refresh and read the table. Wait for any pending rewrite to finish, raising ``ValueError`` on timeout."""
        folder = self._folder()
        deadline = time.monotonic() + patience_seconds
        while has_pending_rewrite(folder):
            if time.monotonic() >= deadline:
                raise ValueError(
                    f"a rewrite of {folder.path} is unfinished; if its job has stopped, run it again"
                )
            time.sleep(0.2)
        self.spark.catalog.refreshTable(self.identifier)
        return self.spark.table(self.identifier)

    def schema(self) -> StructType:
        return self.spark.table(self.identifier).schema

    def define(self, path: str, schema: StructType) -> None:
        """Create the database and table, or add any missing columns to the existing table.

        Each schema version is recorded in the table properties.
        """
        if not self.exists():
            create_database(self.spark, self.database)
            # Qualify the path, as the catalog would resolve a relative one against the database location.
            location = Folder(self.spark, path).path
            self.spark.sql(
                f"CREATE TABLE {self.identifier} ({_fields_to_ddl(schema)}) USING parquet "
                f"PARTITIONED BY ({', '.join(PARTITION_COLUMNS)}) LOCATION {_quote_literal(location)} "
                f"TBLPROPERTIES ('{_SCHEMA_VERSIONS_PROPERTY}' = '{len(schema)}')"
            )
            return
        self.require_location(path)
        column_types = {field.name: field.dataType for field in self.schema()}
        mismatched = [
            field.name
            for field in schema
            if column_types.get(field.name, field.dataType) != field.dataType
        ]
        if mismatched:
            raise ValueError(
                f"the files give {mismatched} another type than {self.identifier} has; rebuild it"
            )
        if new_fields := [field for field in schema if field.name not in column_types]:
            column_counts = [
                *map(len, self.schema_versions()),
                len(column_types) + len(new_fields),
            ]
            self._alter(f"ADD COLUMNS ({_fields_to_ddl(new_fields)})")
            self._alter(
                f"SET TBLPROPERTIES ('{_SCHEMA_VERSIONS_PROPERTY}' = '{' '.join(map(str, column_counts))}')"
            )

    def require_location(self, path: str) -> None:
        """Raise ``ValueError`` unless the table's location is ``path``."""
        if (location := self._folder().path) != Folder(self.spark, path).path:
            raise ValueError(f"{self.identifier} stands for {location}, not for {path}")

    def register(self, path: str, schema: StructType) -> None:
        """Define the table and register all unexpired partitions under ``path``."""
        self.define(path, schema)
        self.recover_partitions()

    def replace(self, path: str, schema: StructType) -> None:
        """Point the table at a new location. The replacement is fully registered before the old table is dropped."""
        staging_table = CatalogTable(
            self.spark, self.database, f"{self.name}_{uuid.uuid4().hex}"
        )
        self._require_external()
        staging_table.register(path, schema)
        self.drop()
        staging_table._alter(f"RENAME TO {self.identifier}")

    def drop(self) -> None:
        """Drop the table from the catalog, keeping its data files."""
        self._require_external()
        self.spark.sql(f"DROP TABLE IF EXISTS {self.identifier}")

    def recover_partitions(self) -> None:
        """Discover partitions in storage and register the missing ones, skipping any that have expired."""
        folder = self._folder()
        if folder.exists(_RETENTION_CUTOFFS_PATH):
            self.add_partitions(folder.files(depth=len(PARTITION_COLUMNS) - 1))
        else:
            self._alter("RECOVER PARTITIONS")

    def add_partitions(self, folders: Iterable[str]) -> None:
        """Register the given partitions, unless expired, without listing the table; refresh to pick up new files."""
        cutoff = max(
            map(dt.date.fromisoformat, self._folder().files(_RETENTION_CUTOFFS_PATH)),
            default=dt.date.min,
        )
        if specs := _partition_specs(
            folder for folder in folders if not _is_partition_before(folder, cutoff)
        ):
            self._alter(f"ADD IF NOT EXISTS {' '.join(specs)}")
        self.spark.catalog.refreshTable(self.identifier)

    def retire_before(self, cutoff: dt.date) -> None:
        """Expire partitions before ``cutoff``, keeping their files. No later load, crawl or repair re-adds them."""
        self._require_external()
        folder = self._folder()
        marker_path = f"{_RETENTION_CUTOFFS_PATH}/{cutoff.isoformat()}"
        if not folder.exists(marker_path):
            folder.write_text(marker_path, "")
        self.drop_partitions(
            name
            for (name,) in self.partitions().collect()
            if _is_partition_before(name, cutoff)
        )

    def drop_partitions(self, folders: Iterable[str]) -> None:
        """Drop the given partitions from the catalog, keeping their data files."""
        self._require_external()
        if specs := _partition_specs(folders):
            self._alter(f"DROP IF EXISTS {', '.join(specs)}")

    def partitions(self) -> DataFrame:
        """Return one row per registered partition, with its path in ``folder``."""
        return self.spark.sql(f"SHOW PARTITIONS {self.identifier}").toDF("folder")

    def row_counts(self) -> DataFrame:
        """Return the ``folder`` and ``row_count`` of each non-empty registered partition."""
        counts = self.read().groupBy(*PARTITION_COLUMNS).count()
        return counts.select(build_partition_path(), "count").toDF(
            "folder", "row_count"
        )

    def schema_versions(self) -> list[StructType]:
        """Return the table's schema history, oldest first."""
        properties = dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.identifier}").collect()
        )
        fields = self.schema().fields
        num_keys = len(PARTITION_COLUMNS)
        column_counts = {
            *map(int, properties.get(_SCHEMA_VERSIONS_PROPERTY, "").split()),
            len(fields),
        }
        return [
            StructType(fields[: count - num_keys] + fields[-num_keys:])
            for count in sorted(column_counts)
        ]

    def _folder(self) -> Folder:
        (description,) = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.identifier} AS JSON"
        ).collect()[0]
        if not (location := json.loads(description).get("location")):
            raise ValueError(f"{self.identifier} stands for no files")
        return Folder(self.spark, location)

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.identifier} {clause}")

    def _require_external(self) -> None:
        if (
            self.exists()
            and self.spark.catalog.getTable(self.identifier).tableType != "EXTERNAL"
        ):
            raise ValueError(
                f"{self.identifier} is not an external table; its files would be deleted"
            )


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create the database if it does not exist, at ``location`` or in the default warehouse directory."""
    location_clause = f" LOCATION {_quote_literal(location)}" if location else ""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}{location_clause}"
    )


def list_tables(spark: SparkSession, database: str) -> list[str]:
    """Return the database's sorted table names, excluding temporary views."""
    tables = spark.sql(f"SHOW TABLES IN {_quote_identifier(database)}").collect()
    return sorted(table.tableName for table in tables if not table.isTemporary)


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _fields_to_ddl(fields: Iterable[StructField]) -> str:
    return ", ".join(
        f"{_quote_identifier(field.name)} {field.dataType.simpleString()}"
        for field in fields
    )


def _is_partition_before(folder: str, cutoff: dt.date) -> bool:
    """Return whether the partition path encodes a valid date earlier than ``cutoff``."""
    try:
        return (
            dt.date(*(int(part.partition("=")[2]) for part in folder.split("/")))
            < cutoff
        )
    except (TypeError, ValueError, OverflowError):
        return False


def _partition_specs(folders: Iterable[str]) -> list[str]:
    matches = filter(None, map(_DATE_PARTITION_PATTERN.fullmatch, folders))
    return [_partition_spec(match.groups()) for match in matches]


def _partition_spec(values: Iterable[str]) -> str:
    literals = (
        "null" if value == NULL_PARTITION_VALUE else _quote_literal(value)
        for value in values
    )
    return f"PARTITION ({', '.join(f'{name} = {value}' for name, value in zip(PARTITION_COLUMNS, literals))})"
