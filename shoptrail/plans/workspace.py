"""Scratch locations for a single plan run."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators.transform import enrich_events
from shoptrail.sources.catalog import CatalogTable, create_database
from shoptrail.sources.scratch import create_scratch_folder
from shoptrail.sources.tables import Table, event_table, no_shuffle_write_conf


class Workspace:
    """An isolated per-run folder on shared storage, with a catalog database named after it."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = create_scratch_folder(spark, label)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def catalog_entry(self, name: str = "events") -> CatalogTable:
        """Return a handle to a table in the run's database, without registering the table."""
        database = "scratch_" + posixpath.basename(self.root).replace("-", "_")
        create_database(self.spark, database, self.path("database"))
        return CatalogTable(self.spark, database, name)

    def store_events(self, events: DataFrame) -> Table:
        """Enrich the events and write them to a table partitioned by year, month and day.

        The write does not shuffle: each task writes one file per date in its input.
        """
        table = event_table(self.spark, self.path("events"))
        with no_shuffle_write_conf(self.spark):
            table.append(enrich_events(events), arranged=True)
        return table

    def register_events(self, events: DataFrame) -> CatalogTable:
        """Store the events and register their table in the run's database."""
        table = self.store_events(events)
        catalog_table = self.catalog_entry()
        catalog_table.register(table.path, table.schema)
        return catalog_table
