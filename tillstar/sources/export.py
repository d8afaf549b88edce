"""Read an export from an external system: a folder with one ``<table>.parquet`` per table."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.dates import on_or_after
from tillstar.schema import Table
from tillstar.sources.files import Files
from tillstar.sources.scratch import new_scratch_path
from tillstar.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Export:
    spark: SparkSession
    folder: str

    def path_of(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def has(self, table: Table) -> bool:
        return Files(self.spark, self.folder).exists(self.path_of(table))

    def read(self, table: Table, *, since: date | None = None) -> DataFrame:
        df = self.spark.read.schema(table.ddl).parquet(self.path_of(table))
        return df.filter(on_or_after(table.day_column, since)) if since else df

    def working_copy(self, *tables: Table, location: str | None = None) -> Warehouse:
        """Shallow-clone the given tables into a new warehouse, by default in scratch space.

        The clone references the export's files until a job changes a table or date partition, so
        cloning is fast regardless of data size and the export is never modified.
        """
        warehouse = Warehouse(
            self.spark, location or new_scratch_path(self.spark, "warehouse")
        )
        files = Files(self.spark, self.folder)
        with warehouse.transaction() as txn:
            if txn.number:
                raise FileExistsError(
                    f"there is a warehouse at {warehouse.location} already"
                )
            for table in tables:
                txn.adopt(table, files.qualified(self.path_of(table)))
        return warehouse
