"""Warehouse storage layer: immutable Parquet folders with atomic multi-table commits.

A load modifies several tables, but Parquet has no transactions. Each change is therefore written
to a new folder, and a small JSON manifest, the *release*, lists the folders in each table::

    <location>/releases/0000000007.json
    <location>/merchants/dim_merchant/write=<id>/
    <location>/merchants/fact_payments/write=<id>/payment_date=2024-03-01/

Readers pin one release, which gives them snapshot isolation from running loads. A load that fails
before publishing has no effect. Published files are never overwritten or deleted.
"""

from __future__ import annotations

import json
from bisect import bisect
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date, datetime
from functools import reduce
from typing import Any, Protocol
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.dates import distinct_days, in_dates, on_or_after, utc_now
from tillstar.schema import MANAGE_SOURCES, STAR_TABLES, Table
from tillstar.sources import catalog
from tillstar.sources.files import Files
from tillstar.sources.layout import (
    conform_to_schema,
    create_empty_df,
    with_defaults,
    write_clustered,
)

# An append triggers compaction if the table or date partition would exceed this many folders.
MAX_FOLDERS = 24

# These tables reference each other, so only one job at a time may modify any of them.
LINKED_TABLES = frozenset(table.name for table in (*STAR_TABLES, MANAGE_SOURCES))


class TableReader(Protocol):
    """Read interface used by reports and implemented by releases, drafts and exports."""

    spark: SparkSession

    def has(self, table: Table) -> bool: ...

    def read(self, table: Table, *, since: date | None = None) -> DataFrame: ...


class PublishConflictError(RuntimeError):
    """A concurrent job published conflicting changes. This job is rolled back and safe to retry."""


@dataclass(frozen=True)
class TableManifest:
    """A table's data locations: base ``folders``, overridden per date partition by ``days``.

    A date that maps to no folders marks a truncated partition.
    """

    folders: tuple[str, ...] = ()
    days: Mapping[date, tuple[str, ...]] = field(default_factory=dict)

    def days_changed_since(self, previous: TableManifest) -> set[date] | None:
        """Return the dates whose files changed, or None if all dates may have changed."""
        if self.folders != previous.folders:
            return None
        return {day for day, _ in self.days.items() ^ previous.days.items()}

    def days_by_folder(self, days: Iterable[date]) -> dict[str, list[date]]:
        folder_to_days = defaultdict(list)
        for day in days:
            for folder in self.days.get(day, ()):
                folder_to_days[folder].append(day)
        return folder_to_days

    def to_json(self) -> dict[str, Any]:
        days = {day.isoformat(): folders for day, folders in self.days.items()}
        return {"folders": self.folders, "days": days}

    @classmethod
    def from_json(cls, entry: Mapping[str, Any]) -> TableManifest:
        # Backward compatibility: version 0.1 stored a single folder or null per date.
        days = {
            date.fromisoformat(day): (
                (value,) if isinstance(value, str) else tuple(value or ())
            )
            for day, value in entry["days"].items()
        }
        return cls(tuple(entry["folders"]), days)


@dataclass
class Release:
    """A point-in-time snapshot of all tables and the job progress committed with them.

    ``batches`` holds each streaming job's last micro-batch ID; ``marks`` holds other jobs' state.
    """

    spark: SparkSession
    number: int
    contents: dict[str, TableManifest] = field(default_factory=dict)
    marks: dict[str, str] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)

    def to_text(self) -> str:
        tables = {name: manifest.to_json() for name, manifest in self.contents.items()}
        payload = {"tables": tables, "marks": self.marks, "batches": self.batches}
        return json.dumps(payload, indent=1, sort_keys=True)

    def copy(self) -> Release:
        return Release(self.spark, self.number, *map(dict, self._listings()))

    def changed_since(self, previous: Release) -> set[str]:
        """The names of the tables, marks and streaming jobs that differ."""
        return {
            name
            for new_entries, old_entries in zip(self._listings(), previous._listings())
            for name in new_entries.keys() | old_entries.keys()
            if new_entries.get(name) != old_entries.get(name)
        }

    def folders(self) -> set[str]:
        manifests = self.contents.values()
        table_folders = (
            (*entry.folders, *entry.days_by_folder(entry.days)) for entry in manifests
        )
        return set().union(*table_folders)

    def has(self, table: Table) -> bool:
        return table.name in self.contents

    def contents_of(self, table: Table) -> TableManifest:
        return self.contents.get(table.name, TableManifest())

    def read(
        self,
        table: Table,
        days: Collection[date] | None = None,
        *,
        since: date | None = None,
    ) -> DataFrame:
        """Read a table, optionally limited to ``days`` or to dates on or after ``since``.

        Other partitions are pruned before file listing. A table that was never written is empty.
        """
        manifest = self.contents_of(table)
        selected_days = (
            day
            for day in (manifest.days if days is None else days)
            if day >= (since or day)
        )
        paths_by_base = defaultdict(list)
        for folder, folder_days in manifest.days_by_folder(selected_days).items():
            paths = (f"{folder}/{table.day_column}={day}" for day in folder_days)
            paths_by_base[folder.rpartition("/")[0]] += paths
        scans = [
            self._scan(table, paths, basePath=base)
            for base, paths in paths_by_base.items()
        ]
        if manifest.folders:
            df = self._scan(table, manifest.folders)
            if days is not None:
                df = df.filter(
                    in_dates(table.day_column, set(days) - set(manifest.days))
                )
            elif manifest.days:
                df = df.filter(~in_dates(table.day_column, manifest.days))
            scans.append(df)
        df = (
            reduce(DataFrame.union, scans)
            if scans
            else create_empty_df(self.spark, table)
        )
        return df.filter(on_or_after(table.day_column, since)) if since else df

    def _listings(self) -> tuple[dict, ...]:
        return self.contents, self.marks, self.batches

    def _scan(self, table: Table, paths: Iterable[str], **options: str) -> DataFrame:
        reader = self.spark.read.schema(table.ddl).options(**options)
        return reader.parquet(*paths).select(*table.columns)


class Draft(Release):
    """An uncommitted release. It reads its own writes, which are invisible to other readers.

    Multiple threads may share a draft as long as each writes to a different table.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        latest = warehouse.release()
        super().__init__(**vars(latest))
        self._warehouse = warehouse
        self._published = latest.copy()
        self._written: list[str] = []

    def create(self, table: Table) -> None:
        """Create an empty table if it doesn't exist."""
        if not self.has(table):
            self._warehouse.files.make_folder(self._warehouse.folder_of(table))
            self.contents[table.name] = TableManifest()

    def adopt(self, table: Table, path: str) -> None:
        """Register existing Parquet files as the table's data without copying or modifying them."""
        self.contents[table.name] = TableManifest((path,))

    def forget(self, table: Table) -> None:
        """Drop the table from this release, keeping its files for readers of earlier releases."""
        self.contents.pop(table.name, None)

    def append(
        self,
        table: Table,
        df: DataFrame,
        run_time: datetime | None = None,
        *,
        may_be_empty: bool = True,
    ) -> DataFrame:
        """Append rows and return them. Missing audit timestamps default to ``run_time`` or now.

        For unpartitioned tables, the result reads from the written files to avoid recomputation.
        Pass ``may_be_empty=False`` for input known to be non-empty to skip the emptiness check.
        """
        df = with_defaults(df, table, run_time or utc_now())
        if table.day_column:
            self.replace_days(
                table, df, (), extended=distinct_days(df, table.day_column)
            )
            return conform_to_schema(df, table)
        folder = self._write(table, df)
        appended_df = self._scan(table, [folder])
        if may_be_empty and appended_df.isEmpty():
            self._warehouse.files.remove(folder)
            return create_empty_df(self.spark, table)
        self.contents[table.name] = TableManifest((*self._compacted(table), folder))
        return appended_df

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``, which may be derived from the table itself."""
        if table.day_column:
            self.contents[table.name] = TableManifest(days=self._write_days(table, df))
        else:
            self.contents[table.name] = TableManifest((self._write(table, df),))

    def replace_days(
        self,
        table: Table,
        df: DataFrame,
        days: Iterable[date],
        extended: Collection[date] = (),
    ) -> None:
        """Write ``df``, overwriting the ``days`` partitions and appending to the ``extended`` ones.

        An overwritten partition that receives no rows is dropped. An ``extended`` partition is
        rewritten only if it is still stored in adopted files or spans too many folders.
        """
        manifest = self.contents_of(table)
        appendable_days = (
            manifest.days.keys() & extended if manifest.folders else extended
        )
        existing = {day: manifest.days.get(day, ()) for day in appendable_days}
        retained = {
            day: folders
            for day, folders in existing.items()
            if len(folders) < MAX_FOLDERS
        }
        if days_to_rewrite := set(extended) - retained.keys():
            df = conform_to_schema(df, table).union(self.read(table, days_to_rewrite))
        if not (affected_days := {*days, *extended}):
            return
        written = self._write_days(table, df)
        if unexpected_days := written.keys() - affected_days:
            raise ValueError(
                f"rows of {table.name} lie outside the replaced days: {min(unexpected_days)}"
            )
        updated = {
            day: retained.get(day, ()) + written.get(day, ()) for day in affected_days
        }
        self.contents[table.name] = TableManifest(
            manifest.folders, {**manifest.days, **updated}
        )

    def publish(self) -> None:
        """Atomically commit pending changes as a new release. Do nothing if there are none."""
        while changed := self.changed_since(self._published):
            # If the commit outcome is unknown, the folders may be in use and must not be discarded.
            written_folders, self._written = self._written, []
            try:
                path = self._warehouse.release_file(self.number + 1)
                self._warehouse.files.create_text(path, self.to_text())
            except FileExistsError:
                self._written = written_folders
                self._catch_up()
            else:
                self.number += 1
                self._published = self.copy()
                catalog.refresh_views(self._warehouse, self, changed)

    def discard(self) -> None:
        """Delete the unpublished folders written by this draft."""
        while self._written:
            self._warehouse.files.remove(self._written.pop())

    def _catch_up(self) -> None:
        """Rebase this draft onto the latest release, or raise PublishConflictError on conflict."""
        latest = self._warehouse.release()
        ours = self.changed_since(self._published)
        theirs = latest.changed_since(self._published)
        if ours & theirs or (ours & LINKED_TABLES and theirs & LINKED_TABLES):
            raise PublishConflictError(
                f"{', '.join(sorted(theirs))} changed in the meantime"
            )
        for entries, latest_entries in zip(self._listings(), latest._listings()):
            pending = {name: entries[name] for name in ours & entries.keys()}
            entries.clear()
            entries.update(
                {name: latest_entries[name] for name in latest_entries.keys() - ours},
                **pending,
            )
        self.number, self._published = latest.number, latest

    def _compacted(self, table: Table) -> tuple[str, ...]:
        """Return the table's folders, compacting the most recent into one if there are too many.

        A folder is compacted once newer folders together reach its size, so old data is rarely
        rewritten.
        """
        folders = self.contents_of(table).folders
        if len(folders) < MAX_FOLDERS:
            return folders
        sizes = [self._warehouse.files.size(folder) for folder in folders]
        start = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])), -2
        )
        return (
            *folders[:start],
            self._write(table, self._scan(table, folders[start:])),
        )

    def _write(self, table: Table, df: DataFrame) -> str:
        # The "w" prefix stops partition type inference from parsing an ID like 12e345 as a number.
        folder = f"{self._warehouse.folder_of(table)}/write=w{uuid4().hex}"
        self._written.append(folder)
        write_clustered(conform_to_schema(df, table), table, folder)
        return folder

    def _write_days(self, table: Table, df: DataFrame) -> dict[date, tuple[str, ...]]:
        folder = self._write(table, df)
        partition_names = self._warehouse.files.names(folder)
        return {
            date.fromisoformat(name.partition("=")[2]): (folder,)
            for name in partition_names
        }


class Warehouse:
    """Entry point for the warehouse at ``location``, which doesn't have to exist yet."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.files = Files(spark, location)
        self.location = self.files.qualified(location)

    def folder_of(self, table: Table) -> str:
        return f"{self.location}/{table.namespace.name}/{table.name}"

    def release_file(self, number: int) -> str:
        return f"{self.location}/releases/{number:010d}.json"

    def release(self, number: int | None = None) -> Release:
        """Load a release by number, defaulting to the latest. Release 0 is the empty warehouse."""
        if number is None:
            number = self._latest_number()
        if number == 0:
            return Release(self.spark, 0)
        payload = json.loads(self.files.read_text(self.release_file(number)))
        tables = {
            name: TableManifest.from_json(entry)
            for name, entry in payload["tables"].items()
        }
        return Release(self.spark, number, tables, payload["marks"], payload["batches"])

    @contextmanager
    def transaction(self) -> Iterator[Draft]:
        """Yield a draft that is published if the block succeeds and discarded if it raises."""
        draft = Draft(self)
        try:
            yield draft
            draft.publish()
        finally:
            draft.discard()

    def restore(self, number: int) -> None:
        """Roll back to an earlier release by republishing its tables.

        Raises ValueError if a streaming job has committed since then, because the job would not
        reprocess the rolled-back batches.
        """
        target = self.release(number)
        with self.transaction() as draft:
            if draft.batches != target.batches:
                raise ValueError(f"a streaming job has written since release {number}")
            catalog_marks = {
                key: draft.marks[key]
                for key in draft.marks.keys() & {catalog.NAMESPACES}
            }
            draft.contents, draft.marks = target.contents, target.marks | catalog_marks

    def unused_folders(self, keep: int) -> list[str]:
        """List warehouse-managed folders referenced only by releases older than the last ``keep``.

        Deletion is left to the caller, who must ensure that no reader still uses those releases.
        """
        if keep < 1:
            raise ValueError("at least the latest release must be kept")
        numbers = range(1, self.release().number + 1)
        release_folders = [self.release(number).folders() for number in numbers]
        unused = (
            set().union(*release_folders[:-keep]).difference(*release_folders[-keep:])
        )
        return sorted(
            folder for folder in unused if folder.startswith(f"{self.location}/")
        )

    def _latest_number(self) -> int:
        """Find the latest release number by exponential search.

        Streaming jobs create too many releases to list, but release numbers are contiguous.
        """

        def is_missing(number: int) -> bool:
            return not self.files.exists(self.release_file(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect(range(1, upper_bound), False, lo=upper_bound // 2, key=is_missing)
