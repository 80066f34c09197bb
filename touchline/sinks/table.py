"""Parquet tables with atomic commits, so readers never see a partial write.

Spark writes each commit to its own directory, and the commit becomes visible once its marker file exists::

    <table>/rows/commit=0000000007-<id>/<partition>/...
    <table>/commits/0000000007

The marker lists the commits that make up each partition as of that version. A job that fails midway
leaves only an unreferenced directory. No data is renamed, overwritten or deleted.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql.functions import col, desc_nulls_first, lit, row_number
from pyspark.sql.types import StructType

from touchline import filesystem
from touchline.operators.incremental import DELETE, RowFilter, exclude_existing_rows
from touchline.operators.skew import fits_broadcast
from touchline.session import HIGH_COMPRESSION_CODEC, empty_table, overridden
from touchline.sinks.grid import CellPredicate, Grid

# A partition that spans this many commits is compacted into the next commit, which bounds its read cost.
COMMITS_PER_PARTITION = 16

# The cost of a partitioned write is per file rather than per byte, so use every core even for a small write.
_MANY_FOLDERS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": 1}

# Listing a few hundred directories on the driver is faster than launching a Spark job for it.
_LISTING = {"spark.sql.sources.parallelPartitionDiscovery.threshold": 512}

# Maps each partition directory name to its commits, oldest first. An unpartitioned table has the single key "".
_Layout = dict[str, list[str]]


def _partition_value(partition: str) -> str:
    return partition.partition("=")[2]


@dataclass(frozen=True)
class StoredTable:
    """A versioned, single-writer table. With a ``key``, writes are upserts.

    ``partition_by`` is a :class:`Grid`, or a non-null date or integer column. The key must determine the partition.

    Writes take an optional ``version``. Versions are consecutive from 0, and writing an existing version
    is a no-op, so a replayed micro-batch that passes its batch id is applied exactly once.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str] = ()
    partition_by: Grid | str | None = None

    def next_version(self) -> int:
        """Return the next version to write, or 0 for a new table. Uses exponential search, as markers accumulate."""

        def is_missing(version: int) -> bool:
            return not filesystem.exists(self.spark, self._marker(version))

        upper_bound = 1
        while not is_missing(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound - 1), True, lo=upper_bound // 2, key=is_missing
        )

    def read(
        self,
        scope: RowFilter | None = None,
        before: int | None = None,
        cells: CellPredicate | None = None,
    ) -> DataFrame:
        """Read the current snapshot, or the one preceding version ``before``. ``cells`` prunes grid partitions.

        ``scope`` filters rows by key columns. It runs first, so only the selected keys are deduplicated.
        """
        layout, _ = self._contents(before)
        if cells:
            layout = {
                name: commits
                for name, commits in layout.items()
                if cells(int(_partition_value(name)))
            }
        needs_merge = bool(self.key) and any(
            len(commits) > 1 for commits in layout.values()
        )
        if needs_merge and not scope:
            base = self._load_rows(
                {name: commits[:1] for name, commits in layout.items()}
            )
            changes = self._load_rows(
                {name: commits[1:] for name, commits in layout.items()}
            )
            return self._visible(self._patched(base, changes))
        rows = self._load_rows(layout)
        if scope and layout:
            rows = scope(rows)
        return self._visible(self._latest(rows) if needs_merge else rows)

    def written_in(self, version: int) -> DataFrame:
        """Return the rows written by ``version``, including the older rows of any partition it compacted."""
        layout, _ = self._contents(version + 1)
        version_layout = {
            name: commits[-1:]
            for name, commits in layout.items()
            if commits[-1].startswith(f"{version:010d}")
        }
        return self._visible(self._load_rows(version_layout))

    def lacking(
        self,
        rows: DataFrame,
        before: int | None = None,
        cells: CellPredicate | None = None,
        folder: str | None = None,
    ) -> DataFrame:
        """Return the ``rows`` that :meth:`read` does not return. Writes a small temporary table under ``folder``."""
        return exclude_existing_rows(
            self.read(before=before, cells=cells), rows, folder
        )

    def read_attachment(self, name: str, schema: str) -> DataFrame:
        """Read all rows ever committed to the attachment ``name``."""
        paths = [
            self._folder(name, commit) for commit in self._contents()[1].get(name, [])
        ]
        return self._load(name, schema, paths).drop("commit")

    def write(
        self, rows: DataFrame, version: int | None = None, **attachments: DataFrame
    ) -> None:
        """Append or upsert ``rows``. A row whose ``action`` column is ``delete`` deletes its key.

        ``attachments`` are additional tables committed atomically with the rows.
        """
        rows = self._conformed(
            rows, f"action = '{DELETE}'" if "action" in rows.columns else "false"
        )
        layout, _ = self._contents()
        to_compact = {
            name: layout.pop(name)
            for name in list(layout)
            if len(layout[name]) >= COMMITS_PER_PARTITION
        }
        if to_compact:
            rows = rows.unionByName(
                self._load_rows(to_compact), allowMissingColumns=True
            )
            is_compacted = lit(True)
            if self._column:
                is_compacted = (
                    col(self._column)
                    .cast("string")
                    .isin(list(map(_partition_value, to_compact)))
                )
            rows = (
                (self._latest(rows) if self.key else rows)
                .filter(~(col("_deleted") & is_compacted))
                .drop("commit")
            )
        self._commit(rows, version, layout, attachments)

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Replace the table's entire contents with ``rows``."""
        self._commit(self._conformed(rows, "false"), version, {}, {})

    def live_folders(self) -> list[str]:
        """List the directories in the current snapshot."""
        return self._folders(self._contents()[0])

    def obsolete_folders(self) -> list[str]:
        """List superseded or never-committed directories for the owner's retention policy to clean up."""
        dir_names = filesystem.list_directory(self.spark, f"{self.path}/rows")
        pending_prefix = f"{self.next_version():010d}"
        commits = [
            commit
            for commit in map(_partition_value, dir_names)
            if commit < pending_prefix
        ]
        commit_paths = (
            self._folders(dict.fromkeys(self._partitions_in(commit), [commit]))
            for commit in commits
        )
        return sorted(
            {path for paths in commit_paths for path in paths}
            - set(self.live_folders())
        )

    @cached_property
    def _fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    @property
    def _grid(self) -> Grid | None:
        return self.partition_by if isinstance(self.partition_by, Grid) else None

    @property
    def _column(self) -> str:
        return self._grid.name if self._grid else self.partition_by or ""

    def _folder(self, name: str, commit: str) -> str:
        return f"{self.path}/{name}/commit={commit}"

    def _folders(self, layout: _Layout) -> list[str]:
        return [
            f"{self._folder('rows', commit)}/{name}".rstrip("/")
            for name in layout
            for commit in layout[name]
        ]

    def _partitions_in(self, commit: str) -> list[str]:
        if not self._column:
            return [""]
        return [
            name
            for name in filesystem.list_directory(
                self.spark, self._folder("rows", commit)
            )
            if "=" in name
        ]

    def _marker(self, version: int) -> str:
        return f"{self.path}/commits/{version:010d}"

    def _contents(
        self, before: int | None = None
    ) -> tuple[_Layout, dict[str, list[str]]]:
        """Return the partition layout and each attachment's commits, currently or prior to version ``before``."""
        version = (
            self.next_version() if before is None else min(before, self.next_version())
        )
        if version == 0:
            return {}, {}
        layout, attachment_commits = json.loads(
            filesystem.read_marker(self.spark, self._marker(version - 1))
        )
        if any(name.partition("=")[0] != self._column for name in layout):
            raise ValueError(
                f"{self.path} was not written with the partitions {self._column or 'none'}"
            )
        return layout, attachment_commits

    def _load(self, name: str, schema: str, paths: list[str]) -> DataFrame:
        read_schema = f"{schema}, commit string"
        if not paths:
            return empty_table(self.spark, read_schema)
        with overridden(self.spark, _LISTING):
            return (
                self.spark.read.schema(read_schema)
                .option("basePath", f"{self.path}/{name}")
                .parquet(*paths)
            )

    def _load_rows(self, layout: _Layout) -> DataFrame:
        cell_ddl = f", {self._column} bigint" if self._grid else ""
        return self._load(
            "rows", f"{self.schema}, _deleted boolean{cell_ddl}", self._folders(layout)
        )

    def _visible(self, rows: DataFrame) -> DataFrame:
        return rows.filter("NOT _deleted").selectExpr(*self._fields.names)

    def _latest(self, rows: DataFrame) -> DataFrame:
        newest_first = Window.partitionBy(*self.key).orderBy(desc_nulls_first("commit"))
        return (
            rows.withColumn("_age", row_number().over(newest_first))
            .filter("_age = 1")
            .drop("_age")
        )

    def _patched(self, base: DataFrame, changes: DataFrame) -> DataFrame:
        """Merge ``changes`` into ``base`` by key. Avoids shuffling the large ``base`` if the changes can be broadcast."""
        if not fits_broadcast(self.spark, changes.count()):
            return self._latest(base.unionByName(changes))
        join_condition = [base[name].eqNullSafe(changes[name]) for name in self.key]
        return base.join(changes, join_condition, "anti").unionByName(
            self._latest(changes)
        )

    def _conformed(self, rows: DataFrame, delete_condition: str) -> DataFrame:
        casts = (
            f"CAST({field.name} AS {field.dataType.simpleString()})"
            for field in self._fields
        )
        rows = rows.selectExpr(*casts, f"({delete_condition}) IS TRUE AS _deleted")
        return rows.withColumn(self._column, self._grid.cell()) if self._grid else rows

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        if not self._column:
            return rows.write
        # Unlike repartition, rebalancing lets Spark split a skewed partition across many tasks.
        rows = rows.hint("rebalance", self._column)
        if not self._grid:
            return rows.write.partitionBy(self._column)
        # Runs of equal ids compress well, both on disk and in later shuffles.
        sort_columns = dict.fromkeys(
            [self._column, self._grid.column, *self._fields.names]
        )
        return (
            rows.sortWithinPartitions(*sort_columns)
            .write.partitionBy(self._column)
            .option("compression", HIGH_COMPRESSION_CODEC)
        )

    def _commit(
        self,
        rows: DataFrame,
        version: int | None,
        kept: _Layout,
        attachments: dict[str, DataFrame],
    ) -> None:
        next_version = self.next_version()
        if version is None:
            version = next_version
        elif version < next_version:
            return
        elif version > next_version:
            raise ValueError(
                f"{self.path} lacks the versions from {next_version} to {version - 1}"
            )
        commit = f"{version:010d}-{uuid.uuid4().hex}"
        with overridden(rows.sparkSession, _MANY_FOLDERS if self._column else {}):
            self._writer(rows).parquet(self._folder("rows", commit))
        _, attachment_commits = self._contents()
        for name, attachment in attachments.items():
            attachment.write.parquet(self._folder(name, commit))
            attachment_commits.setdefault(name, []).append(commit)
        layout = kept | {
            name: [*kept.get(name, []), commit] for name in self._partitions_in(commit)
        }
        filesystem.create_marker(
            self.spark, self._marker(version), json.dumps([layout, attachment_commits])
        )
