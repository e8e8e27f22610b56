"""A partitioned Parquet table that incremental jobs update batch by batch.

A batch writes only its changed rows, to a new folder in each affected partition, and then creates an empty commit
marker. Readers see only committed folders, so an interrupted batch is never visible. Commits are idempotent: a batch
whose label is already committed is skipped. Files are never overwritten or deleted. A table supports one writer at
a time. Its schema is the merged schema of all batches, using the widest type of each column.
"""

import json
import uuid
from collections.abc import Container, Iterable, Sequence
from datetime import date, datetime, timezone
from functools import partial
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    date_from_unix_date,
    desc,
    lit,
    pmod,
    rank,
    unix_date,
    xxhash64,
)
from pyspark.sql.types import StructType, TimestampNTZType

from portledger.functions.times import timestamp_literal
from portledger.operators.joins import lookup_join
from portledger.operators.shaping import union_by_name
from portledger.session import get_parallelism
from portledger.sources.evolution import SchemaConflict, merge_schemas
from portledger.sources.parquet_files import append_to
from portledger.workspace import (
    create_marker,
    find_paths,
    list_folder,
    read_text,
    write_text,
)

_VERSION_COLUMN = "_version"
_TOMBSTONE_COLUMN = "_removed"
METADATA_COLUMNS = (_VERSION_COLUMN, _TOMBSTONE_COLUMN)
_PARTITION_COLUMN = "_part"
_COMMIT_MARKER = "_commit"
_EPOCH = date(1970, 1, 1)


class _Commit(NamedTuple):
    folder: str
    is_snapshot: bool
    label: str

    def marker(self) -> str:
        return f"{self.folder}.{'snapshot' if self.is_snapshot else 'batch'}.{quote(self.label, safe='')}"

    @classmethod
    def from_marker(cls, name: str) -> "_Commit":
        folder, commit_type, label = name.split(".", 2)
        return cls(folder, commit_type == "snapshot", unquote(label))


class _Layout(NamedTuple):
    """A table's schema and partitioning, set by its first batch. Later batches can only widen the schema."""

    schema: StructType
    column: str | None
    buckets: int

    def widened(self, schema: StructType) -> "_Layout":
        merged_schema = merge_schemas([self.schema, schema])
        if (
            self.column
            and merged_schema[self.column].dataType != self.schema[self.column].dataType
        ):
            raise SchemaConflict(
                f"The table is divided by {self.column}, whose type therefore cannot change."
            )
        return self._replace(schema=merged_schema)

    def is_by_day(self) -> bool:
        return (
            self.column is not None
            and self.schema[self.column].dataType == TimestampNTZType()
        )

    def partition(self) -> Column:
        if self.is_by_day():
            return coalesce(unix_date(col(self.column).cast("date")), lit(0))
        return pmod(xxhash64(self.column), lit(self.buckets)) if self.column else lit(0)


class StoredTable:
    """A table that upserts batches by `keys`, replacing all earlier rows of each key, or appends if it has no keys.

    `partition_by` names the partition column. A `timestamp_ntz` column partitions by day, and any other type by hash
    bucket, with one bucket per task. In a keyed table it must be a key column, or a timestamp that never decreases
    between versions. A partition that exceeds `max_folders` folders is compacted on its own into a single snapshot.

    Files are sorted by the `lookup_by` column and have Bloom filters on it.
    If `schema` is provided, reads before the first batch return an empty DataFrame.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        schema: str | None = None,
        partition_by: str | None = None,
        max_folders: int = 256,
        lookup_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.schema = schema
        self.partition_by = partition_by
        self.max_folders = max_folders
        self.lookup_by = [lookup_by] if lookup_by else []
        self._known_layout: _Layout | None = None
        # Cached after this instance's first write, which is safe because it is then the table's only writer.
        self._own_commits: list[_Commit] | None = None

    def labels(self) -> list[str]:
        """Return the labels of the committed batches, oldest first."""
        return [commit.label for commit in self._commits() if not commit.is_snapshot]

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return bool(self._commits())

    def columns(self) -> StructType:
        """Return the table schema without the metadata columns."""
        return StructType(
            [
                field
                for field in self._layout().schema
                if field.name not in METADATA_COLUMNS
            ]
        )

    def commit(
        self,
        label: str,
        rows: DataFrame,
        removed: DataFrame | None = None,
        clustered: Sequence[DataFrame] = (),
    ) -> None:
        """Commit a batch unless its label is already committed. Keys in `removed` are deleted unless also in `rows`.

        `clustered` holds additional rows of the batch, with the same columns, already distributed so that each task
        covers only a few table partitions. They are written without a shuffle.
        """
        if label in self.labels():
            return
        changes_df = rows.withColumn(_TOMBSTONE_COLUMN, lit(False))
        if removed is not None:
            changes_df = union_by_name(
                [changes_df, removed.withColumn(_TOMBSTONE_COLUMN, lit(True))]
            )
        version = lit(len(self._commits()) + 1)
        clustered = [
            df.withColumns({_TOMBSTONE_COLUMN: lit(False), _VERSION_COLUMN: version})
            for df in clustered
        ]
        batch_commit = self._write(
            changes_df.withColumn(_VERSION_COLUMN, version), label, clustered=clustered
        )
        if len(self._commits()) > self.max_folders:
            self._compact(
                label, self._folders(commit=batch_commit.folder), self.max_folders
            )

    def append(self, rows: DataFrame, clustered: Sequence[DataFrame] = ()) -> None:
        """Commit a batch under a generated label. The caller must exclude rows that are already stored."""
        self.commit(str(len(self.labels())), rows, clustered=clustered)

    def rewrite(self, rows: DataFrame) -> None:
        """Replace the entire contents of the partitions that `rows` belong to."""
        versioned_df = rows.withColumns(
            {
                _TOMBSTONE_COLUMN: lit(False),
                _VERSION_COLUMN: lit(len(self._commits()) + 1),
            }
        )
        self._write(versioned_df, "rewritten", replaces=self._parts_of(rows))

    def compact(self) -> None:
        """Compact each partition that has multiple folders into a single snapshot."""
        self._compact("compacted", None, max_folders=1)

    def remove_through(self, time: datetime) -> None:
        """Delete rows at or before `time` from a day-partitioned table, rewriting at most one day of data."""
        time_column = self._layout().column
        affected_folders = self._live_folders(self._days(None, time))
        if (
            not self._scan(affected_folders)
            .where(col(time_column) <= timestamp_literal(time))
            .isEmpty()
        ):
            # Parquet has no predicate pushdown for timestamp_ntz, so fully deleted days are pruned by folder.
            boundary_days = self._days(
                time.astimezone(timezone.utc) if time.tzinfo else time, time
            )
            retained_df = self._scan(self._live_folders(boundary_days)).where(
                col(time_column) > timestamp_literal(time)
            )
            self._write(retained_df, time.isoformat(), replaces=list(affected_folders))

    def read(
        self,
        matching: DataFrame | None = None,
        since: datetime | None = None,
        until: datetime | None = None,
    ) -> DataFrame:
        """Return the current rows. Partitions are pruned first, and versions are resolved only among those scanned.

        `matching` holds distinct values of a subset of the key columns, or of any columns if the table has no keys.
        `since` and `until` are inclusive bounds on the timestamp partition column.
        """
        if not self.exists() and self.schema:
            return self.spark.createDataFrame([], self.schema).limit(0)
        df = self._versions(matching, since, until)
        if matching is not None:
            # A full key cannot be skewed, and a plain join leaves the rows partitioned for the window below.
            join = (
                df.join if matching.columns == self.keys else partial(lookup_join, df)
            )
            df = join(matching, matching.columns, "left_semi").select(*df.columns)
        return _drop_tombstones(self._newest(df))

    def read_with_day(self, name: str) -> DataFrame:
        """Read an append-only, day-partitioned table with the day as column `name`. Filters on it prune partitions."""
        reader = self.spark.read.schema(self._layout().schema).option(
            "basePath", f"{self.path}/data"
        )
        paths = self._paths(self._live_folders())
        day = (
            date_from_unix_date(_PARTITION_COLUMN) if paths else lit(None).cast("date")
        )
        return _drop_tombstones(
            reader.parquet(*paths)
            .withColumn(name, day)
            .drop(_PARTITION_COLUMN, _COMMIT_MARKER)
        )

    def read_versions(self, since: datetime, until: datetime) -> DataFrame:
        """Return the stored row versions in this time range, including superseded ones."""
        return _drop_tombstones(self._versions(None, since, until))

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Return all rows of an append-only table from the partitions that `rows` would belong to."""
        return _drop_tombstones(self._versions(rows, None, None))

    def read_batch(self, label: str) -> DataFrame:
        """Return the rows written by the batch with this label."""
        (batch_commit,) = (
            commit
            for commit in self._commits()
            if commit.label == label and not commit.is_snapshot
        )
        return _drop_tombstones(self._scan(self._folders(commit=batch_commit.folder)))

    def read_batches(self, labels: Container[str]) -> DataFrame:
        """Return the rows written by the batches with these labels, scanning only their files."""
        selected_commits = {
            commit
            for commit in self._commits()
            if commit.label in labels and not commit.is_snapshot
        }
        if not selected_commits:
            return self.read().limit(0)
        return _drop_tombstones(
            self._scan(
                {
                    part: sorted(selected_commits.intersection(commits))
                    for part, commits in self._folders().items()
                }
            )
        )

    def current_folders(self) -> list[str]:
        """Return the paths of the folders visible to readers."""
        return self._paths(self._live_folders())

    def retired_folders(self) -> list[str]:
        """Return the folders superseded by snapshots. The table owner may delete them after a later batch commits."""
        live_folders = self._live_folders()
        return self._paths(
            {
                part: commits[: -len(live_folders[part])]
                for part, commits in self._folders().items()
            }
        )

    def _versions(
        self,
        matching_df: DataFrame | None,
        since: datetime | None,
        until: datetime | None,
    ) -> DataFrame:
        layout, parts = self._layout(), None
        if since or until:
            parts = self._days(since, until)
        elif matching_df is not None and layout.column in matching_df.columns:
            parts = self._parts_of(matching_df)
        df = self._scan(self._live_folders(parts))
        df = df.where(col(layout.column) >= timestamp_literal(since)) if since else df
        return df.where(col(layout.column) <= timestamp_literal(until)) if until else df

    def _read_days(self, days: Iterable[int], until: datetime) -> DataFrame:
        df = self._scan(self._live_folders(days))
        return _drop_tombstones(
            df.where(col(self._layout().column) <= timestamp_literal(until))
        )

    def _parts_of(self, rows: DataFrame) -> list[int]:
        return rows.agg(collect_set(self._layout().partition())).first()[0]

    def _compact(
        self, label: str, parts: Iterable[int] | None, max_folders: int
    ) -> None:
        to_compact = {
            part: folders
            for part, folders in self._live_folders(parts).items()
            if len(folders) > max_folders
        }
        if to_compact:
            self._write(
                self._newest(self._scan(to_compact)), label, replaces=list(to_compact)
            )

    def _newest(self, rows: DataFrame) -> DataFrame:
        if not self.keys or len(self._commits()) == 1:
            return rows
        version_window = Window.partitionBy(*self.keys).orderBy(desc(_VERSION_COLUMN))
        return (
            rows.withColumn("_age", rank().over(version_window))
            .where(col("_age") == 1)
            .drop("_age")
        )

    def _commits(self) -> list[_Commit]:
        if self._own_commits:
            return self._own_commits
        markers = list_folder(self.spark, f"{self.path}/commits")
        return [
            _Commit.from_marker(name) for name in markers if not name.startswith(".")
        ]

    def _layout(self) -> _Layout:
        if not self._known_layout:
            if not self.exists():
                raise FileNotFoundError(f"No table has been stored at {self.path}.")
            committed_files = {f"{commit.folder}.json" for commit in self._commits()}
            latest_file = max(
                committed_files.intersection(
                    list_folder(self.spark, f"{self.path}/layout")
                )
            )
            schema, *partitioning = json.loads(
                read_text(self.spark, f"{self.path}/layout/{latest_file}")
            )
            self._known_layout = _Layout(StructType.fromJson(schema), *partitioning)
        return self._known_layout

    def _days(self, since: datetime | None, until: datetime | None) -> list[int]:
        if not self._layout().is_by_day():
            raise ValueError(f"The table at {self.path} is not kept by day.")
        first_day, last_day = (
            (time.date() - _EPOCH).days
            for time in (since or datetime.min, until or datetime.max)
        )
        names = list_folder(self.spark, f"{self.path}/data")
        stored_days = [
            int(name.removeprefix(f"{_PARTITION_COLUMN}="))
            for name in names
            if name.startswith(f"{_PARTITION_COLUMN}=")
        ]
        return [day for day in stored_days if first_day <= day <= last_day]

    def _folders(
        self, parts: Iterable[int] | None = None, commit: str = "*"
    ) -> dict[int, list[_Commit]]:
        """Map each partition to the completed commits that have a folder in it, oldest first."""
        commits_by_folder = {commit.folder: commit for commit in self._commits()}
        commits_by_partition = {}
        partition_glob = "*" if parts is None else "{" + ",".join(map(str, parts)) + "}"
        for path in find_paths(
            self.spark,
            f"{self.path}/data/{_PARTITION_COLUMN}={partition_glob}/{_COMMIT_MARKER}={commit}",
        ):
            part, folder = (name.partition("=")[2] for name in path.split("/")[-2:])
            if folder in commits_by_folder:
                commits_by_partition.setdefault(int(part), []).append(
                    commits_by_folder[folder]
                )
        return commits_by_partition

    def _live_folders(
        self, parts: Iterable[int] | None = None
    ) -> dict[int, list[_Commit]]:
        return {
            part: commits[
                max(
                    (
                        index
                        for index, commit in enumerate(commits)
                        if commit.is_snapshot
                    ),
                    default=0,
                ) :
            ]
            for part, commits in self._folders(parts).items()
        }

    def _paths(self, folders: dict[int, list[_Commit]]) -> list[str]:
        data_dir = f"{self.path}/data"
        return [
            f"{data_dir}/{_PARTITION_COLUMN}={part}/{_COMMIT_MARKER}={commit.folder}"
            for part in folders
            for commit in folders[part]
        ]

    def _scan(self, folders: dict[int, list[_Commit]]) -> DataFrame:
        return self.spark.read.schema(self._layout().schema).parquet(
            *self._paths(folders)
        )

    def _write(
        self,
        rows: DataFrame,
        label: str,
        replaces: Sequence[int] = (),
        clustered: Sequence[DataFrame] = (),
    ) -> _Commit:
        previous_commits = self._commits()
        commit = _Commit(
            f"{len(previous_commits) + 1:010d}-{uuid.uuid4().hex[:12]}",
            bool(replaces),
            label,
        )
        base_layout = (
            self._layout()
            if previous_commits
            else _Layout(rows.schema, self.partition_by, get_parallelism(self.spark))
        )
        layout = base_layout.widened(rows.schema)
        if not previous_commits or layout != base_layout:
            layout_json = json.dumps([layout.schema.jsonValue(), *layout[1:]])
            write_text(
                self.spark, f"{self.path}/layout/{commit.folder}.json", layout_json
            )

        partition_columns = {
            _PARTITION_COLUMN: layout.partition(),
            _COMMIT_MARKER: lit(commit.folder),
        }
        output_df = rows.withColumns(partition_columns)
        output_df = (
            output_df.hint("rebalance", _PARTITION_COLUMN)
            if layout.column
            else output_df
        )
        output_df = union_by_name(
            [output_df, *(df.withColumns(partition_columns) for df in clustered)]
        )
        if self.lookup_by:
            # The writer preserves this sort order only if it sees a constant commit column, which the union hides.
            output_df = output_df.withColumn(
                _COMMIT_MARKER, partition_columns[_COMMIT_MARKER]
            ).sortWithinPartitions(_PARTITION_COLUMN, _COMMIT_MARKER, *self.lookup_by)
        append_to(
            output_df,
            f"{self.path}/data",
            [_PARTITION_COLUMN, _COMMIT_MARKER],
            self.lookup_by,
        )
        # A snapshot needs a folder in every partition it replaces, even those it leaves empty.
        for folder in self._paths(dict.fromkeys(replaces, [commit])):
            write_text(self.spark, f"{folder}/_SNAPSHOT", "")
        create_marker(self.spark, f"{self.path}/commits/{commit.marker()}")
        self._known_layout, self._own_commits = layout, [*previous_commits, commit]
        return commit


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    return rows.where(~col(_TOMBSTONE_COLUMN)).drop(*METADATA_COLUMNS)
