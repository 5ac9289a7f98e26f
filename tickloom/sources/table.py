"""Parquet tables with atomic commits, so a failed job never exposes a partial write.

Each commit writes Parquet files to a new directory and then creates an empty commit marker.
Readers see only directories that have a marker, and nothing is overwritten or deleted::

    <table>/commit=00000001.append.seed.<id>/symbol=BTC/part-...parquet
    <table>/_commits/00000001/00000001.append.seed.<id>

A commit may have a tag, such as a micro-batch ID. Each tag is committed at most once, which makes
job and stream retries idempotent. Concurrency control is optimistic: only one concurrent writer
can rename its marker directory to the next commit number. The others retry if it is safe to do so.
"""

import json
import re
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cache, lru_cache
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.operators.frames import get_last_per_key
from tickloom.schemas import STRING, schema
from tickloom.session import few_listing_tasks, get_shuffle_parallelism
from tickloom.settings import TASK_MEMORY_ROWS
from tickloom.sources.files import Folder, escape_glob, parquet_writer
from tickloom.sources.scratch import materialize

# Partition specs: each maps a partition column to the SQL expression that computes it.
PARTITION_BY_SYMBOL = {"symbol": "symbol"}
PARTITION_BY_DAY = {"day": "CAST(CAST(ts AS DATE) AS STRING)"}
PARTITION_BY_MONTH = {"month": "left(CAST(CAST(ts AS DATE) AS STRING), 7)"}
PARTITION_BY_CREATED_MONTH = {
    "month": "left(CAST(CAST(created_at AS DATE) AS STRING), 7)"
}

# Hash bucketing keeps the number of directories and files independent of key cardinality.
PARTITION_BY_SYMBOL_BUCKET = {"symbol_bucket": "STRING(pmod(xxhash64(symbol), 8))"}
PARTITION_BY_TITLE_BUCKET = {"title_bucket": "STRING(pmod(xxhash64(title), 32))"}
PARTITION_BY_ALERT_TOPIC = {
    "topic": "kind || IF(kind = 'news', STRING(pmod(xxhash64(subject), 31)), '')"
}

# A DataFrame, or a function that derives one from the table and is rerun after a commit conflict.
DataFrameOrFactory = DataFrame | Callable[[], DataFrame]
# The (min, max) values of each partition column; empty if there are no partitions.
ColumnRanges = Mapping[str, tuple[str, str]]

_APPEND = "append"
_REPLACE = "replace"
_REPLACE_PARTITIONS = "partitions"
_ACTIVE_DIRS_FILE = "_folders_in_use.json"
_MAX_LISTED_PARTITIONS = 10_000
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Spark coalesces small hash buckets for free, whereas splitting a large one produces more files.
_BUCKETS_PER_TASK = 4


class Commit(NamedTuple):
    """A completed write to a table."""

    number: str
    kind: str
    tag: str
    attempt: str

    @property
    def name(self) -> str:
        """The file name of the commit marker."""
        return ".".join(self)

    @property
    def folder(self) -> str:
        """The name of the commit's data directory."""
        return f"commit={self.name}"


class ChangeSet(NamedTuple):
    """The result of an incremental read: the changes since the reader's last commit offset."""

    # Current rows written after the offset, including unchanged rows that were rewritten.
    rows: DataFrame
    # The total number of commits, which is the offset for the next incremental read.
    n_commits: int
    only_appended: bool


class Table:
    """A table at ``path``, partitioned by ``partition_by``, with each file sorted by ``sort_by``.

    Set ``bounded_partitions`` to speed up writes if every partition is known to fit in one task.

    Writing to a sorted table evaluates the input twice, first to sample the range boundaries.
    ``one_pass`` skips the sampling, but the files of a large partition may then have overlapping
    ranges. It requires a deterministic row order across task retries, as from a file scan or sort.

    Write methods return the committed rows, read back from storage. If the tag has already been
    committed, they skip the write and return the rows of the existing commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table_schema: StructType,
        partition_by: Mapping[str, str] | None = None,
        sort_by: Sequence[str] = (),
        bounded_partitions: bool = False,
    ):
        self.spark = spark
        self.schema = table_schema
        self._folder = Folder(spark, path)
        self._partition_by = dict(partition_by or {})
        self._sort_by = tuple(sort_by)
        self._bounded_partitions = bounded_partitions
        # Committed directories are immutable, so their file listings can be cached.
        self._scan = lru_cache(maxsize=2)(self._list_and_scan)
        self._ranges_in = cache(self._list_ranges)
        self._known: list[Commit] = []

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first. Cached commit markers are not listed again."""
        commits = self._known or self._markers("[0-9]*")
        while commits and (next_commits := self._markers(f"{len(commits) + 1:08d}")):
            commits = commits + next_commits
        self._known = commits
        return commits

    def last_tag(self, prefix: str = "") -> str | None:
        """Return the latest tag that starts with ``prefix``."""
        tags = (commit.tag for commit in reversed(self.commits()))
        return next((tag for tag in tags if tag and tag.startswith(prefix)), None)

    def committed(self, tag: str | None) -> DataFrame | None:
        """Return the rows committed under ``tag``, or None if there is no such commit."""
        commit = _find_commit_by_tag(self.commits(), tag) if tag else None
        return self._rows([commit.folder]) if commit else None

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later commits do not affect the returned DataFrame."""
        return self._rows(self._current_folders())

    def read_from(self, partition_col: str, min_value: str) -> DataFrame:
        """Return current rows with ``partition_col >= min_value``, pruning older directories."""
        directories = [
            directory
            for directory in self._current_folders()
            if (ranges := self._ranges_in(directory))
            and ranges[partition_col][1] >= min_value
        ]
        return self._rows(directories, F.col(partition_col) >= min_value)

    def last_added(self) -> DataFrame:
        """Return rows with the latest IDs: the last non-empty append, or all after a rewrite."""
        for commit in reversed(self.commits()):
            if commit.kind != _APPEND:
                break
            if not (appended_df := self._rows([commit.folder])).isEmpty():
                return appended_df
        return self.read()

    def changes(self, commit_offset: int) -> ChangeSet:
        """Return the changes written after the first ``commit_offset`` commits."""
        commits = self.commits()
        new_kinds_by_dir = {
            commit.folder: commit.kind for commit in commits[commit_offset:]
        }
        directories = [
            name
            for name in self._folders_after(commits)
            if name.split("/")[0] in new_kinds_by_dir
        ]
        return ChangeSet(
            self._rows(directories),
            len(commits),
            set(new_kinds_by_dir.values()) <= {_APPEND},
        )

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Return the current rows of only the partitions that ``df`` would be written to."""
        if not self._partition_by or not self.commits():
            return self.read()
        partition_sql = ", ".join(self._partition_by.values())
        partition_hash = F.expr(f"xxhash64({partition_sql})")
        partitions_df = df.select(
            partition_hash.alias("_partition"),
            F.expr(f"array({partition_sql}) _values"),
        )
        values_by_hash = dict(partitions_df.distinct().take(_MAX_LISTED_PARTITIONS + 1))
        if len(values_by_hash) > _MAX_LISTED_PARTITIONS:
            join_condition = partition_hash == F.col("_partition")
            return self.read().join(
                partitions_df.distinct(), join_condition, "left_semi"
            )
        # Unlike the semi join, literals allow pruning, so other directories are not listed or scanned.
        target_ranges = self._ranges(values_by_hash.values())
        directories = [
            d
            for d in self._current_folders()
            if _ranges_overlap(self._ranges_in(d), target_ranges)
        ]
        columns_sql = ", ".join(self._partition_by)
        hashes_sql = ", ".join(f"{h}L" for h in values_by_hash)
        return self._rows(
            directories, f"xxhash64({columns_sql}) IN ({hashes_sql or 'NULL'})"
        )

    def append(
        self, data: DataFrameOrFactory, tag: str | None = None, one_pass: bool = False
    ) -> DataFrame:
        """Append rows without rewriting existing data."""
        return self._commit(data, _APPEND, tag, one_pass)

    def replace(self, data: DataFrameOrFactory, tag: str | None = None) -> DataFrame:
        """Overwrite the whole table; ``data`` may be derived from the table itself."""
        return self._commit(data, _REPLACE, tag)

    def replace_partitions(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        return self._commit(
            df, _REPLACE_PARTITIONS if self._partition_by else _REPLACE, tag
        )

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        precedence: Sequence[str | Column],
        tag: str | None = None,
    ) -> DataFrame:
        """Merge ``df`` into its partitions, keeping the highest-precedence row for each key."""
        merged_df = df.select(*self.schema.names)
        if self.commits():
            merged_df = merged_df.unionByName(self.read_partitions_of(df))
        return self.replace_partitions(
            get_last_per_key(merged_df, keys, precedence), tag
        )

    def merge_batch(
        self,
        df: DataFrame,
        keys: Sequence[str],
        precedence: Sequence[str | Column],
        tag: str,
    ) -> None:
        """:meth:`upsert` into a table with unique keys, at a cost that scales with the batch.

        New keys are appended. A partition is rewritten only if one of its rows is superseded by a
        row with higher precedence.
        """
        if _find_commit_by_tag(self.commits(), tag):
            return
        df = get_last_per_key(df.select(*self.schema.names), keys, precedence)
        if self.commits():
            precedence_col = F.struct(*precedence)
            existing_df = self.read_partitions_of(df).select(
                *keys, precedence_col.alias("_stored")
            )
            joined_df = materialize(df.join(existing_df, list(keys), "left"))
            updates_df = joined_df.filter(precedence_col > F.col("_stored"))
            if not updates_df.isEmpty():
                self.upsert(updates_df, keys, precedence)
            df = joined_df.filter("_stored IS NULL")
        self.append(df, tag)

    def compact(self) -> None:
        """Rewrite the table as a single commit to compact small files from streaming writes."""
        commits = self.commits()
        if len(commits) > 1 and commits[-1].kind != _REPLACE:
            self.replace(self.read())

    def superseded(self) -> list[str]:
        """Return the directories with no current rows, which a retention policy may delete."""
        commits = self.commits()
        active_dirs = {directory.split("/")[0] for directory in self._current_folders()}
        active_dirs.update(
            [commit.folder for commit in commits if commit.kind != _APPEND][-1:]
        )
        return [
            f"{self._folder.path}/{c.folder}"
            for c in commits
            if c.folder not in active_dirs
        ]

    def _commit(
        self,
        data: DataFrameOrFactory,
        kind: str,
        tag: str | None,
        one_pass: bool = False,
    ) -> DataFrame:
        if tag and not re.fullmatch(r"[\w-]+", tag, re.ASCII):
            raise ValueError(
                f"A tag may hold only letters, digits, '_' and '-', not {tag!r}."
            )
        commits = self.commits()
        commit = _find_commit_by_tag(commits, tag) if tag else None
        while commit not in commits:
            commit = Commit(
                f"{len(commits) + 1:08d}", kind, tag or "", uuid.uuid4().hex[:12]
            )
            self._write(commit, data() if callable(data) else data, one_pass)
            commits = self.commits()
            if len(commits) < int(commit.number):
                raise OSError(
                    f"Could not write the marker of {self._folder.path}/{commit.folder}"
                )
            if commit not in commits and kind != _APPEND and not callable(data):
                raise RuntimeError(
                    f"Another job has changed {self._folder.path} meanwhile."
                )
            commit = _find_commit_by_tag(commits, tag) if tag else commit
        return self._rows([commit.folder])

    def _write(self, commit: Commit, df: DataFrame, one_pass: bool) -> None:
        writer = parquet_writer(self._laid_out(df, one_pass)).partitionBy(
            *self._partition_by
        )
        writer.parquet(f"{self._folder.path}/{commit.folder}")
        if commit.kind == _REPLACE_PARTITIONS:
            self._record_folders_in_use(commit)
        self._folder.create(f"_commits/_{commit.attempt}/{commit.name}")
        self._folder.rename(f"_commits/_{commit.attempt}", f"_commits/{commit.number}")

    def _laid_out(self, df: DataFrame, one_pass: bool) -> DataFrame:
        column_exprs = {
            f.name: f"CAST({f.name} AS {f.dataType.simpleString()})"
            for f in self.schema
        }
        column_exprs |= self._partition_by
        typed_df = df.selectExpr(
            *[f"{expr} AS {name}" for name, expr in column_exprs.items()]
        )
        if not self._partition_by:
            return typed_df
        # Write each small partition as one file and split large ones across tasks. In a sorted
        # table, the resulting files have non-overlapping ranges, which enables data skipping.
        sort_cols = (*self._partition_by, *self._sort_by)
        if self._bounded_partitions:
            repartitioned_df = typed_df.repartition(
                get_shuffle_parallelism(self.spark), *self._partition_by
            )
        elif one_pass:
            repartitioned_df = self._rebalanced(typed_df)
        elif self._sort_by:
            # Salt with the input partition ID to avoid skew when many rows are identical.
            repartitioned_df = typed_df.repartitionByRange(
                *sort_cols, F.spark_partition_id()
            )
        else:
            repartitioned_df = typed_df.hint("rebalance", *sort_cols)
        return repartitioned_df.sortWithinPartitions(*sort_cols)

    def _rebalanced(self, df: DataFrame) -> DataFrame:
        """Rebalance partitions using runtime shuffle statistics instead of sampling."""
        # Spark cannot split a single shuffle block, so salt large task inputs by row chunk.
        row_index_in_task = F.monotonically_increasing_id() % 2**33
        chunk_id = F.floor(row_index_in_task / TASK_MEMORY_ROWS.get(self.spark))
        n_buckets = _BUCKETS_PER_TASK * get_shuffle_parallelism(self.spark)
        salted_df = df.withColumn("_portion", chunk_id)
        return salted_df.hint(
            "rebalance", n_buckets, *self._partition_by, "_portion"
        ).drop("_portion")

    def _markers(self, number_pattern: str) -> list[Commit]:
        marker_paths = self._folder.glob(f"_commits/{number_pattern}/[0-9]*")
        return [Commit(*path.rpartition("/")[2].split(".")) for path in marker_paths]

    def _current_folders(self) -> list[str]:
        return self._folders_after(self.commits())

    def _folders_after(self, commits: Sequence[Commit]) -> list[str]:
        active_dirs: list[str] = []
        for commit in reversed(commits):
            if commit.kind == _REPLACE_PARTITIONS:
                return active_dirs + json.loads(
                    self._folder.read_text(f"{commit.folder}/{_ACTIVE_DIRS_FILE}")
                )
            active_dirs.append(commit.folder)
            if commit.kind == _REPLACE:
                break
        return active_dirs

    def _record_folders_in_use(self, commit: Commit) -> None:
        """Write a manifest of the commit's directory and the older partitions it does not replace."""
        written_partitions = self._partitions(commit.folder)
        retained_paths = [
            path
            for directory in self._current_folders()
            for partition, path in self._partitions(directory).items()
            if partition not in written_partitions
        ]
        self._folder.create(
            f"{commit.folder}/{_ACTIVE_DIRS_FILE}",
            json.dumps([commit.folder, *retained_paths]),
        )

    def _partitions(self, directory: str) -> dict[str, str]:
        """Map partition names to paths for a commit directory or a single partition directory."""
        pattern = directory + "/*=*" * len(self._partition_by)
        paths = [directory] if "/" in directory else self._folder.glob(pattern)
        if paths and re.findall(r"/(\w+)=", paths[0]) != list(self._partition_by):
            raise RuntimeError(
                f"{self._folder.path} is not divided by {', '.join(self._partition_by)}. "
                "Rewrite it once with table.replace(table.read())."
            )
        return {path.split("/", 1)[1]: path for path in paths}

    def _list_ranges(self, directory: str) -> ColumnRanges:
        paths = (
            path.replace(f"={_HIVE_DEFAULT_PARTITION}", "=")
            for path in self._partitions(directory)
        )
        return self._ranges(
            [unquote(segment.partition("=")[2]) for segment in path.split("/")]
            for path in paths
        )

    def _ranges(self, partitions: Iterable[Sequence[str | None]]) -> ColumnRanges:
        column_values = zip(
            *([value or "" for value in values] for values in partitions)
        )
        return {
            name: (min(values), max(values))
            for name, values in zip(self._partition_by, column_values)
        }

    def _rows(
        self, directories: Sequence[str], partition_filter: str | Column = "true"
    ) -> DataFrame:
        return (
            self._scan(tuple(directories))
            .filter(partition_filter)
            .selectExpr(*self.schema.names)
        )

    def _list_and_scan(self, directories: tuple[str, ...]) -> DataFrame:
        derived_cols = [
            name for name in self._partition_by if name not in self.schema.names
        ]
        storage_schema = schema(
            self.schema, commit=STRING, **dict.fromkeys(derived_cols, STRING)
        )
        if not directories:
            null_exprs = [
                f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
                for f in storage_schema
            ]
            return self.spark.range(0).selectExpr(*null_exprs).filter("false")
        reader = self.spark.read.schema(storage_schema).option(
            "basePath", self._folder.path
        )
        paths = [escape_glob(f"{self._folder.path}/{name}") for name in directories]
        with few_listing_tasks(self.spark):
            df = reader.parquet(*paths)
        # Spark reads empty-string partition values back as null.
        data_cols = [
            name for name in self.schema.names if name not in self._partition_by
        ]
        return df.selectExpr(
            *data_cols, *[f"coalesce({p}, '') AS {p}" for p in self._partition_by]
        )


def _find_commit_by_tag(commits: Sequence[Commit], tag: str) -> Commit | None:
    return next((commit for commit in commits if commit.tag == tag), None)


def _ranges_overlap(left: ColumnRanges, right: ColumnRanges) -> bool:
    range_pairs = zip(left.values(), right.values())
    return bool(left and right) and all(
        a[0] <= b[1] and b[0] <= a[1] for a, b in range_pairs
    )
