"""Incremental index of a corpus's line hashes, stored as sorted runs in an LSM tree.

Each batch adds one run at level 0. Once a level has ``fanout`` runs, they are compacted into one
run at the next level, so both write amplification and the number of runs read per batch are
logarithmic. A run is a Parquet table bucketed and sorted by hash: joins and compactions read it
without a shuffle, and only the new batch is ever shuffled.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.documents import stored
from tickloom.session import get_shuffle_parallelism
from tickloom.sources.files import Folder

# The two halves of a line's 128-bit hash.
HASH_COLUMNS = ["high", "low"]

_ENTRY_SCHEMA = "high BIGINT, low BIGINT, n_documents BIGINT, owner BIGINT"
_COMPLETE_MARKER = "_COMPLETE"
_RUN_NAME_PATTERN = re.compile(r"level(\d+)-batches(\d+)-(\d+)-buckets(\d+)-\w+")


class SortedRun(NamedTuple):
    """A sorted table of the index entries for batches ``first`` through ``last``."""

    name: str
    level: int
    first: int
    last: int
    buckets: int


class LineIndex:
    """An index of sorted runs in a shared directory. Supports only one writer at a time.

    A run is committed when its marker file is written, and supersedes the runs it was compacted
    from. A job that fails at any point is therefore safe to retry. Files are never deleted.
    """

    def __init__(self, spark: SparkSession, path: str, fanout: int = 3):
        if fanout < 2:
            raise ValueError("A merge needs at least two runs.")
        self._spark = spark
        self._folder = Folder(spark, path)
        self._fanout = fanout

    def runs(self) -> list[SortedRun]:
        """Return the active runs, oldest first."""
        matches = (
            _RUN_NAME_PATTERN.match(marker)
            for marker in self._folder.glob(f"level*/{_COMPLETE_MARKER}")
        )
        committed_runs = [
            SortedRun(match[0], *map(int, match.groups())) for match in matches
        ]
        active_runs: list[SortedRun] = []
        for run in sorted(committed_runs, key=lambda run: (run.first, -run.last)):
            if not active_runs or run.first > active_runs[-1].last:
                active_runs.append(run)
        return active_runs

    def add(self, batch_id: int, occurrences: DataFrame) -> None:
        """Index a batch's lines (``high``, ``low``, ``doc_id``), unless it is already indexed.

        Batch ids increase from 0, and each document belongs to one batch. For a line not yet in the
        index, the batch's largest ``doc_id`` containing that line becomes its permanent owner.
        """
        runs = self.runs()
        if not runs or batch_id > runs[-1].last:
            n_buckets = self._buckets(runs)
            line_counts = occurrences.groupBy(HASH_COLUMNS).agg(
                F.count_distinct(F.struct("doc_id")).alias("n_documents"),
                F.max("doc_id").alias("owner"),
            )
            line_counts = line_counts.repartition(n_buckets, *HASH_COLUMNS)
            with self.scan(runs) as existing:
                new_lines = line_counts.drop("n_documents").join(
                    existing.hint("merge"), HASH_COLUMNS, "left_anti"
                )
                entries = line_counts.drop("owner").join(
                    new_lines.hint("merge"), HASH_COLUMNS, "left"
                )
                self._write(entries, 0, batch_id, batch_id, n_buckets)
        self._compact()

    def common_lines(self, min_documents: int) -> DataFrame:
        """Return the hash, ``n_documents`` and ``owner`` of lines in ``min_documents`` or more documents."""
        with self.scan(self.runs()) as entries:
            return stored(
                _merge_entries(entries).filter(F.col("n_documents") >= min_documents)
            )

    @contextmanager
    def scan(self, runs: list[SortedRun]) -> Iterator[DataFrame]:
        """Yield the entries of ``runs`` as one bucketed table, valid only inside the ``with`` block."""
        with self._table_name() as table:
            self._spark.sql(
                f"CREATE TABLE {table} ({_ENTRY_SCHEMA}, run INT) USING parquet PARTITIONED BY (run) "
                "CLUSTERED BY (high, low) SORTED BY (high, low) "
                f"INTO {self._buckets(runs)} BUCKETS LOCATION {{path}}",
                path=self._folder.path,
            )
            for run in runs:
                self._spark.sql(
                    f"ALTER TABLE {table} ADD PARTITION (run = {run.first}) LOCATION {{path}}",
                    path=f"{self._folder.path}/{run.name}",
                )
            yield self._spark.table(table)

    def _buckets(self, runs: list[SortedRun]) -> int:
        return runs[0].buckets if runs else get_shuffle_parallelism(self._spark)

    def _compact(self) -> None:
        while len(candidate_runs := self.runs()[-self._fanout :]) == self._fanout:
            oldest = candidate_runs[0]
            newest = candidate_runs[-1]
            if oldest.level != newest.level:
                break
            with self.scan(candidate_runs) as entries:
                level = oldest.level + 1
                self._write(
                    _merge_entries(entries),
                    level,
                    oldest.first,
                    newest.last,
                    oldest.buckets,
                )

    def _write(
        self,
        entries: DataFrame,
        level: int,
        first_batch: int,
        last_batch: int,
        n_buckets: int,
    ) -> None:
        run_name = f"level{level}-batches{first_batch}-{last_batch}-buckets{n_buckets}-{uuid.uuid4().hex}"
        writer = entries.write.bucketBy(n_buckets, HASH_COLUMNS).sortBy(HASH_COLUMNS)
        with self._table_name() as table:
            writer.saveAsTable(
                table, format="parquet", path=f"{self._folder.path}/{run_name}"
            )
        self._folder.create(f"{run_name}/{_COMPLETE_MARKER}")

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark reads bucketing metadata only from its catalog. The table is external, so dropping it
        deletes no files.
        """
        table = f"tickloom_line_runs_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")


def _merge_entries(entries: DataFrame) -> DataFrame:
    aggregations = F.sum("n_documents").alias("n_documents"), F.max("owner").alias(
        "owner"
    )
    return entries.groupBy(HASH_COLUMNS).agg(*aggregations)
