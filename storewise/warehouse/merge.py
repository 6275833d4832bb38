"""Keyed current-state tables maintained from append logs of record versions.

A ``CurrentTable`` keeps one row per (tenant_id, key): the row with the latest
``_loaded_at`` (exact repeats count once; latest rows that disagree fail the merge).
Each commit writes the changed rows, partitioned by tenant, into its own folder and
then appends one row to the table's commit log naming the folder and the last input
batch it covers.  Readers reduce the logged folders to the latest rows; now and then a
commit writes the whole table, so they never read many.  A stop at any point leaves the
last committed state intact, and re-applying a covered batch changes nothing.

Merging is associative and commutative (latest ``_loaded_at`` wins, ties must be
equal), so applying pending batches one at a time or several per commit gives the
same table.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from storewise.operators.current_state import current_state, latest_rows

COMMITS = "_commits"
COMMITS_PER_REWRITE = 20


class CurrentTable:
    def __init__(self, spark: SparkSession, root: str, key: Sequence[str], what: str = "table",
                 schema=None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = list(key)
        self.what = what
        # Needed to read commits that hold no rows.
        self.schema = schema

    # ---------------------------------------------------------------- commit log
    def _commits(self) -> list[Row]:
        """The log in order: a small row per commit."""
        try:
            return self.spark.read.parquet(f"{self.root}/{COMMITS}").orderBy("commit_id").collect()
        except AnalysisException:
            return []

    def last_commit(self) -> tuple[int, str] | None:
        """(last covered batch or epoch, its folder) of the newest commit."""
        log = self._commits()
        return (log[-1].commit_id, log[-1].folder) if log else None

    def covered(self, commit_id: int) -> bool:
        last = self.last_commit()
        return last is not None and commit_id <= last[0]

    def _folders(self, before: int | None = None) -> list[str]:
        """The newest whole version and the changes committed since."""
        folders: list[str] = []
        for c in self._commits():
            if before is None or c.commit_id < before:
                folders = [c.folder] if c.whole else [*folders, c.folder]
        return folders

    def _commit(self, df: DataFrame, commit_id: int, whole: bool) -> None:
        folder = f"{self.root}/v={commit_id:020d}_{uuid.uuid4().hex[:8]}"
        df.write.partitionBy("tenant_id").parquet(folder)
        self.spark.createDataFrame(
            [(int(commit_id), folder, whole)], "commit_id bigint, folder string, whole boolean",
        ).coalesce(1).write.mode("append").parquet(f"{self.root}/{COMMITS}")

    def _gathered(self, rows: DataFrame) -> DataFrame:
        """``rows`` with each tenant's in a few tasks.

        A task writes a file for every tenant it holds.  The results of a stream's state lie in all
        its partitions, so a commit of few rows would leave very many small files.
        """
        slices = math.isqrt(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        return rows.repartition("tenant_id", F.pmod(F.xxhash64(*rows.columns), F.lit(slices)))

    # ---------------------------------------------------------------- table
    def _read_folders(self, folders: list[str]) -> DataFrame | None:
        if not folders:
            return None
        reader = self.spark.read if self.schema is None else self.spark.read.schema(self.schema)
        df = reader.option("basePath", self.root).parquet(*folders).drop("v")
        # The tenant partition column reads last; put it back in front.
        df = df.select("tenant_id", *[c for c in df.columns if c != "tenant_id"])
        return df if len(folders) == 1 else self._merged(df)

    def _merged(self, rows: DataFrame) -> DataFrame:
        """One row per key from the rows of several commits."""
        return latest_rows(rows, self.key)

    def read(self) -> DataFrame | None:
        return self._read_folders(self._folders())

    def read_before(self, commit_id: int) -> DataFrame | None:
        """The table as committed before ``commit_id``."""
        return self._read_folders(self._folders(commit_id))

    def current(self) -> DataFrame | None:
        """The table, failing on keys whose latest rows differ."""
        table = self.read()
        return None if table is None else current_state(table, self.key, what=self.what)

    def replace(self, df: DataFrame, commit_id: int) -> bool:
        """Commit ``df`` as the whole new table unless ``commit_id`` is covered."""
        if self.covered(commit_id):
            return False
        self._commit(self._gathered(df), commit_id, whole=True)
        return True

    def append(self, rows: DataFrame, commit_id: int) -> bool:
        """Commit ``rows`` as they are unless ``commit_id`` is covered."""
        if self.covered(commit_id):
            return False
        self._commit(self._gathered(rows), commit_id, whole=False)
        return True

    def apply(self, updates: DataFrame, commit_id: int) -> bool:
        """Merge ``updates`` and commit them as ``commit_id``; skip if already covered.

        Rows that disagree at a key's latest load are kept side by side: a later load may
        replace them, and ``current`` fails if none does.  So the result doesn't depend on
        how loads are grouped into commits.
        """
        if self.covered(commit_id):
            return False
        whole = len(self._folders()) >= COMMITS_PER_REWRITE
        rows = self.read().unionByName(updates) if whole else updates
        self._commit(self._to_write(self._merged(rows)), commit_id, whole)
        return True

    def _to_write(self, merged: DataFrame) -> DataFrame:
        return merged


class SumTable(CurrentTable):
    """Sums per (tenant_id, key), kept as the differences that each commit brought."""

    def _merged(self, rows: DataFrame) -> DataFrame:
        sums = [c for c in rows.columns if c not in ("tenant_id", *self.key)]
        totals = rows.groupBy("tenant_id", *self.key).agg(*[F.sum(c).alias(c) for c in sums])
        return totals.select(*[F.col(f.name).cast(f.dataType) for f in rows.schema])

    def _to_write(self, merged: DataFrame) -> DataFrame:
        return self._gathered(merged)


def merge_updates(
    spark: SparkSession,
    log: DataFrame,
    root: str,
    key: Sequence[str],
    *,
    batches_per_commit: int | None = None,
    stop_after_commits: int | None = None,
    what: str = "table",
) -> DataFrame:
    """Apply the log's batches newer than the last commit, in ascending ``_batch_id``.

    With ``batches_per_commit`` the pending batch ids are committed in groups of
    that many; otherwise all pending batches form one commit.  ``stop_after_commits``
    stops early (as an interrupted run would).  Returns the current table.
    """
    table = CurrentTable(spark, root, key, what, log.schema)
    last = table.last_commit()
    pending = log if last is None else log.where(F.col("_batch_id") > F.lit(last[0]))
    if batches_per_commit is None:
        top = pending.agg(F.max("_batch_id")).first()[0]
        groups = [] if top is None else [(None, int(top))]
    else:
        # One id per load: bounded by the number of loads, not by the data.
        ids = [r[0] for r in pending.select("_batch_id").distinct().orderBy("_batch_id").collect()]
        groups = [
            (ids[i], ids[min(i + batches_per_commit, len(ids)) - 1])
            for i in range(0, len(ids), batches_per_commit)
        ]
    done = 0
    for lo, hi in groups:
        if stop_after_commits is not None and done >= stop_after_commits:
            break
        chunk = pending.where(F.col("_batch_id") <= hi)
        if lo is not None:
            chunk = chunk.where(F.col("_batch_id") >= lo)
        table.apply(chunk, hi)
        done += 1
    result = table.current()
    return spark.createDataFrame([], log.schema) if result is None else result
