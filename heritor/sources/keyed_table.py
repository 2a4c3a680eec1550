"""A Parquet table with one current row per key, for jobs that upsert results incrementally."""

import math
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, translate

from heritor.functions.paths import escape_name
from heritor.operators.ordering import first_per_key
from heritor.sources.storage import Folder, map_in_parallel

# An empty table that stores the schema, so it is available even when no study has rows.
COLUMNS = "columns"
VERSION_NAME = re.compile(
    r"version=(?P<number>\d+)-(?P<kind>update|rewrite)(-(?P<batch>\d+))?"
)
ROWS_PER_SORT = 500_000

MergeFunction = Callable[[DataFrame], DataFrame]


def keep_first(keys: Sequence[str], order_by: Sequence[Column] = ()) -> MergeFunction:
    """Return a merge function that keeps the first row per key, ordered by ``order_by``.

    Ties go to the latest version. An update should contain each key once, so a key has only a few
    candidate rows, and sorting a large table's file splits (millions of rows each) would eliminate
    few duplicates. Instead, rows are repartitioned by key into enough tasks to keep each sort near
    ``ROWS_PER_SORT`` rows.
    """

    def merge(candidates_df: DataFrame) -> DataFrame:
        n_partitions = math.ceil(candidates_df.count() / ROWS_PER_SORT)
        if n_partitions > 1:
            n_cores = candidates_df.sparkSession.sparkContext.defaultParallelism
            candidates_df = candidates_df.repartition(max(n_partitions, n_cores), *keys)
        return first_per_key(candidates_df, keys, [*order_by, desc("version")])

    return merge


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table partitioned by study.

    Updates are appended to their study's partition, and ``merge`` reduces them to one row per key
    at read time. The keys must include ``split_by``, the string column that identifies the study.
    Rows are written to a staging folder and renamed into place, so updates are atomic per study.
    A study is compacted after ``compact_after`` updates, without affecting other studies.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    merge: MergeFunction
    compact_after: int = 16
    split_by: str = "study_id"

    def upsert(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Insert rows with new keys and merge the rest with the existing rows.

        Upserts are idempotent with ``keep_first``. An additive merge requires the streaming
        ``batch_id``, so that a study that already has the batch can skip it on replay.
        """
        updated_partitions = self._append(rows, "update", batch_id)
        paths_to_compact = []
        for version_paths in map_in_parallel(self._since_rewrite, updated_partitions):
            n_updates = sum(
                "-update" in path.rpartition("/")[2] for path in version_paths
            )
            paths_to_compact += version_paths if n_updates >= self.compact_after else []
        if paths_to_compact:
            self._append(
                self.merge(self._scan(paths_to_compact)).drop("version"),
                "rewrite",
                batch_id,
            )

    def exists(self) -> bool:
        """Return whether at least one update has been committed."""
        return COLUMNS in self._entries()

    def read(self) -> DataFrame:
        """Return the current rows. Filters on key columns are pushed down to the file scan."""
        return self.merge(self.candidates()).drop("version")

    def candidates(self) -> DataFrame:
        """Return the unmerged rows, each with the per-study ``version`` it was written in."""
        if not self.exists():
            raise FileNotFoundError(f"Nothing has been stored at {self.path} yet")
        paths_by_study = map_in_parallel(
            self._since_rewrite, _filter_study_partitions(self._entries())
        )
        return self._scan(
            [path for version_paths in paths_by_study for path in version_paths]
        )

    def _scan(self, version_paths: Sequence[str]) -> DataFrame:
        empty_df = self.spark.read.parquet(f"{self.path}/{COLUMNS}")
        if not version_paths:
            return empty_df.withColumn("version", lit(""))
        schema = empty_df.withColumns({"study": lit(""), "version": lit("")}).schema
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*version_paths).drop("study")

    def _append(self, rows: DataFrame, kind: str, batch_id: int | None) -> list[str]:
        """Write a new version for each study in ``rows`` and return their partition names."""
        table_folder = Folder(self.spark, self.path)
        is_new = not self.exists()
        # Spark would escape these two characters again, which could make the name too long.
        escaped_study = translate(escape_name(col(self.split_by)), "%*", "+~")
        rebalanced_df = rows.withColumn("study", escaped_study).hint(
            "rebalance", "study"
        )
        version_suffix = kind if batch_id is None else f"{kind}-{batch_id}"
        staging = table_folder.make_own("_staging")

        def commit_partition(study: str) -> None:
            versions = self._versions(study)
            study_folder = Folder(self.spark, table_folder.path_of(study))
            if not versions:
                study_folder.create()
            elif kind == "update" and versions[-1]["batch"] == str(batch_id):
                return
            next_version = int(versions[-1]["number"]) + 1 if versions else 1
            staging.move(
                {
                    study: study_folder.path_of(
                        f"version={next_version:010d}-{version_suffix}"
                    )
                }
            )

        try:
            rebalanced_df.write.mode("append").partitionBy("study").parquet(
                staging.path
            )
            partitions = _filter_study_partitions(staging.names())
            map_in_parallel(commit_partition, partitions)
            if is_new:
                rows.limit(0).write.parquet(staging.path_of(COLUMNS))
                staging.move({COLUMNS: table_folder.path_of(COLUMNS)})
        finally:
            staging.remove()
        return partitions

    def _since_rewrite(self, study: str) -> list[str]:
        """Return the paths of a study's latest compacted version, if any, and all later updates."""
        versions = self._versions(study)
        start = max(
            (i for i, v in enumerate(versions) if v["kind"] == "rewrite"), default=0
        )
        return [f"{self.path}/{study}/{version.string}" for version in versions[start:]]

    def _versions(self, study: str) -> list[re.Match]:
        names = Folder(self.spark, f"{self.path}/{study}").names()
        return [version for name in names if (version := VERSION_NAME.fullmatch(name))]

    def _entries(self) -> list[str]:
        names = Folder(self.spark, self.path).names()
        if any(name.startswith("version=") for name in names):
            raise ValueError(
                f"The table at {self.path} is not split by study; use a new output"
            )
        return names


def _filter_study_partitions(names: Sequence[str]) -> list[str]:
    return [name for name in names if name.startswith("study=")]
