"""A merge-on-read table that supports upserts on plain Parquet."""

import json
from collections.abc import Callable, Iterable, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopdex.operators.keyed import last_per_key, skew_aware_join
from shopdex.sources.files import Location

BUCKETS_SETTING = "spark.shopdex.buckets"

_COMMIT_MARKER = "_done"
_BUCKETS_MARKER = "_buckets"


def bucket_count(spark: SparkSession) -> int:
    """Return the bucket count for a new table or stream.

    Uses ``spark.shopdex.buckets`` if set, then ``spark.sql.shuffle.partitions`` if set, then 8.
    """
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", "8")
    return int(spark.conf.get(BUCKETS_SETTING, shuffle_partitions))


class KeyedTable:
    """One row per key, stored as a directory per load: ``<version>-load-<name>/bucket=<n>``.

    A load writes only changed rows, and readers take the latest row per key. A load is visible
    only once its commit marker exists, so an interrupted load has no effect and a repeated load
    is skipped.

    Rows are hash-bucketed by ``bucket_by``, which must be functionally dependent on the keys, and
    lookups on those columns read only the relevant buckets. A bucket is compacted after
    ``compact_after`` loads have changed it, which bounds read amplification. Only one writer at a
    time is supported.

    If the table is ``append_only``, every load must contain only new keys, and reads skip merging.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        schema: StructType,
        compact_after: int = 16,
        bucket_by: Sequence[str] = (),
        append_only: bool = False,
    ):
        self.spark = spark
        self.folder = Location(spark, folder)
        self.keys = list(keys)
        self.schema = schema
        self.compact_after = compact_after
        self.bucket_by = list(bucket_by or keys)
        self.append_only = append_only
        self._marks: dict[str, dict] = {}
        buckets_file = self.folder / _BUCKETS_MARKER
        if not buckets_file.exists():
            buckets_file.write_text(str(bucket_count(spark)))
        self.buckets = int(buckets_file.read_text())

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, semi-joined to ``matching`` on ``bucket_by`` if given."""
        live_paths = self._live_paths()
        if matching is None or not live_paths:
            return self._current(list(live_paths.values()))
        requested_buckets = matching.select(self._bucket()).distinct().collect()
        return self._current(
            [live_paths.get(bucket, []) for (bucket,) in requested_buckets], matching
        )

    def read_load(self, load_id: str) -> DataFrame:
        """Return the rows inserted or updated by the given load."""
        (commit_dir,) = self._done(f"*-load-{load_id}")
        return self._without_marks(self._scan(self._paths(commit_dir).values()))

    def upsert(self, load_id: str, build_changes: Callable[[], DataFrame]) -> bool:
        """Commit a load, or return False if ``load_id`` is already committed.

        ``build_changes`` must return at most one row per key. A row with ``removed`` set to true
        is a tombstone that deletes its key.
        """
        if self._done(f"*-load-{load_id}"):
            return False
        self._write(build_changes(), f"load-{load_id}")
        to_compact = {
            bucket: paths
            for bucket, paths in self._live_paths().items()
            if len(paths) > self.compact_after
        }
        if to_compact:
            self._write(
                self._current(list(to_compact.values())),
                "compacted",
                replaced=list(to_compact),
            )
        return True

    def obsolete_folders(self) -> list[str]:
        """List directories that readers no longer need, for a retention policy to delete."""
        live_dirs = {
            path.rpartition("/")[0]
            for paths in self._live_paths().values()
            for path in paths
        }
        loads = self._done("*-load-*")
        older_dirs = [
            name for name in self.folder.names("[0-9]*") if loads and name < loads[-1]
        ]
        return sorted({f"{self.folder.path}/{name}" for name in older_dirs} - live_dirs)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.bucket_by), F.lit(self.buckets)).alias("bucket")

    def _write(self, df: DataFrame, suffix: str, replaced: Sequence[int] = ()) -> None:
        version_dirs = self.folder.names("[0-9]*")
        version = int(version_dirs[-1].partition("-")[0]) + 1 if version_dirs else 1
        is_removed = F.col("removed") if "removed" in df.columns else F.lit(False)
        metadata_cols = F.lit(version).cast("long").alias("_version"), is_removed.alias(
            "_removed"
        )
        target = self.folder / f"{version:010d}-{suffix}"
        versioned = df.select(*self.schema.names, *metadata_cols, self._bucket())
        versioned.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(
            target.path
        )
        written_buckets = [
            int(name.removeprefix("bucket=")) for name in target.names("bucket=*")
        ]
        (target / _COMMIT_MARKER).write_text(
            json.dumps({"written": written_buckets, "replaced": replaced})
        )

    def _done(self, pattern: str) -> list[str]:
        return self.folder.names(pattern, holding=_COMMIT_MARKER)

    def _mark(self, commit_dir: str) -> dict:
        if commit_dir not in self._marks:
            self._marks[commit_dir] = json.loads(
                (self.folder / commit_dir / _COMMIT_MARKER).read_text()
            )
        return self._marks[commit_dir]

    def _paths(self, commit_dir: str) -> dict[int, str]:
        return {
            bucket: f"{self.folder.path}/{commit_dir}/bucket={bucket}"
            for bucket in self._mark(commit_dir)["written"]
        }

    def _live_paths(self) -> dict[int, list[str]]:
        """Map each bucket to its committed paths, starting from its last compaction."""
        live_paths: dict[int, list[str]] = {}
        for commit_dir in self._done("[0-9]*"):
            live_paths |= {bucket: [] for bucket in self._mark(commit_dir)["replaced"]}
            for bucket, path in self._paths(commit_dir).items():
                live_paths.setdefault(bucket, []).append(path)
        return live_paths

    def _current(
        self, bucket_paths: list[list[str]], matching: DataFrame | None = None
    ) -> DataFrame:
        df = self._scan(chain.from_iterable(bucket_paths))
        if matching is not None:
            df = skew_aware_join(
                df, matching.select(*self.bucket_by).distinct(), self.bucket_by, "semi"
            )
        if not self.append_only and any(len(paths) > 1 for paths in bucket_paths):
            df = last_per_key(df, self.keys, ["_version"])
        return self._without_marks(df)

    def _scan(self, paths: Iterable[str]) -> DataFrame:
        schema = (
            StructType(list(self.schema))
            .add("_version", "long")
            .add("_removed", "boolean")
        )
        if not (paths := list(paths)):
            # limit(0) tells the optimizer that the relation is empty.
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*paths)

    def _without_marks(self, df: DataFrame) -> DataFrame:
        return df.where(~F.col("_removed")).select(*self.schema.names)
