"""Versioned Parquet tables with atomic commits.

Each write goes to an unused version directory and becomes visible when a small commit record
references it. A failure before the commit leaves the table unchanged. Version directories that
neither of the last two commits references are reused, so a running query is safe across one
subsequent write. Each table supports a single writer at a time.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from troylake.operators.joins import lookup_join, anti_join
from troylake.runtime.files import Journal, Location
from troylake.runtime.scratch import Scratch
from troylake.runtime.sizing import estimate_size_bytes, fits_broadcast, get_task_count

BUCKET_COLUMN = "bucket"
BUCKETS_SETTING = "spark.troylake.buckets"
BUCKET_BYTES_SETTING = "spark.troylake.bucketBytes"
_SMALLEST_BUCKET_BYTES = 2**20
_DEFAULT_BUCKET_BYTES = 256 * 2**20
# Approximate number of files in a bucket that is sub-partitioned by month.
_FILES_PER_SPLIT_BUCKET = 64
# Compact buckets once they average this many files, unless the average file exceeds this size.
_FILES_TO_COMPACT = 4
_LARGE_FILE_BYTES = 16 * 2**20
# Bucket ID = range value * _RANGE_STEP + hash bucket index.
_RANGE_STEP = 10**9


class IncompleteTableError(OSError):
    """Raised when table data is missing and a read would silently omit rows."""


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from unions and joins."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(*null_columns).limit(0)


def choose_bucket_count(rows: DataFrame) -> int:
    """Return ``spark.troylake.buckets`` if set, or a count based on the stored size of ``rows``."""
    spark = rows.sparkSession
    size_bytes = estimate_size_bytes(rows)
    parallelism = min(size_bytes / _SMALLEST_BUCKET_BYTES, get_task_count(spark))
    return _get_configured_buckets(
        spark,
        _next_power_of_two(max(size_bytes / _get_bucket_bytes(spark), parallelism)),
    )


def _get_configured_buckets(spark: SparkSession, default: int) -> int:
    return int(spark.conf.get(BUCKETS_SETTING, str(default)))


def _get_bucket_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(BUCKET_BYTES_SETTING, str(_DEFAULT_BUCKET_BYTES)))


def _next_power_of_two(least: float) -> int:
    """Round up to a power of two, so a bucket in one table maps to few buckets in any other."""
    return 2 ** max(math.ceil(least) - 1, 0).bit_length()


def _get_version_folder(location: Location, version: int) -> Location:
    return location / f"version={version}"


def replace_table(rows: DataFrame, location: Location) -> Location:
    """Overwrite an unpartitioned table with ``rows`` and return the new version directory."""
    commit_log = Journal(location / "_commits")
    version = len(commit_log) % 3
    rows.write.mode("overwrite").parquet(str(_get_version_folder(location, version)))
    commit_log.append(version=version)
    return _get_version_folder(location, version)


def read_table(location: Location, schema: StructType) -> DataFrame:
    """Read the latest version written by ``replace_table``, or an empty DataFrame if none."""
    commit = Journal(location / "_commits").latest()
    if commit is None:
        return create_empty_df(location.spark, schema)
    return location.spark.read.schema(schema).parquet(
        str(_get_version_folder(location, **commit))
    )


@dataclass(frozen=True)
class KeyShard:
    """The keys whose hash modulo ``modulus`` is in ``remainders``. Defaults to all keys."""

    modulus: int = 1
    remainders: frozenset[int] = frozenset({0})

    def __bool__(self) -> bool:
        return bool(self.remainders)

    def holds(self, key: str) -> Column:
        if len(self.remainders) == self.modulus:
            return F.lit(True)
        return F.pmod(F.hash(key), F.lit(self.modulus)).isin(*self.remainders)


class _BucketMetadata(NamedTuple):
    """A bucket's version directory, the revision that wrote it, and its approximate byte size."""

    version: int
    revision: int
    size: int


class _Manifest(NamedTuple):
    """A commit record: the hash bucket count (``places``) and metadata for non-empty buckets."""

    places: int
    buckets: dict[int, _BucketMetadata]


class KeyedTable:
    """A bucketed table that supports upserts by key without a full rewrite.

    Rows are hash-bucketed by ``key`` and sorted by it within files. An update rewrites only the
    affected buckets, and a key lookup skips the other buckets and most row groups. Partitioning by
    key would give the same pruning but create millions of small files.

    ``ranges`` is an optional integer expression, such as a year. Each of its values gets its own
    buckets, so merging recent rows doesn't rewrite history. ``split_by`` sub-partitions each bucket
    by a column, which enables partition pruning on that column.

    Reads return ``seed`` until the first write. The initial bucket count is ``buckets``, falling
    back to ``spark.troylake.buckets`` and then to an estimate from the seed's size. The table is
    rewritten with more buckets whenever they grow to twice ``spark.troylake.bucketBytes``.
    """

    def __init__(
        self,
        location: Location,
        schema: StructType,
        key: str,
        buckets: int | None = None,
        seed: DataFrame | None = None,
        ranges: Column | None = None,
        split_by: str | None = None,
    ):
        self.location = location
        self.spark = location.spark
        self.schema = schema
        self.key = key
        self.partition_by = [BUCKET_COLUMN, split_by] if split_by else [BUCKET_COLUMN]
        self._commits = Journal(location / "_commits")
        self._first_places = buckets
        self._seed = seed
        self._ranges = ranges

    def revision(self) -> int:
        """Return the number of commits so far."""
        return len(self._commits)

    def exists(self) -> bool:
        return self.revision() > 0

    def changed_since(self, revision: int) -> KeyShard:
        """Return the shard of keys whose rows may have changed since ``revision``."""
        if not revision:
            return KeyShard()
        previous = self._layout(revision)
        current = self._layout()
        if previous.places != current.places:
            return KeyShard()
        changed_buckets = previous.buckets.items() ^ current.buckets.items()
        return KeyShard(
            current.places,
            frozenset(bucket_id % _RANGE_STEP for bucket_id, _ in changed_buckets),
        )

    def partitions(self) -> dict[tuple[str, ...], Location]:
        """Map each combination of ``partition_by`` values to its current directory."""
        bucket_dirs = {
            (str(bucket_id),): path
            for bucket_id, path in self._folders(self._layout()).items()
        }
        if len(self.partition_by) == 1:
            return bucket_dirs
        return {
            (*values, name.partition("=")[2]): path / name
            for values, path in bucket_dirs.items()
            for name in path.names()
        }

    def read(self, shard: KeyShard = KeyShard()) -> DataFrame:
        """Read the rows in ``shard`` (all by default), skipping buckets that can't contain them."""
        manifest = self._layout()
        common_modulus = math.gcd(manifest.places, shard.modulus)
        remainders = {remainder % common_modulus for remainder in shard.remainders}
        bucket_ids = [
            i
            for i in manifest.buckets
            if i % _RANGE_STEP % common_modulus in remainders
        ]
        return self._read(manifest, bucket_ids).where(shard.holds(self.key))

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Read the rows whose ``key`` appears in ``keys_df``, scanning only their buckets."""
        num_buckets = self._layout().places
        keys_df = keys_df.select(self.key)
        shard = KeyShard()
        if num_buckets > 1:
            bucket_indexes = keys_df.agg(
                F.collect_set(self._place(num_buckets))
            ).first()[0]
            shard = KeyShard(num_buckets, frozenset(bucket_indexes))
        return lookup_join(self.read(shard), keys_df, [self.key], "left_semi")

    def read_key(self, value: object) -> DataFrame:
        """Read the rows for a single key value."""
        key_literal = F.lit(value).cast(self.schema[self.key].dataType)
        keys_df = self.spark.range(1).select(key_literal.alias(self.key))
        return self.read_keys(keys_df).where(F.col(self.key) == key_literal)

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``."""
        self._write(rows, self._layout()._replace(buckets={}))

    def replace(self, keys_df: DataFrame, rows: DataFrame) -> None:
        """Delete stored rows matching ``keys_df`` and insert ``rows``, which must also match it.

        Retained rows are already bucketed, so in a large table they are copied without a shuffle.
        New rows go to separate files in the same buckets until the file count triggers compaction.
        """
        with Scratch(self.spark) as scratch:
            if not self.exists():
                self.rewrite(
                    keys_df,
                    lambda df: anti_join(df, keys_df, scratch).unionByName(rows),
                )
                return
            if (affected := self._touched_by(keys_df)) is None:
                return
            existing_df, base_manifest = affected
            retained_df = anti_join(existing_df, keys_df, scratch)
            if (
                base_manifest.places > 1
                and self._is_worth_copying(existing_df)
                and fits_broadcast(keys_df)
            ):
                self._write(rows, base_manifest, retained_df)
            else:
                self._write(retained_df.unionByName(rows), base_manifest)

    def merge(
        self, updates_df: DataFrame, resolve: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Upsert ``updates_df``; ``resolve`` reduces existing and new rows to the rows to keep."""
        self.rewrite(
            updates_df, lambda existing_df: resolve(existing_df.unionByName(updates_df))
        )

    def rewrite(
        self, changed_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the buckets affected by ``changed_df``, applying ``transform`` to their rows."""
        if not self.exists():
            self.overwrite(transform(self.read()))
        elif (affected := self._touched_by(changed_df)) is not None:
            existing_df, base_manifest = affected
            self._write(transform(existing_df), base_manifest)

    def _touched_by(self, changed_df: DataFrame) -> tuple[DataFrame, _Manifest] | None:
        """Return the affected buckets' rows and a manifest of the rest, or None if no changes."""
        manifest = self._layout()
        affected_ids = set(
            changed_df.agg(F.collect_set(self._bucket(manifest.places))).first()[0]
        )
        if not affected_ids:
            return None
        unaffected = {
            i: bucket for i, bucket in manifest.buckets.items() if i not in affected_ids
        }
        return self._read(
            manifest, affected_ids & manifest.buckets.keys()
        ), manifest._replace(buckets=unaffected)

    def _is_worth_copying(self, existing_df: DataFrame) -> bool:
        if len(self.partition_by) > 1 or fits_broadcast(existing_df):
            return False
        files = existing_df.inputFiles()
        bucket_dirs = {file.rpartition("/")[0] for file in files}
        target_file_count = estimate_size_bytes(existing_df) / _LARGE_FILE_BYTES
        return len(files) < max(_FILES_TO_COMPACT * len(bucket_dirs), target_file_count)

    def _layout(self, revision: int | None = None) -> _Manifest:
        revision = self.revision() if revision is None else revision
        if revision > 0:
            commit = self._commits[revision - 1]
            buckets = {
                int(bucket_id): _BucketMetadata(*entry)
                for bucket_id, entry in commit["buckets"].items()
            }
            return _Manifest(commit["places"], buckets)
        if self._first_places is None and self._seed is not None:
            self._first_places = choose_bucket_count(self._seed)
        return _Manifest(
            self._first_places or _get_configured_buckets(self.spark, 1), {}
        )

    def _folders(
        self, manifest: _Manifest, bucket_ids: Iterable[int] | None = None
    ) -> dict[int, Location]:
        bucket_dirs = {
            i: _get_version_folder(self.location, manifest.buckets[i].version)
            / f"{BUCKET_COLUMN}={i}"
            for i in sorted(manifest.buckets if bucket_ids is None else bucket_ids)
        }
        for path in bucket_dirs.values():
            if not path.exists():
                raise IncompleteTableError(
                    f"{path} is missing; restore it from a backup"
                )
        return bucket_dirs

    def _read(self, manifest: _Manifest, bucket_ids: Iterable[int]) -> DataFrame:
        if self._seed is not None and not self.exists():
            return self._seed
        paths = [str(path) for path in self._folders(manifest, bucket_ids).values()]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option(
            "basePath", str(self.location)
        )
        return reader.parquet(*paths).select(*self.schema.names)

    def _write(
        self,
        rows: DataFrame,
        base_manifest: _Manifest,
        retained_df: DataFrame | None = None,
    ) -> None:
        manifest = self._commit(rows, base_manifest, retained_df)
        bytes_by_range = Counter()
        for bucket_id, bucket in manifest.buckets.items():
            bytes_by_range[bucket_id // _RANGE_STEP] += bucket.size
        files_per_bucket = _FILES_PER_SPLIT_BUCKET if len(self.partition_by) > 1 else 1
        required_buckets = max(bytes_by_range.values(), default=0) / (
            _get_bucket_bytes(self.spark) * files_per_bucket
        )
        if required_buckets > 2 * manifest.places:
            self._commit(
                self.read(), _Manifest(_next_power_of_two(required_buckets), {})
            )

    def _commit(
        self,
        rows: DataFrame,
        base_manifest: _Manifest,
        retained_df: DataFrame | None = None,
    ) -> _Manifest:
        """Write ``rows`` to an unused version and commit them with ``base_manifest``'s buckets.

        Existing rows in ``retained_df`` are written by the tasks that read them, without a shuffle.
        """
        revision = self.revision()
        recent_buckets = (self._layout(rev).buckets for rev in (revision - 1, revision))
        live_versions = {
            bucket.version for buckets in recent_buckets for bucket in buckets.values()
        }
        version = next(
            candidate for candidate in count() if candidate not in live_versions
        )
        version_dir = _get_version_folder(self.location, version)
        bucketed_df = self._distributed(
            rows.select(*self.schema.names), base_manifest.places
        )
        if retained_df is not None:
            bucketed_df = retained_df.withColumn(
                BUCKET_COLUMN, self._bucket(base_manifest.places)
            ).unionByName(bucketed_df)
        (
            bucketed_df.select(*self.schema.names, BUCKET_COLUMN)
            .sortWithinPartitions(*self.partition_by, self.key)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy(*self.partition_by)
            .parquet(str(version_dir))
        )
        written_ids = [
            int(name.partition("=")[2]) for name in version_dir.names() if "=" in name
        ]
        bucket = _BucketMetadata(
            version, revision + 1, version_dir.size() // max(len(written_ids), 1)
        )
        manifest = _Manifest(
            base_manifest.places,
            base_manifest.buckets | dict.fromkeys(written_ids, bucket),
        )
        self._commits.append(**manifest._asdict())
        return manifest

    def _place(self, num_buckets: int) -> Column:
        return F.pmod(F.hash(self.key), F.lit(num_buckets))

    def _bucket(self, num_buckets: int) -> Column:
        if self._ranges is None:
            return self._place(num_buckets)
        return self._ranges.cast("long") * _RANGE_STEP + self._place(num_buckets)

    def _distributed(self, rows: DataFrame, num_buckets: int) -> DataFrame:
        """Repartition so each task writes whole table partitions, or part of a skewed bucket."""
        bucketed_df = rows.withColumn(BUCKET_COLUMN, self._bucket(num_buckets))
        if self._ranges is None and len(self.partition_by) == 1:
            # The shuffle uses the same hash as the bucketing, so each bucket gets its own task.
            return (
                bucketed_df.hint("rebalance", num_buckets, self.key)
                if num_buckets > 1
                else bucketed_df
            )
        # Don't coalesce small writes across many partitions: their cost is file count, not bytes.
        is_small = num_buckets == 1 and self._ranges is None or fits_broadcast(rows)
        num_partitions = max(get_task_count(self.spark), num_buckets)
        return bucketed_df.hint(
            "repartition" if is_small else "rebalance",
            num_partitions,
            *self.partition_by,
        )
