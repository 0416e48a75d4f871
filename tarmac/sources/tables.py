"""File-based result tables with atomic, idempotent writes."""

import datetime
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarmac import settings
from tarmac.functions.values import all_of
from tarmac.operators.joins import fits_broadcast, join_lookup
from tarmac.sources.versions import Version, VersionedFolder

_APPEND_TAG = "added"
# A version tagged with this prefix and a number supersedes all prior versions from that number on.
_SINCE_TAG_PREFIX = "since_"
_SNAPSHOT_TAG = f"{_SINCE_TAG_PREFIX}1"


class MicroBatch(NamedTuple):
    """The streaming query ID and batch ID that identify a write."""

    stream: str
    number: int


class VersionedTable:
    """Base class for tables stored as committed versions in a directory. Subclasses define the write modes.

    Without a ``schema``, the table uses its latest version's schema and cannot be read before the first write.
    ``period`` is an optional partition expression, such as a row's date, that enables partition pruning on read.
    """

    # At this many active versions, compact the newer ones along with any older ones that are not much larger.
    COMPACT_AFTER_WRITES = 32

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
        period: Column | None = None,
    ) -> None:
        self._spark = spark
        self._path = path
        self._folder = VersionedFolder(spark, path)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._options = {
            "format": file_format,
            "recursiveFileLookup": "true",
            **(options or {}),
        }
        self._period = period
        self._keys: Sequence[str] = ()
        # Committed versions are immutable, so their sizes and listings are safe to cache.
        self._size = lru_cache(self._folder.files.size_in_bytes)
        self._names_in = lru_cache(self._folder.files.names_in)

    def read(self, periods: Collection[int] | None = None) -> DataFrame:
        return self._load(self._folders(self._live(), periods))

    def holds(self, batch: MicroBatch) -> bool:
        """Return whether the batch is already committed, which indicates a replay."""
        return self._written_by(batch) is not None

    def superseded(self) -> list[str]:
        """Return the version paths that new readers no longer need and that a retention policy can expire."""
        active_versions = self._live()
        return [
            version.path
            for version in self._folder.newest_first()
            if version not in active_versions
        ]

    def _live(self) -> list[Version]:
        """Return the active (not superseded) versions, newest first."""
        active_versions = []
        version = self._folder.newest()
        while version:
            active_versions.append(version)
            version = (
                self._folder.version(_get_first_covered_version(version) - 1)
                if _get_first_covered_version(version) > 1
                else None
            )
        return active_versions

    def _written_by(self, batch: MicroBatch) -> Version | None:
        for version in self._folder.newest_first():
            query_id, _, batch_id = version.tag.rpartition("@")
            if query_id == batch.stream and int(batch_id) <= batch.number:
                return version if int(batch_id) == batch.number else None
        return None

    def _write_once(self, df: DataFrame, batch: MicroBatch | None) -> Version:
        if batch and (existing_version := self._written_by(batch)):
            return existing_version
        self._compact()
        return self._write(
            df, f"{batch.stream}@{batch.number}" if batch else _APPEND_TAG
        )

    def _compact(self) -> None:
        """Limit the active version count. A large old version is rewritten only once newer ones total half its size."""
        active_versions = self._live()
        if len(active_versions) >= self.COMPACT_AFTER_WRITES:
            sizes = [self._size(version.path) for version in active_versions]
            count = len(active_versions) // 2 + 1
            while count < len(active_versions) and sizes[count] <= 2 * sum(
                sizes[:count]
            ):
                count += 1
            self._merge(
                active_versions[:count],
                f"{_SINCE_TAG_PREFIX}{_get_first_covered_version(active_versions[count - 1])}",
            )

    def _merge(self, versions: Sequence[Version], tag: str) -> None:
        self._write(self._load(self._folders(versions)), tag)

    def _write(
        self, df: DataFrame, tag: str, partition_expr: Column | None = None
    ) -> Version:
        partition_expr = partition_expr if self._period is None else self._period
        with self._folder.new_version(
            tag, (self._schema or df.schema).jsonValue()
        ) as version:
            df, partition_cols = self._as_stored(df, version), []
            if partition_expr is not None:
                # Rebalance to avoid small files while still splitting skewed partitions.
                df, partition_cols = df.withColumn("_part", partition_expr).hint(
                    "rebalance", "_part"
                ), ["_part"]
            df = (
                df.sortWithinPartitions(*partition_cols, *self._keys)
                if self._keys
                else df
            )
            df.write.save(version.path, partitionBy=partition_cols, **self._options)
        return version

    def _as_stored(self, df: DataFrame, version: Version) -> DataFrame:
        return df

    def _parts(self, version: Version) -> set[str]:
        return {
            name.removeprefix("_part=")
            for name in self._names_in(version.path)
            if name.startswith("_part=")
        }

    def _folders(
        self, versions: Sequence[Version], partitions: Collection | None = None
    ) -> list[str]:
        if partitions is None:
            return [version.path for version in versions]
        requested = set(map(str, partitions))
        return [
            f"{version.path}/_part={partition}"
            for version in versions
            for partition in self._parts(version) & requested
        ]

    def _load(self, paths: list[str]) -> DataFrame:
        if self._schema is None and self._folder.newest() is None:
            raise FileNotFoundError(f"Nothing has been written to {self._path}.")
        schema = self._schema or StructType.fromJson(self._folder.newest().schema)
        if not paths:
            return self._spark.createDataFrame([], schema).limit(0)
        return self._spark.read.load(paths, schema=schema, **self._options)


class FolderTable(VersionedTable):
    """A table that supports overwrite and append."""

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows."""
        return self._load([self._write(df, _SNAPSHOT_TAG).path])

    def append(self, df: DataFrame, batch: MicroBatch | None = None) -> DataFrame:
        """Append ``df`` and return the written rows. A replayed batch returns the rows of its original write."""
        return self._load([self._write_once(df, batch).path])

    def replace_sifted(
        self, df: DataFrame, flag_col: str, on_rejected: Callable[[DataFrame], object]
    ) -> DataFrame:
        """Overwrite the table with the rows where ``flag_col`` is true, using the declared schema.

        ``df`` is computed and written once. Rejected rows are passed to ``on_rejected`` before the commit,
        so the table changes only if that callback succeeds.
        """
        with self._folder.new_version(
            _SNAPSHOT_TAG, self._schema.jsonValue(), f"{flag_col}=true"
        ) as version:
            df.write.partitionBy(flag_col).parquet(version.path)
            on_rejected(
                self._spark.read.schema(df.schema)
                .parquet(version.path)
                .filter(~F.col(flag_col))
            )
        return self.read()


class KeyedTable(VersionedTable):
    """A merge-on-read table with one row per key, where a later write replaces the whole row.

    An upsert writes only its own rows, and reads select the latest row per key. With a ``sequence`` column, the
    highest value takes precedence regardless of write order. Keys must be unique within a write, so each key
    has at most one stored row per version. ``period`` must be derived from the key columns. Without it,
    overwrites and compactions are bucketed by key hash.
    """

    BUCKET_BYTES = 128 * 2**20

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        sequence: str | None = None,
        period: Column | None = None,
    ) -> None:
        super().__init__(spark, path, schema, period=period)
        self._keys, self._columns = keys, self._schema.fieldNames()
        self._schema = StructType(
            [*self._schema, *StructType.fromDDL("_withdrawn boolean, _version bigint")]
        )
        order_cols = [sequence, "_version"] if sequence else ["_version"]
        self._newest_first = Window.partitionBy(*keys).orderBy(*map(F.desc, order_cols))

    def read(
        self, periods: Collection[int] | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows, optionally semi-joined to ``matching``, which holds distinct key column values."""
        active_versions = self._live()
        if matching is None or not active_versions:
            return self._shown(self._current(active_versions, periods))
        stored_df = join_lookup(
            self._load(self._folders(active_versions, periods)),
            matching,
            matching.columns,
            "left_semi",
        )
        return self._shown(self._newest(stored_df))

    def find(self, *key: object) -> DataFrame:
        """Return the row with this key, if any. In bucketed versions, only the key's bucket is scanned."""
        values = [
            F.lit(value).cast(self._schema[name].dataType).alias(name)
            for name, value in zip(self._keys, key)
        ]
        partition_expr = (
            F.xxhash64(*self._keys) if self._period is None else self._period
        )
        period_or_hash = (
            self._spark.range(1).select(*values).select(partition_expr).first()[0]
        )
        paths = [
            path
            for version in self._live()
            for path in self._folders_for(version, period_or_hash)
        ]
        matches_key = all_of(
            F.col(name) == value for name, value in zip(self._keys, values)
        )
        return self._shown(self._newest(self._load(paths).filter(matches_key)))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        bucket = self._bucket(settings.shuffle_tasks(self._spark))
        self._write(df.withColumn("_withdrawn", F.lit(False)), _SNAPSHOT_TAG, bucket)

    def upsert(
        self,
        df: DataFrame,
        batch: MicroBatch | None = None,
        withdraw: Column | bool = False,
    ) -> None:
        """Upsert ``df``. Rows where ``withdraw`` is true become tombstones that delete their keys."""
        self._write_once(df.withColumn("_withdrawn", F.lit(withdraw)), batch)

    def _folders_for(self, version: Version, period_or_hash: int) -> list[str]:
        """Return the paths in a version that may contain a key with this period or hash."""
        partitions = self._parts(version)
        if not partitions:
            return [version.path]
        num_buckets = min(partitions).partition("_of_")[2]
        return self._folders(
            [version],
            [
                (
                    f"{period_or_hash % int(num_buckets)}_of_{num_buckets}"
                    if num_buckets
                    else period_or_hash
                )
            ],
        )

    def _current(
        self, versions: Sequence[Version], periods: Collection[int] | None = None
    ) -> DataFrame:
        """Return the latest row per key. If few keys changed, the base version's unchanged rows are not shuffled."""
        all_df = self._load(self._folders(versions, periods))
        if len(versions) < 2:
            return all_df
        *delta_sizes, base_size = (self._size(version.path) for version in versions)
        delta_df, base_df = (
            self._load(self._folders(subset, periods))
            for subset in (versions[:-1], versions[-1:])
        )
        changed_keys_df = delta_df.select(F.xxhash64(*self._keys).alias("_changed"))
        if sum(delta_sizes) > base_size or not fits_broadcast(changed_keys_df):
            return self._newest(all_df)
        affected_df, unchanged_df = (
            base_df.join(
                F.broadcast(changed_keys_df),
                F.xxhash64(*self._keys) == F.col("_changed"),
                how,
            )
            for how in ("left_semi", "left_anti")
        )
        return unchanged_df.union(self._newest(affected_df.union(delta_df)))

    def _newest(self, stored_df: DataFrame) -> DataFrame:
        return (
            stored_df.withColumn("_age", F.row_number().over(self._newest_first))
            .filter("_age = 1")
            .drop("_age")
        )

    def _shown(self, stored_df: DataFrame) -> DataFrame:
        return stored_df.filter(~F.col("_withdrawn")).select(*self._columns)

    def _merge(self, versions: Sequence[Version], tag: str) -> None:
        # Tombstones must be retained while an older version may still contain their keys.
        df = self._current(versions).filter(
            F.lit(tag != _SNAPSHOT_TAG) | ~F.col("_withdrawn")
        )
        total_bytes = sum(self._size(version.path) for version in versions)
        self._write(df, tag, self._bucket(total_bytes // self.BUCKET_BYTES + 1))

    def _bucket(self, num_buckets: int) -> Column:
        return F.concat(
            F.pmod(F.xxhash64(*self._keys), F.lit(num_buckets)).cast("string"),
            F.lit(f"_of_{num_buckets}"),
        )

    def _as_stored(self, df: DataFrame, version: Version) -> DataFrame:
        versioned_df = df.withColumn("_version", F.lit(version.number))
        return versioned_df.select(
            *(F.col(field.name).cast(field.dataType) for field in self._schema)
        )


class DatePartitionedTable(VersionedTable):
    """A table partitioned by a date column that supports overwriting a single partition."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, date_col: str
    ) -> None:
        super().__init__(spark, path, schema, period=F.col(date_col))

    def read(self) -> DataFrame:
        paths, overwritten_days = [], set()
        for version in self._live():
            paths += self._folders([version], self._parts(version) - overwritten_days)
            overwritten_days.add(version.tag)
        return self._load(paths)

    def replace_day(self, df: DataFrame, day: datetime.date | None) -> DataFrame:
        """Overwrite the ``day`` partition with ``df`` and return the written rows.

        All rows must belong to ``day``. If ``day`` is None, overwrite the whole table.
        """
        return self._load(
            [self._write(df, day.isoformat() if day else _SNAPSHOT_TAG).path]
        ).select(*df.columns)


def _get_first_covered_version(version: Version) -> int:
    return (
        int(version.tag.removeprefix(_SINCE_TAG_PREFIX))
        if version.tag.startswith(_SINCE_TAG_PREFIX)
        else version.number
    )
