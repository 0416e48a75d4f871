"""Exact deduplication against a persistent digest index. Uses only DataFrame and SQL functions.

The index is a Parquet table, bucketed and sorted by the SHA-256 of the text. Each batch is aggregated to one
row per digest and sort-merge joined to the index bucket by bucket, so the index is never shuffled and texts
never leave the scan stage. New digests are identified with an anti-join and appended.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import settings
from tarmac.llm.corpus import select_texts
from tarmac.llm.groups import aggregate_groups, salted_join
from tarmac.llm.scratch import configured, stored
from tarmac.sources.versions import Version, VersionedFolder

# Read each bucket in one task, and reuse the sort order of single-file buckets to avoid sorting them again.
_BUCKETED_SCAN_CONF = {
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
}


class DigestIndex:
    """A persistent index at ``location`` that maps each text digest to the id of the retained document.

    ``buckets`` applies when the index is created, and defaults to the number of shuffle partitions. It is
    saved with the index, so later sessions need only the location. Each batch adds a file to each bucket, and
    exceeding ``files_per_bucket`` triggers compaction. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        buckets: int | None = None,
        files_per_bucket: int = 16,
    ) -> None:
        self._spark = spark
        self._files_per_bucket = files_per_bucket
        self._versions = VersionedFolder(spark, location)
        if self._versions.newest() is None:
            with self._versions.new_version(
                str(buckets or settings.shuffle_tasks(spark))
            ) as initial_version:
                self._table(initial_version)

    @property
    def buckets(self) -> int:
        return int(self._versions.newest().tag)

    def entries(self) -> DataFrame:
        """Return the ``digest`` and ``keep_id`` of every indexed text."""
        table = self._table(self._versions.newest())
        self._spark.catalog.refreshTable(table)
        return self._spark.table(table)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index."""
        return digests.join(self.entries().hint("merge"), "digest", "left_anti")

    def add(self, docs: DataFrame) -> DataFrame:
        """Deduplicate a batch against itself and the index, and append its new digests to the index.

        Returns one row per document with ``doc_id``, ``keep_id``, ``group_size`` (identical texts in this batch),
        ``kept`` and ``text_sha256``. Texts are compared byte for byte; null and empty texts form one group.
        An indexed text retains its existing ``keep_id``. Otherwise the largest id is kept. The operation is
        idempotent: retrying a batch, e.g. after a crash, returns the same rows and appends only missing digests.
        See ``tarmac.llm`` for how null and duplicate ids, extra columns and empty tables are handled.
        """
        digests = stored(
            select_texts(docs).select(
                "doc_id", F.unhex(F.sha2("text", 256)).alias("digest")
            )
        )
        batch_groups = aggregate_groups(
            digests, ["digest"], F.max("doc_id").alias("keep_id")
        )
        existing_groups = batch_groups.drop("keep_id").join(
            self.entries().hint("merge"), "digest"
        )
        new_groups = self.unseen(batch_groups).withColumn("is_new", F.lit(True))
        with configured(docs.sparkSession, _BUCKETED_SCAN_CONF):
            groups = stored(
                new_groups.unionByName(
                    existing_groups.withColumn("is_new", F.lit(False))
                )
            )
        self._append(
            groups.filter("is_new").select("digest", "keep_id"), self._versions.newest()
        )
        if len(self.entries().inputFiles()) > self._files_per_bucket * self.buckets:
            self.compact()
        return salted_join(digests, groups, ["digest"]).select(
            "doc_id",
            "keep_id",
            F.col("members").alias("group_size"),
            (F.col("doc_id") == F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )

    def compact(self, buckets: int | None = None) -> None:
        """Rewrite the index as one sorted file per bucket, optionally changing the number of ``buckets``.

        The new version becomes current only once it is fully written. The previous folder is retained for
        active readers and is listed by ``superseded``.
        """
        with self._versions.new_version(
            str(buckets or self.buckets)
        ) as compacted_version:
            self._append(self.entries(), compacted_version)

    def superseded(self) -> list[str]:
        """Return the folders replaced by compaction, which are eligible for cleanup."""
        return [version.path for version in self._versions.newest_first()][1:]

    def _append(self, entries: DataFrame, version: Version) -> None:
        with configured(entries.sparkSession, _BUCKETED_SCAN_CONF):
            entries.repartition(int(version.tag), "digest").write.insertInto(
                self._table(version)
            )

    def _table(self, version: Version) -> str:
        """Register a version as a table and return its name. Spark reads bucketing metadata only from the catalog."""
        name = f"digest_index_{hashlib.sha256(version.path.encode()).hexdigest()[:24]}"
        self._spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id BIGINT) USING parquet
                CLUSTERED BY (digest) SORTED BY (digest) INTO {int(version.tag)} BUCKETS LOCATION {{folder}}""",
            folder=version.path,
        )
        return name
