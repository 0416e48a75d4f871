"""Read and write web pages as WACZ-style ZIP packages: ``archive/`` holds WARC records, ``indexes/`` their offsets.

The WARC members are stored without ZIP compression, so a record is a plain byte range of its package. Reading
takes two steps that Spark distributes separately. ``read_index`` parses each package's directory and indexes
into a table of byte ranges, which can be filtered like any table, and ``read_records`` fetches only those ranges.
Packages are never extracted. Tasks access files through PyArrow: local or mounted directories, HDFS, S3 or GCS.
"""

import hashlib
import json
import os
import posixpath
import re
import uuid
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tarmac import settings
from tarmac.llm.arrays import rebatch_by_size
from tarmac.llm.corpus import join_by_id, deduplicate_by_id
from tarmac.llm.groups import aggregate_groups, salted_join
from tarmac.llm.scratch import stored
from tarmac.llm.warc_records import (
    decode_index_line,
    decode_record,
    encode_index_line,
    encode_record,
    target_uri,
)
from tarmac.llm.zip_directory import STORED, read_member_lines, members, read_range

_PACKAGES_SCHEMA = pa.schema({"package": pa.string(), "n_records": pa.int64()})
_INDEX_SCHEMA = pa.schema(
    {
        "package": pa.string(),
        "url": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "page_id": pa.int64(),
        "refers_to_record": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
_WARC_NAME = "archive/data.warc.gz"
_INDEX_NAME = "indexes/index.cdxj"
_BATCH_BYTES, _BATCH_ROWS = 4 * 2**20, 4096
# Records that start in the same package byte range of this size are read by one task, in offset order.
_READ_RANGE_BYTES = 4 * 2**20


def write_packages(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    package_bytes: int = 2**28,
) -> DataFrame:
    """Write a record for each page (``page_id``, ``url``, ``html``), and return ``package`` and ``n_records``.

    The payload is the UTF-8 encoded HTML, or empty for null. Identical payloads of at least ``min_revisit_bytes``
    are deduplicated: the page with the largest ID becomes a response record and the others become revisits of it.
    A package is closed once it reaches ``package_bytes``; pages are never split. A page without a URL gets
    ``urn:page:<id>``. Null and duplicate IDs, extra columns and empty tables are handled as ``tarmac.llm``
    describes for documents.

    Every task attempt writes to unique file names, and only the packages of successful attempts are returned.
    Use the returned table instead of listing the directory, which may contain orphaned files from lost executors.
    """
    captured_at = (captured_at or datetime.now(UTC)).astimezone(UTC)
    pages = deduplicate_by_id(
        pages.select("page_id", "url", "html"), "page_id", "html"
    ).select(
        F.col("page_id").cast("bigint"),
        "url",
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    )
    candidates = pages.where(F.length("payload") >= min_revisit_bytes)
    digests = stored(
        candidates.select(
            "page_id", "url", F.unhex(F.sha2("payload", 256)).alias("digest")
        )
    )
    original_aggs = F.max("page_id").alias("original_id"), F.max_by(
        "url", "page_id"
    ).alias("original_url")
    duplicates = salted_join(
        digests,
        aggregate_groups(digests, ["digest"], *original_aggs, at_least=2),
        ["digest"],
    )
    revisits = stored(
        duplicates.where("page_id != original_id").select(
            "page_id", "original_id", "original_url"
        )
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page_iter = (
            page
            for chunk in rebatch_by_size(batches, "payload")
            for page in chunk.to_pylist()
        )
        for first_page in page_iter:
            package = f"{output_dir}/{uuid.uuid4().hex}.wacz"
            n_records = _write_package(
                package, chain([first_page], page_iter), captured_at, package_bytes
            )
            yield pa.record_batch([[package], [n_records]], _PACKAGES_SCHEMA)

    return stored(
        join_by_id(pages, revisits, "left", "page_id").mapInArrow(
            write, from_arrow_schema(_PACKAGES_SCHEMA)
        )
    )


def read_index(packages: DataFrame) -> DataFrame:
    """Return the ``package``, ``url``, package-relative ``offset`` and ``length`` of every indexed record.

    Paths are read from the ``package`` column; nulls and duplicates are ignored. A package may contain several
    WARC files and several CDXJ indexes, deflated or gzipped. The job fails with an error naming the package if it
    is corrupt, has WARC files but no index, or has an index entry that points outside its stored members.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for package in chain.from_iterable(
            batch["package"].to_pylist() for batch in batches
        ):
            yield from _to_record_batches(
                _read_index_entries(package), _INDEX_SCHEMA, package
            )

    paths = (
        packages.select("package")
        .dropna()
        .repartition(settings.shuffle_tasks(packages.sparkSession), "package")
    )
    return paths.distinct().mapInArrow(read, from_arrow_schema(_INDEX_SCHEMA))


def read_records(index: DataFrame) -> DataFrame:
    """Fetch the record for each row from ``read_index``, including its ``payload`` unless it is a revisit."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = chain.from_iterable(batch.to_pylist() for batch in batches)
        for package, ranges in groupby(entries, itemgetter("package")):
            filesystem, path = _resolve_filesystem(package)
            with filesystem.open_input_file(path) as file:
                records = (
                    decode_record(read_range(file, entry["offset"], entry["length"]))
                    for entry in ranges
                )
                yield from _to_record_batches(records, _RECORDS_SCHEMA, package)

    offset_bucket = F.floor(F.col("offset") / _READ_RANGE_BYTES)
    return (
        index.select("package", "offset", "length")
        .repartition(
            settings.shuffle_tasks(index.sparkSession), "package", offset_bucket
        )
        .sortWithinPartitions("package", "offset")
        .mapInArrow(read, from_arrow_schema(_RECORDS_SCHEMA))
    )


def with_originals(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``original``: a struct of ``columns`` from the record a revisit refers to, or null if there is none."""
    records = stored(records)
    is_revisit = F.col("refers_to_record").isNotNull()
    revisits = records.where(is_revisit)
    ref_counts = aggregate_groups(revisits, ["refers_to_record"])
    originals = (
        records.join(
            ref_counts.select(F.col("refers_to_record").alias("record_id")),
            "record_id",
            "left_semi",
        )
        .groupBy(F.col("record_id").alias("refers_to_record"))
        .agg(F.max(F.struct(*columns)).alias("original"))
    )
    resolved = salted_join(
        revisits, originals, ["refers_to_record"], "left", sizes=ref_counts
    )
    return records.where(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a local path or Hadoop-style URI to a PyArrow filesystem and path."""
    if not re.match(r"\w+:/", location):
        return fs.LocalFileSystem(), os.path.abspath(location)
    return fs.FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", location), safe=":/@")
    )


def _write_package(
    package: str, pages: Iterator[dict], captured_at: datetime, package_bytes: int
) -> int:
    """Write pages until the package reaches ``package_bytes`` or the input ends, and return the record count."""
    filesystem, path = _resolve_filesystem(package)
    filesystem.create_dir(posixpath.dirname(path))
    index_lines, size, checksum, filename = (
        [],
        0,
        hashlib.sha256(),
        posixpath.basename(_WARC_NAME),
    )
    with filesystem.open_output_stream(
        path, compression=None
    ) as stream, zipfile.ZipFile(stream, "w") as archive:
        with archive.open(_WARC_NAME, "w", force_zip64=True) as warc:
            for page in pages:
                record, url = encode_record(page, captured_at), target_uri(
                    page["page_id"], page["url"]
                )
                index_lines.append(
                    encode_index_line(url, captured_at, filename, size, len(record))
                )
                size += warc.write(record)
                checksum.update(record)
                if size >= package_bytes:
                    break
        index = b"".join(sorted(index_lines))
        archive.writestr(_INDEX_NAME, index)
        resources = [
            {
                "name": posixpath.basename(name),
                "path": name,
                "hash": f"sha256:{digest.hexdigest()}",
                "bytes": length,
            }
            for name, digest, length in (
                (_WARC_NAME, checksum, size),
                (_INDEX_NAME, hashlib.sha256(index), len(index)),
            )
        ]
        archive.writestr(
            "datapackage.json",
            json.dumps({"profile": "data-package", "resources": resources}),
        )
    return len(index_lines)


def _read_index_entries(package: str) -> Iterator[dict]:
    filesystem, path = _resolve_filesystem(package)
    with filesystem.open_input_file(path) as file:
        non_empty = [member for member in members(file) if member.stored_size]
        warcs = {
            posixpath.basename(member.name): member
            for member in non_empty
            if member.name.startswith("archive/")
        }
        indexes = [
            member
            for member in non_empty
            if re.fullmatch(r"indexes/.*\.cdxj?(\.gz)?", member.name)
        ]
        if warcs and not indexes:
            raise ValueError("The package has no index")
        lines = chain.from_iterable(read_member_lines(file, index) for index in indexes)
        for entry in filter(None, map(decode_index_line, lines)):
            warc = warcs.get(posixpath.basename(entry["filename"]))
            offset, length = int(entry["offset"]), int(entry["length"])
            if (
                warc is None
                or warc.method != STORED
                or not 0 <= offset < offset + length <= warc.stored_size
            ):
                raise ValueError(
                    f"The index points outside the stored members: {entry}"
                )
            yield {
                "package": package,
                "url": entry.get("url"),
                "offset": warc.offset + offset,
                "length": length,
            }


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema, package: str
) -> Iterator[pa.RecordBatch]:
    """Yield the rows as size-bounded Arrow batches, prefixing any ValueError from reading with ``package``."""
    buffer, buffered_bytes = [], 0
    try:
        for row in rows:
            buffer.append(row)
            buffered_bytes += len(row.get("payload") or b"")
            if buffered_bytes >= _BATCH_BYTES or len(buffer) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffered_bytes = [], 0
    except ValueError as error:
        raise ValueError(f"{package}: {error}") from error
    yield pa.RecordBatch.from_pylist(buffer, schema)
