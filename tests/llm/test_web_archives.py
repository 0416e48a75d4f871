import base64
import gzip
import hashlib
import json
import zipfile

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from tarmac.llm.queries import archived_pages
from tarmac.llm.warc_records import decode_record
from tarmac.llm.web_archives import (
    read_index,
    read_records,
    with_originals,
    write_packages,
)
from tarmac.llm.zip_directory import read_member_lines, members
from tests.llm.made_up import (
    collect_by_id,
    prose,
    table,
    with_conflicting_columns,
    write_corpus,
)


def make_packages_df(spark, *paths):
    return spark.createDataFrame(
        pa.table({"package": [path and str(path) for path in paths]})
    )


def test_edge_case_pages_round_trip(spark, tmp_path):
    # Synthetic pages, including a body that mimics a WARC record and a URL with an injected header.
    pages = {
        -5: (None, None),
        1: ("", ""),
        2: (
            "http://a.example/x y\r\nWARC-Type: revisit",
            "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
        ),
        3: ("!é.example", "é😀\0"),
        2**63 - 1: ("http://b.example/long", prose(0, 200_000)),
        **{
            page_id: (f"http://c.example/{page_id}", prose(page_id % 7, 50))
            for page_id in range(10, 60)
        },
    }
    rows = [(page_id, *page) for page_id, page in pages.items()]
    pages_df = with_conflicting_columns(
        table(spark, "pages", [*rows, rows[3], (None, "http://no.id", "lost")])
    )
    packages = write_packages(
        pages_df, f"file://{tmp_path}/two words", package_bytes=5000
    )
    assert packages.count() > 4
    for row in packages.collect():
        with zipfile.ZipFile(row.package.removeprefix("file://")) as package:
            assert package.testzip() is None
            assert gzip.decompress(package.read("archive/data.warc.gz")).startswith(
                b"WARC/1.1\r\n"
            )
    records = collect_by_id(
        with_originals(read_records(read_index(packages)), ["payload"]).select(
            "page_id", "payload", "original"
        ),
        "payload",
        "original",
    )
    payloads = {
        page_id: original["payload"] if original else payload
        for page_id, (payload, original) in records.items()
    }
    assert payloads == {
        page_id: (html or "").encode() for page_id, (_, html) in pages.items()
    }
    assert sum(original is None for _, original in records.values()) == 11


def test_duplicate_payloads_become_revisits_of_max_page_id(spark, tmp_path):
    html = {
        page_id: "hot" if page_id % 3 == 0 else f"é{page_id}" for page_id in range(600)
    } | {700: None, 701: ""}
    max_id_by_html = {text or "": page_id for page_id, text in html.items()}

    def make_expected_row(page_id: int) -> tuple:
        payload = (html[page_id] or "").encode()
        original_id = max_id_by_html[html[page_id] or ""]
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        return (
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *type_and_reference,
        )

    result = archived_pages(
        spark,
        write_corpus(
            tmp_path, pages=[(page_id, None, html[page_id]) for page_id in html]
        ),
    )
    assert collect_by_id(result, *result.columns[1:5]) == {
        page_id: make_expected_row(page_id) for page_id in html
    }


def test_small_payloads_can_skip_dedup_and_records_can_be_read_by_url(spark, tmp_path):
    pages = table(
        spark,
        "pages",
        [(1, "a:1", "abc"), (2, "a:2", "abc"), (3, "a:3", "abcd"), (4, "a:4", "abcd")],
    )
    index = read_index(write_packages(pages, str(tmp_path), min_revisit_bytes=4))
    records = read_records(index.filter("url IN ('a:1', 'a:3')")).select(
        "page_id", "record_type"
    )
    assert collect_by_id(records, "record_type") == {1: "response", 3: "revisit"}


def test_reads_third_party_zip64_package(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    record = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n  a:b\r\nContent-Length: 4\r\n\r\nbody\r\n\r\n"
    warcs = {"plain.warc": record, "packed.warc.gz": gzip.compress(record)}
    index_entries = [
        {"filename": name, "offset": "3", "length": str(len(data))}
        for name, data in warcs.items()
    ]
    lines = [
        b"!meta 0 {}\n",
        *(f"key 2024 {json.dumps(entry)}\n".encode() for entry in index_entries),
    ]
    with zipfile.ZipFile(path := tmp_path / "foreign.wacz", "w") as package:
        package.comment = (
            b"a comment with PK\5\6 and more than an end record's length after it"
        )
        for name, data in warcs.items():
            package.writestr(f"archive/{name}", b"..." + data)
        package.writestr(
            "indexes/index.cdx.gz",
            b"".join(map(gzip.compress, lines)),
            zipfile.ZIP_DEFLATED,
        )
    assert b"PK\6\6" in path.read_bytes()
    records = read_records(
        read_index(make_packages_df(spark, path, None, path))
    ).collect()
    assert [(row.record_type, row.url, row.payload) for row in records] == [
        ("resource", "a:b", b"body")
    ] * 2


def test_locates_members_beyond_4_gib(tmp_path):
    with open(path := tmp_path / "sparse.zip", "wb") as file:
        file.seek(5 * 2**30)
        with zipfile.ZipFile(file, "w") as package:
            package.writestr("é.txt", "first\nsecond")
    with pa.OSFile(str(path)) as file:
        (member,) = members(file)
        assert member.name == "é.txt" and member.offset > 5 * 2**30
        assert list(read_member_lines(file, member)) == [b"first", b"second"]


@pytest.mark.parametrize(
    "data",
    [b"", b"WARC/1.1\r\nContent-Length: 9\r\n\r\ncut", gzip.compress(b"WARC/1.1")[:-3]],
)
def test_rejects_corrupt_record(data):
    # The corrupt records are synthetic.
    with pytest.raises(ValueError, match="Damaged"):
        decode_record(data)


def test_truncated_package_error_includes_filename(spark, tmp_path):
    package_path = (
        write_packages(table(spark, "pages", [(1, None, "a")]), str(tmp_path))
        .first()
        .package
    )
    with open(package_path, "rb") as file:
        (tmp_path / "cut.wacz").write_bytes(file.read()[:-5])
    with pytest.raises(PythonException, match="cut.wacz: Not a ZIP file"):
        read_index(make_packages_df(spark, tmp_path / "cut.wacz")).collect()
