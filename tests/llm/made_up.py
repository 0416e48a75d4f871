"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
SCHEMAS = {
    "documents": DOCUMENT_SCHEMA,
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
}
# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = "count row members label kept digest hash shard depth length start words window _salt _key".split()
_SYLLABLES = (
    "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu ñe ör".split()
)


def prose(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.choice((1, 2, 2, 3))))
        for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    """Apply ``n_edits`` random word substitutions, deletions or insertions to the text."""
    rng, words = random.Random(seed), text.split(" ")
    for edit_idx in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        n_removed, n_added = rng.choice([(1, 1), (1, 0), (0, 1)])
        words[pos : pos + n_removed] = [f"new{seed}x{edit_idx}"] * n_added
    return " ".join(words)


def make_arrow_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name].names, row)) for row in rows], SCHEMAS[name]
    )


def table(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows)).coalesce(3)


def documents(spark: SparkSession, texts: Mapping[int, str | None]) -> DataFrame:
    return table(spark, "documents", texts.items())


def write_corpus(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write the corpus tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit(None if len(name) % 2 else name).cast("string")
            for name in CONFLICTING_COLUMN_NAMES
        }
    )


EDGE_CASE_TEXTS = {
    -(2**63): prose(1, 60),
    -1: None,
    0: "",
    1: " \t\n\r\n ",
    2: "one",
    3: "ÉCOLE İΣ ß \0 😀   é\r\n<|endoftext|> It's",
    4: prose(1, 60),
    5: "x" * 30_000,
    6: prose(2, 30_000),
    7: "\n".join(prose(line % 40, 8) for line in range(500)),
    8: None,
    2**63 - 1: prose(1, 60).upper(),
}


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build a DataFrame of ``EDGE_CASE_TEXTS`` plus null ids, duplicate rows and ids, and conflicting column names."""
    dirty_rows = [
        (None, "no id"),
        (None, None),
        (4, EDGE_CASE_TEXTS[4]),
        (8, None),
        (2, "a lesser text"),
        (2, None),
    ]
    return with_conflicting_columns(
        table(spark, "documents", [*dirty_rows, *EDGE_CASE_TEXTS.items()])
    )


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect ``columns`` into a dict keyed by the id in the first column, which must be unique."""
    rows = df.toArrow().to_pylist()
    values_by_id = {
        row[df.columns[0]]: tuple(row[name] for name in columns) for row in rows
    }
    assert len(values_by_id) == len(rows)
    return (
        values_by_id
        if len(columns) > 1
        else {key: value for key, (value,) in values_by_id.items()}
    )
