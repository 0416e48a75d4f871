"""Detect benchmark contamination with a prefix-filtered set join. Uses only DataFrame functions.

Each benchmark item is split into overlapping windows, and each window is a set of positional word shingles.
If a document span may miss ``m`` of them, it must contain at least one of any ``m + 1``, so the join uses only
the ``m + 1`` that are rarest in the corpus: the window's prefix (Xiao et al., 2008). A common phrase therefore
generates no candidates unless a window has no rarer shingles. Each match determines the window's start
position. Length and position filters drop candidates that fall outside the document, and the rest are verified
against the actual words.

Windows that belong to the same set of items, such as those of a preamble shared by thousands, have the same
``owners`` hash. A document is joined to those items once, regardless of how many of the windows it contains
or how often they occur.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.corpus import join_by_id, select_texts
from tarmac.llm.groups import aggregate_groups, salted_join
from tarmac.llm.scratch import stored, stored_briefly
from tarmac.operators.joins import join_lookup

# A word is a run of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    containment: float = 1.0,
) -> DataFrame:
    """Find where each document matches a window of a ``benchmark`` item (``item_id``, ``text``).

    A window is ``window_words`` consecutive words of an item, or the entire item if it is shorter, with ASCII
    letters lowercased. It matches a document span of the same length if at least the fraction ``containment``
    of its shingles appear at the same offsets. At 1.0 the words must be identical, and ``shingle_words``
    affects only performance.

    Returns one row per document with ``doc_id``, ``n_words``, ``n_hit`` (words covered by any match),
    ``item_ids`` (distinct, as sorted strings) and ``occurrences`` (zero-based ``start`` word and ``length``,
    sorted). A null or empty text has no words and no windows. Items with the same id are treated as one item
    with all their windows. An item with a null id still produces matches but is omitted from ``item_ids``.
    See ``tarmac.llm`` for how null and duplicate document ids, extra columns and empty tables are handled.
    """
    if not (0 < containment <= 1 and window_words >= 1 and shingle_words >= 1):
        raise ValueError(
            "containment must be in (0, 1], and windows and shingles need at least one word"
        )
    texts = select_texts(docs)
    item_windows = stored(
        _build_benchmark_windows(benchmark, window_words, shingle_words, containment)
    )
    windows = aggregate_groups(
        item_windows,
        item_windows.drop("item_id").columns,
        _set_hash("item_id").alias("owners"),
    )
    candidates = _find_candidates(texts, stored(_explode_window_shingles(windows)))
    matches = stored(_verify_candidates(candidates, texts))

    last_position = F.col("start") + F.col("length") - 1
    hits = matches.groupBy("doc_id").agg(
        F.size(
            F.array_distinct(
                F.flatten(F.collect_set(F.sequence("start", last_position)))
            )
        ).alias("n_hit"),
        F.sort_array(F.collect_set(F.struct("start", "length"))).alias("occurrences"),
    )
    doc_owners = matches.select("doc_id", "owners").distinct()
    owner_items = (
        salted_join(item_windows, windows, ["window"])
        .select("owners", "item_id")
        .distinct()
    )
    items_by_doc = (
        salted_join(
            doc_owners,
            owner_items,
            ["owners"],
            sizes=aggregate_groups(doc_owners, ["owners"]),
        )
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    return (
        texts.select(
            "doc_id",
            F.regexp_count("text", F.lit(_WORD_PATTERN))
            .cast("bigint")
            .alias("n_words"),
        )
        .join(hits.join(items_by_doc, "doc_id"), "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.coalesce("occurrences", F.array()).alias("occurrences"),
        )
    )


def _words() -> Column:
    """Tokenize ``text`` into a ``words`` array. The explode keeps Spark from re-tokenizing at every reference."""
    words = F.regexp_extract_all(
        F.translate("text", _UPPER_CASE, _UPPER_CASE.lower()), F.lit(_WORD_PATTERN), 0
    )
    return F.explode(F.array(words)).alias("words")


def _places(count: Column) -> Column:
    """Generate one row for each index from 0 to ``count - 1``."""
    return F.explode(F.when(count > 0, F.sequence(F.lit(0), count - 1)))


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int, shingle_words: int, containment: float
) -> DataFrame:
    """Return each item's windows with their ``length``, shingle ``width`` and allowed mismatches (``may_lack``)."""
    length = F.least(F.size("words"), F.lit(window_words))
    width = F.least("length", F.lit(shingle_words))
    n_shingles = F.col("length") - width + 1
    min_matches = F.greatest(F.ceil(F.round(n_shingles * containment, 9)), F.lit(1))
    return (
        benchmark.select(F.col("item_id").cast("string"), _words())
        .filter(F.size("words") > 0)
        .select(
            "*",
            length.alias("length"),
            _places(F.size("words") - length + 1).alias("first"),
        )
        .select(
            "item_id",
            F.array_join(
                F.slice("words", F.col("first") + 1, F.col("length")), " "
            ).alias("window"),
            "length",
            width.alias("width"),
            (n_shingles - min_matches).alias("may_lack"),
        )
        .distinct()
    )


def _set_hash(column: str) -> Column:
    """Compute a 128-bit hash of a group's distinct values. XOR aggregates partially, so no group is collected."""
    return F.array(*(F.bit_xor(F.xxhash64(F.lit(seed), column)) for seed in range(2)))


def _explode_window_shingles(windows: DataFrame) -> DataFrame:
    """Explode the distinct windows into one row per shingle start offset (``place``)."""
    with_words = windows.drop("members").withColumn("words", F.split("window", " "))
    return with_words.withColumn("place", _places(F.col("length") - F.col("width") + 1))


def _shingle_hash(start: Column, max_width: int) -> Column:
    """Hash ``width`` consecutive ``words``, beginning at ``start``."""
    tokens = (
        F.when(F.col("width") > offset, F.get("words", start + offset))
        for offset in range(max_width)
    )
    return F.xxhash64(*tokens).alias("shingle")


def _find_candidates(texts: DataFrame, shingles: DataFrame) -> DataFrame:
    """Return each document and ``start`` where a window's prefix shingle matches and the window is in bounds."""
    # Only items shorter than a shingle add a width, so at most ``shingle_words`` values are collected.
    widths = sorted(
        row.width for row in shingles.select("width").distinct().collect()
    ) or [1]
    shingles = shingles.select("*", _shingle_hash(F.col("place"), widths[-1])).drop(
        "words"
    )
    doc_shingles = (
        texts.select("doc_id", _words())
        .withColumn("width", F.explode(F.lit(widths)))
        .withColumn("position", _places(F.size("words") - F.col("width") + 1))
        .select(
            "doc_id",
            F.size("words").alias("n_words"),
            "position",
            _shingle_hash(F.col("position"), widths[-1]),
        )
    )
    with stored_briefly(
        join_lookup(
            doc_shingles,
            shingles.select("shingle").distinct(),
            ["shingle"],
            "left_semi",
        )
    ) as matches:
        frequencies = aggregate_groups(matches, ["shingle"])
        rarest_first = Window.partitionBy("window").orderBy(
            F.col("members").asc_nulls_first(), "shingle", "place"
        )
        prefixes = (
            shingles.join(frequencies, "shingle", "left")
            .withColumn("rank", F.row_number().over(rarest_first))
            .filter(F.col("rank") <= F.col("may_lack") + 1)
            .drop("members", "rank")
        )
        start = F.col("position") - F.col("place")
        long_enough = F.col("n_words") >= F.col("length")
        in_bounds = start.between(0, F.col("n_words") - F.col("length"))
        return stored(
            salted_join(matches, prefixes, ["shingle"], sizes=frequencies)
            .filter(long_enough & in_bounds)
            .select(
                "doc_id",
                start.alias("start"),
                "length",
                "window",
                "width",
                "may_lack",
                "owners",
            )
        )


def _verify_candidates(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Keep the candidates whose document span meets the window's shingle containment threshold."""
    spans_by_doc = candidates.groupBy("doc_id").agg(
        F.collect_set(F.struct("start", "length")).alias("wanted")
    )
    span_text = F.array_join(F.slice("words", F.col("start") + 1, F.col("length")), " ")
    spans = (
        join_by_id(texts, spans_by_doc)
        .select("doc_id", "wanted", _words())
        .select("doc_id", "words", F.inline("wanted"))
        .select("doc_id", "start", "length", span_text.alias("stretch"))
    )

    def is_mismatch(position: Column) -> Column:
        actual, expected = (
            F.slice(F.split(name, " "), position, F.col("width"))
            for name in ("stretch", "window")
        )
        return actual != expected

    n_mismatches = F.size(
        F.filter(
            F.sequence(F.lit(1), F.col("length") - F.col("width") + 1), is_mismatch
        )
    )
    is_match = (F.col("stretch") == F.col("window")) | (
        (F.col("may_lack") > 0) & (n_mismatches <= F.col("may_lack"))
    )
    with_spans = candidates.join(spans, ["doc_id", "start", "length"])
    return with_spans.filter(is_match).select("doc_id", "start", "length", "owners")
