"""Paginated search, for a single search or a whole search log in batch.

A record matches a search if it equals every supplied term. Wildcards are not supported.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.values import floor_div, nulls_last_sort_keys, zero_if_null
from tarmac.operators.inspection import paginate
from tarmac.operators.joins import fits_broadcast, join_lookup
from tarmac.operators.ordered import OrderedGroups
from tarmac.operators.term_matching import TermQueries
from tarmac.workspace import materialize, materialize_table

_MIN_SLICES = 64
_FIRST_NULL_SLICE = 2**30
_HITS_PER_BLOCK = 128


@dataclass(frozen=True)
class SearchForm:
    """A search page's terms, page size and high-cardinality terms."""

    terms: tuple[str, ...]
    page_size: int
    selective_terms: tuple[str, ...] = ()


def with_page_range(searches_df: DataFrame, page_size: int) -> DataFrame:
    """Add ``start`` and ``end`` from the optional ``start_offset`` and ``end_offset``."""
    start = F.greatest("start_offset", F.lit(0)).cast("bigint")
    return searches_df.withColumns(
        {"start": start, "end": F.coalesce("end_offset", start + page_size)}
    )


def with_navigation(df: DataFrame, page_size: int) -> DataFrame:
    """Add the next and previous page ranges, and flag whether each page exists given ``total_hits``."""
    start, end = F.col("start"), F.col("end")
    page_ranges = {
        "next": (start + page_size, end + page_size),
        "previous": (
            F.greatest(start - page_size, F.lit(0)),
            F.greatest(end - page_size, F.lit(0)),
        ),
    }
    for name, (page_start, page_end) in page_ranges.items():
        page_exists = (page_end > 0) & (F.col("total_hits") > page_start)
        df = df.withColumns(
            {
                f"{name}_start": page_start,
                f"{name}_end": page_end,
                f"has_{name}": page_exists,
            }
        )
    return df


def search_once(
    records: DataFrame,
    terms: Mapping[str, str],
    sort_cols: Sequence[str],
    start: int,
    end: int,
) -> tuple[DataFrame, int]:
    """Return one search's hits in ``[start, end)`` and its total hit count. Filters are pushed down to the scan."""
    for term, text in terms.items():
        if text:
            value = F.lit(text).try_cast(records.schema[term].dataType)
            records = records.filter(
                (F.col(term) == value) & (value.cast("string") == text)
            )
    return (
        paginate(
            records, nulls_last_sort_keys(*sort_cols), max(end - start, 0), skip=start
        ),
        records.count(),
    )


def slice_count(records: int) -> int:
    """Return the slice count. Square-root growth keeps both per-query counts and per-page sorts small."""
    return _MIN_SLICES + math.isqrt(records) // 16


class SearchLog:
    """A batch of searches, each with a ``search_id``, the form's terms (null or empty if omitted) and offsets.

    Searches with identical terms are deduplicated and evaluated as one query.
    """

    def __init__(self, searches_df: DataFrame, form: SearchForm) -> None:
        self._terms = list(form.terms)
        pages_df = with_page_range(searches_df, form.page_size).select(
            "search_id", "start", "end", *form.terms
        )
        self._searches = pages_df.fillna("", self._terms)
        queries_df = self._searches.groupBy(*form.terms).agg(
            F.min("search_id").alias("query_id")
        )
        self._queries = TermQueries(queries_df, form.terms, form.selective_terms)

    def totals(self, records: DataFrame) -> DataFrame:
        """Return ``search_id``, ``start``, ``end`` and ``total_hits`` for every search."""
        if self._queries.are_few:
            records = records.withColumn("count", F.lit(1))
        else:
            # Matching requires a shuffle, so pre-aggregate records with identical terms.
            records = materialize_table(records.groupBy(*self._terms).count())
        hits_df = self._queries.matches(records, ["count"])
        return self._with_totals(
            hits_df.groupBy("query_id").agg(F.sum("count").alias("total_hits"))
        ).drop("query_id")

    def ranked_hits(
        self,
        records: DataFrame,
        sort_cols: Sequence[str],
        extra_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Rank the hits on or near a requested page.

        Returns ``query_id``, ``hit_index``, ``total_hits``, ``sort_cols`` and ``extra_cols``. Hits are sorted by
        ``sort_cols`` (ascending, nulls last), and the last sort column must uniquely identify a record.

        Records are range-partitioned into slices, whose number grows with the input, and hits are first counted
        per slice. Only slices that overlap a page are then sorted, each independently, with ranks offset by the
        number of hits in preceding slices.
        """
        order_by = nulls_last_sort_keys(*sort_cols)
        records = records.withColumn(
            "_first_slice",
            F.when(F.col(sort_cols[0]).isNull(), _FIRST_NULL_SLICE).otherwise(0),
        )
        sliced_df = OrderedGroups(
            records, ["_first_slice"], order_by, slice_count
        ).sliced(records)
        sliced_df = sliced_df.withColumn(
            "_slice", F.col("_first_slice") + F.col("_slice")
        )
        matches_df = self._queries.matches(sliced_df, [*sort_cols, "_slice"])
        if not self._queries.are_few:
            matches_df = materialize_table(matches_df)

        page_slices = materialize(
            self._slices_on_pages(
                matches_df.groupBy("query_id", "_pattern", "_slice").count()
            )
        )
        can_broadcast = fits_broadcast(page_slices)
        keep_cols = [*sort_cols, *extra_cols] if self._queries.are_few else sort_cols
        if self._queries.are_few:
            # Matches were not materialized. Recompute them only for patterns with a requested page in the slice.
            patterns_df = page_slices.groupBy("_slice").agg(
                F.collect_set("_pattern").alias("_on_page")
            )
            candidates_df = join_lookup(
                sliced_df, patterns_df, ["_slice"], "inner", small=can_broadcast or None
            )
            matches_df = self._queries.matches(
                candidates_df, [*keep_cols, "_slice"], among="_on_page"
            )

        rank_in_slice = F.row_number().over(
            Window.partitionBy("query_id", "_slice").orderBy(*order_by)
        )
        hits_df = materialize(
            join_lookup(
                matches_df.drop("_pattern"),
                page_slices,
                ["query_id", "_slice"],
                "inner",
                small=can_broadcast,
            )
            .withColumn("hit_index", F.col("_ahead") + rank_in_slice - 1)
            .filter(F.col("hit_index") < F.col("_reach"))
            .select("query_id", "hit_index", "total_hits", *keep_cols)
        )
        if self._queries.are_few or not extra_cols:
            return hits_df
        # Shuffled, materialized matches are kept narrow, so join the extra columns onto the remaining hits.
        return materialize(
            join_lookup(
                records.select(sort_cols[-1], *extra_cols),
                hits_df,
                [sort_cols[-1]],
                "inner",
            )
        )

    def pages(self, hits_df: DataFrame) -> DataFrame:
        """Return the ``ranked_hits`` rows on the page requested by each ``search_id``.

        Each search is joined only to the blocks of hits that its page overlaps, not to all hits for its query.
        """
        start = F.col("start")
        end = F.least("end", "total_hits")
        hit_index = F.col("hit_index")
        blocks = F.sequence(
            floor_div(start, _HITS_PER_BLOCK), floor_div(end - 1, _HITS_PER_BLOCK)
        )
        page_blocks_df = (
            self._with_totals(hits_df.select("query_id", "total_hits").distinct())
            .filter(start < end)
            .select(
                "search_id",
                "query_id",
                "start",
                "end",
                F.explode(blocks).alias("_block"),
            )
        )
        hit_blocks_df = hits_df.withColumn(
            "_block", floor_div(hit_index, _HITS_PER_BLOCK)
        )
        return (
            join_lookup(page_blocks_df, hit_blocks_df, ["query_id", "_block"], "inner")
            .filter((hit_index >= start) & (hit_index < F.col("end")))
            .select("search_id", *hits_df.drop("query_id").columns)
        )

    def _slices_on_pages(self, counts_df: DataFrame) -> DataFrame:
        """Return slices overlapping a page, with the preceding hit count (``_ahead``) and max page end (``_reach``).

        A sweep over each query's slices and distinct pages in offset order avoids a range join. A slice is kept
        if, among the pages that start before it ends, the maximum page end is after the slice's start.
        """
        query_window = Window.partitionBy("query_id")
        count = F.col("count")
        cumulative_hits = F.sum(count).over(query_window.orderBy("_slice"))
        non_empty_pages_df = self._searches.filter(F.col("start") < F.col("end"))
        page_ends_df = non_empty_pages_df.groupBy(*self._terms, "start").agg(
            F.max("end").alias("end")
        )
        pages_df = join_lookup(
            page_ends_df,
            self._queries.table,
            self._terms,
            "inner",
            small=self._queries.are_few,
        )
        offset = F.coalesce(F.col("start"), F.col("_ahead") + count - 1)
        return (
            counts_df.unionByName(
                pages_df.select("query_id", "start", "end"), allowMissingColumns=True
            )
            .withColumns(
                {
                    "_ahead": cumulative_hits - count,
                    "total_hits": F.sum(count).over(query_window),
                }
            )
            .withColumn("_reach", F.max("end").over(query_window.orderBy(offset)))
            .filter(F.col("_ahead") < F.col("_reach"))
            .select("query_id", "_pattern", "_slice", "_ahead", "_reach", "total_hits")
        )

    def _with_totals(self, counts_df: DataFrame) -> DataFrame:
        query_totals_df = self._queries.table.join(counts_df, "query_id")
        return join_lookup(
            self._searches, query_totals_df, self._terms, small=self._queries.are_few
        ).select(
            "search_id",
            "query_id",
            "start",
            "end",
            zero_if_null("total_hits").alias("total_hits"),
        )
