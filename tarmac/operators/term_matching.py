"""Match records against a large batch of exact-match queries.

A record matches a query if it equals every supplied term. The query's *pattern* is a bitmask of those
terms. A record can match at most one query per pattern, so matching is an equi-join whose size does
not depend on the number of queries.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac import settings
from tarmac.functions.values import all_of
from tarmac.operators.joins import join_lookup, estimate_row_bytes
from tarmac.workspace import materialize, materialize_table


class TermQueries:
    """Distinct queries with one string column per term, which is empty if the term is omitted.

    ``selective_terms`` are high-cardinality terms whose values mostly appear in few patterns or none.
    """

    def __init__(
        self,
        queries_df: DataFrame,
        terms: Sequence[str],
        selective_terms: Sequence[str] = (),
    ) -> None:
        self._bits = {term: 1 << index for index, term in enumerate(terms)}
        self._selective_terms = selective_terms
        self._other_columns = queries_df.drop(*terms).columns
        pattern = sum(
            (F.col(term) != "").cast("int") * bit for term, bit in self._bits.items()
        )
        join_key = self._key({term: self._hash(term, term) for term in terms})
        self.table = materialize(
            queries_df.withColumn("_pattern", pattern).withColumn("_key", join_key)
        )

        # Low-cardinality patterns stay small regardless of query volume. Broadcast as many patterns as fit.
        sizes = (
            self.table.groupBy("_pattern")
            .agg(F.sum(estimate_row_bytes(self.table)).alias("size"))
            .collect()
        )
        self._broadcast_patterns = []
        self._shuffled_patterns = []
        remaining_bytes = settings.broadcast_bytes(queries_df.sparkSession)
        for pattern_mask, size_bytes in sorted(sizes, key=lambda row: row["size"]):
            remaining_bytes -= size_bytes
            (
                self._broadcast_patterns
                if remaining_bytes >= 0
                else self._shuffled_patterns
            ).append(pattern_mask)

    @property
    def are_few(self) -> bool:
        """Whether all queries fit within the broadcast threshold."""
        return not self._shuffled_patterns

    def matches(
        self, df: DataFrame, keep_cols: Sequence[str], among: str | None = None
    ) -> DataFrame:
        """Return one row per record-query match, with ``_pattern``, the query's non-term columns and ``keep_cols``.

        ``among`` names an optional array column that restricts the candidate patterns for each record.
        """
        text_cols = {term: f"_text_{term}" for term in self._bits}
        casts = (
            F.col(term).cast("string").alias(column)
            for term, column in text_cols.items()
        )
        df, is_candidate = self._narrow_patterns(
            df.select(*keep_cols, *casts, *filter(None, [among])), text_cols
        )

        # One hashed join key is much cheaper than joining on every term. Verify the terms to rule out collisions.
        hashed_df = df.withColumns(
            {
                f"_hash_{term}": self._hash(term, column)
                for term, column in text_cols.items()
            }
        )
        join_key = self._key(
            {term: F.col(f"_hash_{term}") for term in text_cols}
        ).alias("_key")
        aliases = {term: f"_wanted_{term}" for term in text_cols}
        is_match = all_of(
            ~self._supplies(term) | (F.col(aliases[term]) == F.col(text_cols[term]))
            for term in text_cols
        )

        def join_queries(patterns: list[int], small: bool) -> DataFrame:
            candidate_patterns = among or F.lit(patterns).cast("array<int>")
            probe_df = hashed_df.withColumn(
                "_pattern", F.explode(candidate_patterns)
            ).filter(is_candidate)
            queries_df = self.table.filter(
                F.col("_pattern").isin(patterns)
            ).withColumnsRenamed(aliases)
            joined_df = join_lookup(
                probe_df.select(join_key, *keep_cols, *text_cols.values()),
                queries_df,
                ["_key"],
                "inner",
                small=small,
            )
            return joined_df.filter(is_match).select(
                "_pattern", *self._other_columns, *keep_cols
            )

        matches_df = join_queries(self._broadcast_patterns, small=True)
        return (
            matches_df
            if self.are_few
            else matches_df.union(join_queries(self._shuffled_patterns, small=False))
        )

    def _narrow_patterns(
        self, df: DataFrame, text_cols: dict[str, str]
    ) -> tuple[DataFrame, Column]:
        """Tag records with the patterns their selective values appear in, and build a predicate to prune the rest."""
        tagged_df, is_candidate = df, F.lit(True)
        for term in self._selective_terms:
            queries_by_value = self.table.filter(self._supplies(term)).groupBy(
                F.col(term).alias(text_cols[term])
            )
            patterns_df = queries_by_value.agg(
                F.collect_set("_pattern").alias(f"_patterns_{term}")
            )
            tagged_df = join_lookup(
                tagged_df,
                patterns_df,
                [text_cols[term]],
                small=self.are_few or None,
                keys_from=df,
            )
            is_candidate &= ~self._supplies(term) | F.array_contains(
                f"_patterns_{term}", F.col("_pattern")
            )
        return (
            tagged_df if self.are_few else materialize_table(tagged_df)
        ), is_candidate

    def _supplies(self, term: str) -> Column:
        return F.col("_pattern").bitwiseAND(self._bits[term]) != 0

    def _hash(self, term: str, text_col: str) -> Column:
        """Hash a term's string value, reserving the low bits for the pattern."""
        return F.shiftleft(F.xxhash64(F.lit(term), text_col), len(self._bits))

    def _key(self, hashes: dict[str, Column]) -> Column:
        """Build the join key by XORing the pattern with the hashes of its supplied terms."""
        supplied_hashes = (
            F.when(self._supplies(term), term_hash).otherwise(0)
            for term, term_hash in hashes.items()
        )
        return reduce(
            lambda acc, term_hash: acc.bitwiseXOR(term_hash),
            supplied_hashes,
            F.col("_pattern"),
        )
