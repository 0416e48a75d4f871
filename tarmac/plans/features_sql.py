"""DuckDB reference SQL for the queries in ``features``."""

from tarmac.plans.shared_sql import (
    ACCEPTED_MESSAGES,
    IS_COMPLETE,
    DELAY_CLASS,
    ENRICHED_FORMS,
    unpivot_categories,
    delay_label,
)

_CATEGORY_EXPRESSIONS = {
    "carrier": "carrier",
    "origin": "origin",
    "dest": "dest",
    "route": "origin || '-' || dest",
}
_DRIFT_FEATURES = (
    "['dep_delay', 'distance', 'day_of_week', 'carrier', 'origin', 'dest']"
)
_COMPLETE_FLIGHTS = f"(SELECT * FROM flights WHERE {IS_COMPLETE})"


def vocabularies(relation: str) -> str:
    return f"""
        SELECT feature, category, count(*) AS flight_count,
            (row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category) - 1)::INT AS category_index
        FROM {unpivot_categories(relation)} GROUP BY feature, category"""


def feature_vectors_sql(
    relation: str, training_relation: str, weekday_expr: str = "day_of_week"
) -> str:
    """Build SQL that adds the four category indexes, ``unseen_features`` and ``features`` to ``relation``."""
    index_lookups = {
        name: f"(SELECT category_index FROM vocabulary WHERE feature = '{name}' AND category = {expr})"
        for name, expr in _CATEGORY_EXPRESSIONS.items()
    }
    index_columns = ", ".join(
        f"coalesce({lookup}, (SELECT count(*) FROM vocabulary WHERE feature = '{name}'))::INT AS {name}_index"
        for name, lookup in index_lookups.items()
    )
    unseen_count = " + ".join(
        f"({lookup} IS NULL)::INT" for lookup in index_lookups.values()
    )
    numeric_features = ", ".join(
        f"coalesce({expr}, 'NaN'::DOUBLE)"
        for expr in (
            "dep_delay",
            "distance",
            "day_of_month",
            weekday_expr,
            "day_of_year",
        )
    )
    return f"""(
        WITH vocabulary AS MATERIALIZED ({vocabularies(training_relation)})
        SELECT *, [{numeric_features}, carrier_index, origin_index, dest_index, route_index] AS features
        FROM (SELECT *, {index_columns}, {unseen_count} AS unseen_features FROM {relation}))"""


def _drift_bins_sql(relation: str, weekday_expr: str) -> str:
    def bucketize(column: str, edges: str) -> str:
        return f"if(isfinite({column}), len(list_filter({edges}, lambda edge: edge <= {column})), NULL)::VARCHAR"

    return f"""
        SELECT feature, bin, count(*) / (SELECT count(*) FROM {relation}) AS share
        FROM (SELECT unnest({_DRIFT_FEATURES}) AS feature,
                unnest([{bucketize("dep_delay", "[-15, 0, 15, 30, 60]")},
                    {bucketize("distance", "[1, 250, 500, 1000, 2000]")},
                    ({weekday_expr})::VARCHAR, carrier, origin, dest]) AS bin FROM {relation})
        GROUP BY feature, bin"""


BUCKETIZE_ARRIVAL_DELAYS = f"""
    SELECT flight_id, origin || '-' || dest AS route, {DELAY_CLASS} AS delay_class,
        {delay_label("delay_class")} AS delay_label
    FROM flights"""

CATEGORY_VOCABULARIES = vocabularies("flights")

TRAINING_FEATURE_VECTORS = f"""
    SELECT flight_id, {DELAY_CLASS} AS delay_class, features FROM {feature_vectors_sql(_COMPLETE_FLIGHTS, _COMPLETE_FLIGHTS)}"""

REQUEST_FEATURE_VECTORS = f"""
    SELECT form_id, features, unseen_features FROM {feature_vectors_sql(ENRICHED_FORMS, _COMPLETE_FLIGHTS, "day_of_week + 1")}"""

UNSEEN_REQUEST_CATEGORIES = f"""
    SELECT feature, category, count(*) AS form_count, min(received_at) AS first_seen, max(received_at) AS last_seen
    FROM {unpivot_categories("request_forms")} ANTI JOIN {unpivot_categories("flights")} USING (feature, category)
    GROUP BY feature, category"""

REQUEST_FEATURE_DRIFT = f"""
    WITH requests AS MATERIALIZED {ACCEPTED_MESSAGES},
    flown AS ({_drift_bins_sql("flights", "day_of_week")}),
    asked AS ({_drift_bins_sql("requests", "day_of_week::BIGINT + 1")})
    SELECT feature, count(p) AS bin_count,
        if(count(flown) > 0 AND count(asked) > 0, sum((q - p) * ln(q / p)), NULL) AS stability_index
    FROM (
        SELECT coalesce(f.feature, a.feature) AS feature, f.share AS flown, a.share AS asked,
            greatest(f.share, 0.0001) AS p, greatest(a.share, 0.0001) AS q
        FROM flown f FULL JOIN asked a ON f.feature = a.feature AND f.bin IS NOT DISTINCT FROM a.bin)
    RIGHT JOIN (SELECT unnest({_DRIFT_FEATURES}) AS feature) USING (feature)
    GROUP BY feature"""
