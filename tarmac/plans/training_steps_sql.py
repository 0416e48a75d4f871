"""DuckDB reference SQL for the exact-result queries in ``training_steps``."""

from tarmac.operators.history import HISTORY_COLUMNS
from tarmac.plans.features_sql import feature_vectors_sql, vocabularies
from tarmac.plans.shared_sql import (
    IS_COMPLETE,
    DELAY_CLASS,
    HISTORY,
    build_scoring_query,
)

_COMPLETE_RECORDS = f"(SELECT * FROM {HISTORY} WHERE {IS_COMPLETE})"
_FEATURE_VECTORS = feature_vectors_sql(HISTORY, _COMPLETE_RECORDS)
_NULL_COLUMN_NAMES = ", ".join(
    f"if({name} IS NULL, '{name}', NULL)" for name in HISTORY_COLUMNS
)

PREVIEW_ROWS = f"SELECT * FROM {HISTORY} ORDER BY line_id LIMIT 20"

NULL_PROFILE = f"""
    SELECT column_name, count(*) AS null_count FROM (SELECT unnest([{_NULL_COLUMN_NAMES}]) AS column_name FROM {HISTORY})
    WHERE column_name IS NOT NULL GROUP BY column_name"""

FILTER_NULL_ROWS = f"SELECT *, concat_ws(',', {_NULL_COLUMN_NAMES}) AS null_columns FROM {HISTORY} WHERE null_columns <> ''"

ADD_ROUTE = (
    f"SELECT line_id, origin, dest, origin || '-' || dest AS route FROM {HISTORY}"
)

BUCKETIZE_DELAY = (
    f"SELECT line_id, arr_delay, {DELAY_CLASS} AS delay_class FROM {HISTORY}"
)

FIT_CATEGORY_INDEX = vocabularies(_COMPLETE_RECORDS)

APPLY_CATEGORY_INDEX = f"""
    SELECT line_id, carrier_index, origin_index, dest_index, route_index, unseen_features FROM {_FEATURE_VECTORS}"""

ASSEMBLE_FEATURES = f"SELECT line_id, features FROM {_FEATURE_VECTORS}"

SCORE_BATCH = f"""
    SELECT line_id, {DELAY_CLASS} AS actual_class, prediction, probabilities,
        [probability * trees FOR probability IN probabilities] AS raw_scores
    FROM {build_scoring_query(HISTORY, "line_id")}, (SELECT count(DISTINCT tree_id) AS trees FROM forest_nodes)"""
