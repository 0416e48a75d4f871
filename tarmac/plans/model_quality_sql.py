"""DuckDB reference SQL for the queries in ``model_quality``."""

from tarmac.ml.features import FEATURES
from tarmac.plans.shared_sql import (
    ACCEPTED_MESSAGES,
    DELAY_CLASS,
    REQUEST_WEEKDAY,
    SCORED_FLIGHTS,
    SCORED_MESSAGES,
    build_scoring_query,
    build_tree_traversal_cte,
)

_SCORED_ARRIVALS = f"(SELECT *, {DELAY_CLASS} AS actual_class FROM {SCORED_FLIGHTS} WHERE isfinite(arr_delay))"
_CLASS_PROBABILITIES = f"""(
    SELECT actual_class, unnest([0, 1, 2, 3]) AS delay_class, unnest(probabilities) AS probability FROM {_SCORED_ARRIVALS})"""

SCORE_FLIGHTS_BATCH = f"""
    SELECT flight_id, prediction, probabilities[1] AS probability_0, probabilities[2] AS probability_1,
        probabilities[3] AS probability_2, probabilities[4] AS probability_3
    FROM {SCORED_FLIGHTS}"""

EVALUATE_ACCURACY = f"""
    SELECT slice_kind, slice_value, count(*) AS flight_count,
        count(*) FILTER (prediction = actual_class) AS correct_count, correct_count / flight_count AS accuracy,
        list_max(map_values(histogram(actual_class))) / flight_count AS baseline_accuracy
    FROM (SELECT prediction, actual_class, unnest(['all', 'carrier', 'month']) AS slice_kind,
        unnest(['all', carrier, strftime(flight_date, '%Y-%m')]) AS slice_value FROM {_SCORED_ARRIVALS})
    WHERE slice_value IS NOT NULL GROUP BY slice_kind, slice_value"""

CONFUSION_MATRIX = f"""
    SELECT *, flight_count / nullif(sum(flight_count) OVER (PARTITION BY actual_class), 0) AS share_of_actual,
        flight_count / nullif(sum(flight_count) OVER (PARTITION BY predicted_class), 0) AS share_of_predicted
    FROM (
        SELECT actual_class, prediction AS predicted_class, count(flight_id) AS flight_count
        FROM (SELECT (range // 4)::INT AS actual_class, (range % 4)::INT AS prediction FROM range(16))
        LEFT JOIN {_SCORED_ARRIVALS} USING (actual_class, prediction) GROUP BY ALL)"""

PROBABILITY_CALIBRATION = f"""
    SELECT delay_class, least(floor(probability * 10), 9)::INT AS probability_bin, count(*) AS flight_count,
        avg(probability) AS mean_probability, avg((actual_class = delay_class)::INT) AS observed_share
    FROM {_CLASS_PROBABILITIES} GROUP BY ALL"""

CLASS_RANKING_QUALITY = f"""
    WITH ranked AS (
        SELECT delay_class, actual_class = delay_class AS positive,
            rank() OVER (PARTITION BY delay_class ORDER BY round(probability, 6))
                + (count(*) OVER (PARTITION BY delay_class, round(probability, 6)) - 1) / 2 AS middle_rank
        FROM {_CLASS_PROBABILITIES})
    SELECT delay_class, count(*) FILTER (positive) AS positives, count(*) FILTER (NOT positive) AS negatives,
        (sum(middle_rank) FILTER (positive) - positives * (positives + 1) / 2)
            / nullif(positives * negatives, 0) AS roc_area
    FROM (SELECT range::INT AS delay_class FROM range(4)) LEFT JOIN ranked USING (delay_class) GROUP BY delay_class"""

_SKEWED_REQUESTS = f"""(
    SELECT message_id, defect, message_id || defect AS variant, dep_delay, distance, day_of_month, day_of_year,
        day_of_week::BIGINT + (defect = 'no_categories')::INT AS day_of_week,
        if(defect = 'weekday_shift', carrier, NULL) AS carrier, if(defect = 'weekday_shift', origin, NULL) AS origin,
        if(defect = 'weekday_shift', dest, NULL) AS dest
    FROM (SELECT *, unnest(['no_categories', 'weekday_shift', 'both']) AS defect FROM {ACCEPTED_MESSAGES}))"""

SERVING_SKEW_IMPACT = f"""
    SELECT defect, proper.prediction AS proper_class, skewed.prediction AS skewed_class, count(*) AS message_count
    FROM {SCORED_MESSAGES} proper JOIN {build_scoring_query(_SKEWED_REQUESTS, "variant")} skewed USING (message_id) GROUP BY ALL"""

_PARENT_SHARE = "parent.class_counts[prediction + 1] / list_sum(parent.class_counts)"
_FEATURE_CONTRIBUTIONS = ", ".join(
    f"sum(if(parent.feature = '{name}', share - {_PARENT_SHARE}, 0)) / count(DISTINCT steps.tree_id) AS {name}_effect"
    for name in FEATURES
)

EXPLAIN_REQUEST_PREDICTIONS = f"""
    SELECT message_id, request_id, prediction, avg(share) FILTER (steps.node_kind = 'leaf') AS probability,
        avg(share) FILTER (parent.feature IS NULL) AS baseline, {_FEATURE_CONTRIBUTIONS}
    FROM (
        SELECT message_id, request_id, prediction, tree_id, node_id, node_kind,
            class_counts[prediction + 1] / list_sum(class_counts) AS share
        FROM ({build_tree_traversal_cte(ACCEPTED_MESSAGES, "message_id", REQUEST_WEEKDAY)} FROM walk) JOIN forest_nodes USING (tree_id, node_id)
        JOIN {SCORED_MESSAGES} ON message_id = example) steps
    LEFT JOIN (SELECT *, unnest([left_child, right_child]) AS child FROM forest_nodes WHERE node_kind <> 'leaf') parent
        ON parent.tree_id = steps.tree_id AND child = steps.node_id
    GROUP BY message_id, request_id, prediction"""
