"""DuckDB reference SQL for the queries in ``responses``."""

from tarmac.plans.shared_sql import (
    DELAY_CLASS,
    delay_label,
    build_request_scoring_query,
)

LOOKUP_PREDICTIONS = (
    "SELECT * FROM stored_responses SEMI JOIN status_polls USING (request_id)"
)

PREDICTION_DISTRIBUTION = f"""
    SELECT prediction::INT AS prediction, {delay_label("prediction")} AS delay_label, count(*) AS response_count,
        count(*) / (SELECT count(*) FROM stored_responses) AS share
    FROM stored_responses GROUP BY stored_responses.prediction"""

STORED_PREDICTION_OUTCOMES = f"""
    SELECT request_id, prediction::INT AS prediction, flight_id, arr_delay, {DELAY_CLASS} AS actual_class,
        prediction = actual_class AS is_correct
    FROM stored_responses r LEFT JOIN (SELECT * FROM flights WHERE isfinite(arr_delay)) f
        ON r.carrier = f.carrier AND r.origin = f.origin AND r.dest = f.dest AND r.flight_date::DATE = f.flight_date
        AND crs_dep_time >= search_timestamp
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY crs_dep_time, flight_id DESC) = 1"""

RESCORE_STORED_RESPONSES = f"""
    SELECT request_id, old_prediction::INT AS old_prediction, prediction AS new_prediction,
        old_prediction IS DISTINCT FROM prediction AS changed
    FROM {build_request_scoring_query("(SELECT * RENAME (prediction AS old_prediction) FROM stored_responses)", "request_id")}"""

ARCHIVE_PAST_RESPONSES = """
    SELECT request_id, if(flight_date < '2024-10-01', 'archive', 'store') AS kept_in,
        if(kept_in = 'archive', date_trunc('month', flight_date)::DATE, NULL) AS archive_month, * EXCLUDE (request_id)
    FROM stored_responses"""
