"""DuckDB reference SQL for the results of the ``streams`` queries after all input is processed."""

from tarmac.plans.shared_sql import (
    ACCEPTED_MESSAGES,
    HISTORY,
    MESSAGES,
    SCORED_MESSAGES,
)

RESPONSE_COLUMNS = """
    request_id, origin, try_cast(day_of_week AS TINYINT) AS day_of_week,
    try_cast(day_of_year AS SMALLINT) AS day_of_year,
    try_cast(day_of_month AS TINYINT) AS day_of_month, dest, try_cast(trunc(dep_delay) AS SMALLINT) AS dep_delay,
    request_time AS search_timestamp, flight_date::TIMESTAMPTZ AS flight_date, carrier, distance,
    origin || '-' || dest AS route, prediction::TINYINT AS prediction"""

LIVE_TOPIC_SCORING = f"""
    SELECT {RESPONSE_COLUMNS} FROM {SCORED_MESSAGES}
    QUALIFY message_id = max(message_id) OVER (PARTITION BY request_id)"""

SCORE_STREAM_TO_KEYED_STORE = f"""
    WITH answers AS MATERIALIZED ({LIVE_TOPIC_SCORING})
    SELECT * FROM answers UNION ALL SELECT * FROM stored_responses ANTI JOIN answers USING (request_id)"""

SCORE_STREAM_TO_DOCUMENTS = f"""
    SELECT message_id, request_id, origin, day_of_week, day_of_year, day_of_month, dest, dep_delay, request_time,
        flight_date, carrier, distance, origin || '-' || dest AS route, prediction::DOUBLE AS prediction
    FROM {SCORED_MESSAGES}"""

FAN_OUT_STREAM = f"""
    SELECT request_id, arg_max(prediction, message_id) AS prediction, count(*) AS document_count
    FROM {SCORED_MESSAGES} GROUP BY request_id"""

STREAM_TOPIC_HEALTH = f"""
    SELECT date_trunc('hour', appended_at) AS hour_start, count(*) AS message_count,
        count(*) FILTER (verdict = 'malformed') AS malformed, count(*) FILTER (verdict = 'no_id') AS no_id,
        count(*) FILTER (verdict = 'bad_date') AS bad_date, count(*) FILTER (verdict = 'accepted') AS accepted,
        count(*) FILTER (verdict = 'accepted' AND seconds > 600) AS late,
        max(seconds) FILTER (verdict = 'accepted') AS max_lag_seconds
    FROM (SELECT *, (epoch_us(appended_at) - epoch_us(request_time)) / 1e6 AS seconds FROM {MESSAGES}) GROUP BY 1"""

STREAM_HOURLY_PREDICTION_COUNTS = f"""
    SELECT date_trunc('hour', request_time) AS hour_start, prediction, count(*) AS request_count,
        avg(dep_delay) AS mean_dep_delay
    FROM {SCORED_MESSAGES} WHERE request_time IS NOT NULL GROUP BY ALL"""

STREAM_ROUTE_LATEST_PREDICTION = f"""
    SELECT carrier, origin, dest, count(*) OVER board AS request_count, request_id, request_time, dep_delay, prediction
    FROM {SCORED_MESSAGES} WHERE request_time IS NOT NULL AND carrier || origin || dest IS NOT NULL
    WINDOW board AS (PARTITION BY carrier, origin, dest)
    QUALIFY row_number() OVER (board ORDER BY request_time DESC, message_id DESC) = 1"""

STREAM_VERY_LATE_ALERTS = f"""
    SELECT date_trunc('hour', request_time) - to_hours(back) AS window_start, origin, count(*) AS request_count,
        count(*) FILTER (prediction = 3) AS very_late
    FROM (SELECT *, unnest(range(6)) AS back FROM {SCORED_MESSAGES})
    WHERE request_time IS NOT NULL AND origin IS NOT NULL
    GROUP BY ALL HAVING very_late >= 2 AND very_late * 4 >= request_count"""

STREAM_DEDUPLICATE_REQUESTS = f"""
    SELECT DISTINCT request_id, request_time, carrier, origin, dest, flight_date, dep_delay FROM {ACCEPTED_MESSAGES}"""

STREAM_POLL_SESSIONS = """
    WITH marked AS (
        SELECT *, if(epoch_us(polled_at) - lag(epoch_us(polled_at)) OVER (PARTITION BY request_id ORDER BY polled_at)
            <= 30000000, 0, 1) AS starts
        FROM status_polls)
    SELECT request_id, min(polled_at) AS first_poll, max(polled_at) AS last_poll, count(*) AS poll_count,
        (epoch_us(last_poll) - epoch_us(first_poll)) / 1e6 AS wait_seconds
    FROM (SELECT *, sum(starts) OVER (PARTITION BY request_id ORDER BY polled_at) AS session FROM marked)
    GROUP BY request_id, session"""

STREAM_REQUEST_POLL_JOIN = f"""
    SELECT message_id, m.request_id, count(polled_at) AS poll_count,
        max(epoch_us(polled_at) - epoch_us(request_time)) / 1e6 AS wait_seconds
    FROM {ACCEPTED_MESSAGES} m LEFT JOIN status_polls p
        ON m.request_id = p.request_id AND polled_at BETWEEN request_time AND request_time + INTERVAL 10 MINUTES
    WHERE request_time IS NOT NULL GROUP BY ALL"""

STREAM_HISTORY_ROUTE_TOTALS = f"""
    SELECT origin, dest, date_trunc('month', flight_date)::DATE AS month_start, count(*) AS flight_count,
        count(arr_delay) AS arrived, count(*) FILTER (arr_delay >= 30) AS very_late, avg(arr_delay) AS mean_arr_delay
    FROM {HISTORY} WHERE origin IS NOT NULL AND dest IS NOT NULL AND flight_date IS NOT NULL GROUP BY ALL"""
