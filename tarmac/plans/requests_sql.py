"""DuckDB reference SQL for the queries in ``requests`` that have exact results."""

from tarmac.plans.shared_sql import (
    ACCEPTED_MESSAGES,
    ENRICHED_FORMS,
    MESSAGES,
    TYPED_FORMS,
    delay_label,
    build_request_scoring_query,
)

VALIDATE_REQUEST_FORMS = f"""
    SELECT form_id, dep_delay, flight_date, day_of_year, day_of_month, day_of_week,
        isodow(flight_date)::INT AS model_day_of_week,
        CASE WHEN flight_date IS NULL THEN 'bad_date'
            WHEN (carrier <> '' AND origin <> '' AND dest <> '') IS NOT TRUE THEN 'missing_code'
            WHEN dep_delay IS NULL THEN 'no_delay' ELSE 'ok' END AS verdict
    FROM {TYPED_FORMS}"""

DAILY_BATCH_PREDICTIONS = f"""
    SELECT form_id, received_at::DATE AS request_day, received_at AS request_time, carrier, flight_date, origin, dest,
        distance, dep_delay, prediction, {delay_label("prediction")} AS delay_label
    FROM {build_request_scoring_query(ENRICHED_FORMS, "form_id")}"""

REQUEST_ROUTE_TRACK_RECORD = """
    SELECT form_id, count(flight_id) AS recent_flights, avg(arr_delay) AS mean_arr_delay,
        last(flight_id ORDER BY crs_arr_time, flight_id) AS last_flight_id,
        last(arr_delay ORDER BY crs_arr_time, flight_id) AS last_arr_delay
    FROM request_forms r LEFT JOIN (SELECT * FROM flights WHERE isfinite(arr_delay)) f
        ON r.origin = f.origin AND r.dest = f.dest
        AND crs_arr_time >= received_at - INTERVAL 720 HOURS AND crs_arr_time < received_at
    GROUP BY form_id"""

DECODE_REQUEST_MESSAGES = f"""
    SELECT message_id, verdict, * EXCLUDE (message_id, verdict, appended_at, payload) FROM {MESSAGES}"""

PENDING_REQUEST_BACKLOG = f"""
    SELECT *, (SELECT count(*) FROM status_polls p WHERE p.request_id = pending.request_id) AS poll_count,
        (SELECT max(polled_at) FROM status_polls p WHERE p.request_id = pending.request_id) AS last_polled_at
    FROM (
        SELECT request_id, count(*) AS message_count, max(message_id) AS replay_message_id,
            min(appended_at) AS first_appended_at
        FROM {ACCEPTED_MESSAGES} ANTI JOIN stored_responses USING (request_id) GROUP BY request_id) pending"""
