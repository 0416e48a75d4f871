"""DuckDB reference SQL for the exact-result queries in ``serving_steps``."""

from tarmac.plans.shared_sql import (
    ACCEPTED_MESSAGES,
    ENRICHED_FORMS,
    MESSAGES,
    SCORED_MESSAGES,
    TYPED_FORMS,
    delay_label,
    build_request_scoring_query,
)
from tarmac.plans.streams_sql import (
    LIVE_TOPIC_SCORING,
    RESPONSE_COLUMNS,
    SCORE_STREAM_TO_DOCUMENTS,
)

COERCE_REQUESTS = f"SELECT form_id, dep_delay, carrier, flight_date, origin, dest, flight_num FROM {TYPED_FORMS}"

ADD_CALENDAR_FEATURES = f"SELECT form_id, flight_date, day_of_year, day_of_month, day_of_week FROM {TYPED_FORMS}"

ENRICH_DISTANCE = """
    SELECT form_id, f.origin, f.dest, if(d.origin IS NULL, 0, distance) AS distance
    FROM request_forms f LEFT JOIN route_distances d ON f.origin = d.origin AND f.dest = d.dest"""

READ_REQUEST_STREAM = "SELECT * FROM request_messages"

DECODE_REQUESTS = f"SELECT * EXCLUDE (appended_at, payload, verdict) FROM {MESSAGES}"

FLATTEN_REQUESTS = f"""
    SELECT message_id, request_id, request_time, carrier, origin, dest, flight_date, dep_delay, distance,
        day_of_month, day_of_week, day_of_year
    FROM {ACCEPTED_MESSAGES}"""

LOAD_MODEL = f"SELECT form_id, prediction FROM {build_request_scoring_query(ENRICHED_FORMS, 'form_id')}"

SCORE_STREAM = f"SELECT * EXCLUDE (message_id) FROM ({SCORE_STREAM_TO_DOCUMENTS})"

PRUNE_COLUMNS = f"""
    SELECT * FROM ({SCORE_STREAM_TO_DOCUMENTS}) documents(message_id, "UUID", "Origin", "DayOfWeek", "DayOfYear",
        "DayOfMonth", "Dest", "DepDelay", "Timestamp", "FlightDate", "Carrier", "Distance", "Route", "Prediction")"""

CONFORM_RESPONSE = f"SELECT {RESPONSE_COLUMNS} FROM {SCORED_MESSAGES}"

RENAME_RESPONSE = f"""
    SELECT * FROM ({CONFORM_RESPONSE}) responses("Identifier", "Origin", "DayOfWeek", "DayOfYear", "DayOfMonth",
        "Dest", "DepDelay", "SearchTimestamp", "FlightDate", "Carrier", "Distance", "Route", "Prediction")"""

SINK_KEYED_UPSERT = LIVE_TOPIC_SCORING

SINK_DOCUMENT_APPEND = f"""
    SELECT request_id, count(*) AS document_count, min(message_id) AS first_message_id,
        max(message_id) AS last_message_id
    FROM {ACCEPTED_MESSAGES} GROUP BY request_id"""

SINK_CONSOLE = f"SELECT prediction, count(*) AS answer_count FROM {SCORED_MESSAGES} GROUP BY prediction"

SCAN_RESPONSES = "SELECT * FROM stored_responses"

LABEL_PREDICTIONS = f"""
    SELECT request_id, prediction::INT AS prediction, {delay_label("prediction")} AS delay_label
    FROM stored_responses"""
