"""Explicit schemas for the warehouse tables and JSON records. Schema inference is never used."""

from typing import NamedTuple

TABLE_SCHEMAS = {
    "flights": """flight_id bigint, carrier string, flight_num string, tail_num string, origin string,
        dest string, flight_date date, crs_dep_time timestamp, crs_arr_time timestamp, dep_time string,
        dep_delay double, arr_delay double, weather_delay double, air_time double, distance double,
        day_of_month int, day_of_week int, day_of_year int""",
    "history_lines": "line_id bigint, raw_line string",
    "route_distances": "origin string, dest string, distance double",
    "distance_lines": "line_id bigint, raw_line string",
    "request_forms": """form_id bigint, received_at timestamp, request_id string, dep_delay string,
        carrier string, flight_date string, origin string, dest string, flight_num string""",
    "request_messages": "message_id bigint, appended_at timestamp, payload string",
    "stored_responses": """request_id string, origin string, day_of_week tinyint, day_of_year smallint,
        day_of_month tinyint, dest string, dep_delay smallint, search_timestamp timestamp,
        flight_date timestamp, carrier string, distance double, route string, prediction tinyint""",
    "status_polls": "request_id string, polled_at timestamp",
    "search_requests": """search_id bigint, page_kind string, carrier string, origin string, dest string,
        flight_date string, tail_num string, flight_num string, manufacturer string, model_name string,
        start_offset int, end_offset int""",
    "airplanes": "tail_num string, manufacturer string, model_name string, build_year int",
    "airlines": """carrier string, airline_name string, site_domain string, site_url string,
        logo_url string, summary string""",
    "forest_nodes": """tree_id bigint, node_id bigint, node_kind string, feature string, threshold double,
        left_values array<string>, left_child bigint, right_child bigint, class_counts array<double>""",
}


class JsonField(NamedTuple):
    """A JSON field's source name, target column and serialized type."""

    name: str
    column: str
    type: str


# Fields of a raw flight history record. Timestamps are serialized as ISO 8601 strings.
HISTORY_FIELDS = (
    JsonField("ArrDelay", "arr_delay", "double"),
    JsonField("CRSArrTime", "crs_arr_time", "string"),
    JsonField("CRSDepTime", "crs_dep_time", "string"),
    JsonField("Carrier", "carrier", "string"),
    JsonField("DayOfMonth", "day_of_month", "int"),
    JsonField("DayOfWeek", "day_of_week", "int"),
    JsonField("DayOfYear", "day_of_year", "int"),
    JsonField("DepDelay", "dep_delay", "double"),
    JsonField("Dest", "dest", "string"),
    JsonField("Distance", "distance", "double"),
    JsonField("FlightDate", "flight_date", "string"),
    JsonField("FlightNum", "flight_num", "string"),
    JsonField("Origin", "origin", "string"),
)

# Fields the publisher sends in a request message.
PUBLISHED_FIELDS = (
    JsonField("UUID", "request_id", "string"),
    JsonField("Timestamp", "request_time", "string"),
    JsonField("Carrier", "carrier", "string"),
    JsonField("Origin", "origin", "string"),
    JsonField("Dest", "dest", "string"),
    JsonField("FlightNum", "flight_num", "string"),
    JsonField("FlightDate", "flight_date", "string"),
    JsonField("DepDelay", "dep_delay", "double"),
    JsonField("Distance", "distance", "double"),
    JsonField("DayOfMonth", "day_of_month", "int"),
    JsonField("DayOfWeek", "day_of_week", "int"),
    JsonField("DayOfYear", "day_of_year", "int"),
)

# Fields a request message may contain. The five extra fields are parsed but never used for scoring.
MESSAGE_FIELDS = (
    *PUBLISHED_FIELDS,
    JsonField("Prediction", "sent_prediction", "string"),
    JsonField("Carrier_index", "carrier_index", "double"),
    JsonField("Origin_index", "origin_index", "double"),
    JsonField("Dest_index", "dest_index", "double"),
    JsonField("Route_index", "route_index", "double"),
)
