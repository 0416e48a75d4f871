"""Shared DuckDB SQL fragments for parsing raw text and scoring with the random forest."""

_ISO_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?"
)

IS_COMPLETE = """(isfinite(dep_delay) AND isfinite(arr_delay) AND isfinite(distance)
    AND carrier IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
    AND day_of_month IS NOT NULL AND day_of_week IS NOT NULL AND day_of_year IS NOT NULL)"""

REQUEST_WEEKDAY = "day_of_week::BIGINT + 1"

DELAY_CLASS = """(CASE WHEN isnan(arr_delay) THEN NULL WHEN arr_delay < -15 THEN 0 WHEN arr_delay < 0 THEN 1
    WHEN arr_delay < 30 THEN 2 WHEN arr_delay >= 30 THEN 3 END)"""


def delay_label(delay_class: str) -> str:
    return f"""CASE {delay_class} WHEN 0 THEN 'Early (15+ Minutes Early)'
        WHEN 1 THEN 'Slightly Early (0-15 Minute Early)' WHEN 2 THEN 'Slightly Late (0-30 Minute Delay)'
        WHEN 3 THEN 'Very Late (30+ Minutes Late)' END"""


def finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def parse_number(expr: str) -> str:
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {finite_or_null(f'try_cast({expr} AS DOUBLE)')} END"


def typed_date(expr: str) -> str:
    date_part = f"split_part({expr}, 'T', 1)"
    return rf"""CASE WHEN regexp_full_match({date_part}, '\d{{4}}-\d\d-\d\d|\d{{8}}') AND {date_part} NOT LIKE '0000%'
        THEN try_strptime(replace({date_part}, '-', ''), '%Y%m%d')::DATE END"""


def _json_object_or_null(expr: str) -> str:
    return f"CASE WHEN json_valid({expr}) THEN CASE WHEN json_type({expr}) = 'OBJECT' THEN {expr} END END"


def _extract_string(field: str) -> str:
    return f"json_extract_string(doc, '$.{field}')"


def _extract_double(field: str) -> str:
    value = finite_or_null(f"try_cast({_extract_string(field)} AS DOUBLE)")
    return f"CASE WHEN json_type(doc, '$.{field}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN {value} END"


def _extract_int(field: str) -> str:
    return f"CASE WHEN json_type(doc, '$.{field}') IN ('BIGINT', 'UBIGINT') THEN try_cast({_extract_string(field)} AS INT) END"


def _extract_timestamp(field: str) -> str:
    expr = _extract_string(field)
    return f"CASE WHEN regexp_full_match({expr}, '{_ISO_TIMESTAMP_PATTERN}') THEN try_cast({expr} AS TIMESTAMPTZ) END"


HISTORY = f"""(
    SELECT line_id, {_extract_double("ArrDelay")} AS arr_delay, {_extract_timestamp("CRSArrTime")} AS crs_arr_time,
        {_extract_timestamp("CRSDepTime")} AS crs_dep_time, {_extract_string("Carrier")} AS carrier,
        {_extract_int("DayOfMonth")} AS day_of_month, {_extract_int("DayOfWeek")} AS day_of_week,
        {_extract_int("DayOfYear")} AS day_of_year, {_extract_double("DepDelay")} AS dep_delay, {_extract_string("Dest")} AS dest,
        {_extract_double("Distance")} AS distance, ({_extract_timestamp("FlightDate")})::DATE AS flight_date,
        {_extract_string("FlightNum")} AS flight_num, {_extract_string("Origin")} AS origin
    FROM (SELECT line_id, {_json_object_or_null("raw_line")} AS doc FROM history_lines) WHERE doc IS NOT NULL)"""

MESSAGES = f"""(
    SELECT message_id, appended_at, payload, {_extract_string("UUID")} AS request_id, {_extract_timestamp("Timestamp")} AS request_time,
        {_extract_string("Carrier")} AS carrier, {_extract_string("Origin")} AS origin, {_extract_string("Dest")} AS dest,
        {_extract_string("FlightNum")} AS flight_num, {typed_date(_extract_string("FlightDate"))} AS flight_date,
        {_extract_double("DepDelay")} AS dep_delay, {_extract_double("Distance")} AS distance,
        {_extract_int("DayOfMonth")} AS day_of_month, {_extract_int("DayOfWeek")} AS day_of_week,
        {_extract_int("DayOfYear")} AS day_of_year, {_extract_string("Prediction")} AS sent_prediction,
        {_extract_double("Carrier_index")} AS carrier_index, {_extract_double("Origin_index")} AS origin_index,
        {_extract_double("Dest_index")} AS dest_index, {_extract_double("Route_index")} AS route_index,
        CASE WHEN doc IS NULL THEN 'malformed' WHEN coalesce(request_id, '') = '' THEN 'no_id'
            WHEN flight_date IS NULL THEN 'bad_date' ELSE 'accepted' END AS verdict
    FROM (SELECT *, {_json_object_or_null("payload")} AS doc FROM request_messages))"""

ACCEPTED_MESSAGES = (
    f"(SELECT * EXCLUDE (payload, verdict) FROM {MESSAGES} WHERE verdict = 'accepted')"
)

TYPED_FORMS = f"""(
    SELECT *, dayofyear(flight_date)::INT AS day_of_year, day(flight_date)::INT AS day_of_month,
        (isodow(flight_date) - 1)::INT AS day_of_week
    FROM (SELECT * REPLACE ({parse_number("dep_delay")} AS dep_delay, {typed_date("flight_date")} AS flight_date)
        FROM request_forms))"""

ENRICHED_FORMS = f"""(
    SELECT f.*, CASE WHEN d.origin IS NULL THEN 0 ELSE d.distance END AS distance
    FROM {TYPED_FORMS} f LEFT JOIN route_distances d ON f.origin = d.origin AND f.dest = d.dest
    WHERE flight_date IS NOT NULL)"""


def unpivot_categories(relation: str) -> str:
    """Unpivot the categorical features into ``feature`` and ``category`` columns, dropping null categories."""
    return f"""(
        SELECT * FROM (
            SELECT *, unnest(['carrier', 'origin', 'dest', 'route']) AS feature,
                unnest([carrier, origin, dest, origin || '-' || dest]) AS category FROM {relation})
        WHERE category IS NOT NULL)"""


def build_tree_traversal_cte(relation: str, key: str, weekday: str) -> str:
    """Build a WITH clause that traverses each tree of the serving model.

    The ``examples`` CTE holds the rows of ``relation``; ``walk`` holds every node that each row visits.
    """
    return f"""
        WITH RECURSIVE examples AS MATERIALIZED (SELECT * FROM {relation}),
        listed AS MATERIALIZED (SELECT DISTINCT tree_id, node_id, unnest(left_values) AS value FROM forest_nodes),
        walk(example, tree_id, node_id) AS (
            SELECT {key}, unnest(roots).tree_id, unnest(roots).node_id
            FROM (SELECT {key}, (SELECT list(t) FROM (SELECT tree_id, min(node_id) AS node_id FROM forest_nodes
                GROUP BY tree_id) t) AS roots FROM examples)
            UNION ALL
            SELECT example, s.tree_id, CASE WHEN at_most OR l.value IS NOT NULL THEN left_child ELSE right_child END
            FROM (
                SELECT example, tree_id, node_id, left_child, right_child,
                    CASE feature WHEN 'dep_delay' THEN dep_delay WHEN 'distance' THEN distance
                        WHEN 'day_of_month' THEN day_of_month WHEN 'day_of_week' THEN {weekday}
                        WHEN 'day_of_year' THEN day_of_year END <= threshold AS at_most,
                    CASE feature WHEN 'carrier' THEN carrier WHEN 'origin' THEN origin WHEN 'dest' THEN dest
                        WHEN 'route' THEN origin || '-' || dest END AS value
                FROM walk JOIN forest_nodes USING (tree_id, node_id) JOIN examples ON examples.{key} = example
                WHERE node_kind <> 'leaf') s
            LEFT JOIN listed l ON l.tree_id = s.tree_id AND l.node_id = s.node_id AND l.value = s.value)"""


def build_scoring_query(relation: str, key: str, weekday: str = "day_of_week") -> str:
    """Build a query that adds the serving model's ``probabilities`` and ``prediction`` to ``relation``.

    ``key`` must uniquely identify each row.
    """
    probability_exprs = ", ".join(
        f"avg(class_counts[{index}] / list_sum(class_counts))" for index in range(1, 5)
    )
    return f"""({build_tree_traversal_cte(relation, key, weekday)}
        SELECT examples.*, probabilities, (list_position(probabilities, list_max(probabilities)) - 1)::INT AS prediction
        FROM examples JOIN (
            SELECT example, [{probability_exprs}] AS probabilities FROM walk JOIN forest_nodes USING (tree_id, node_id)
            WHERE node_kind = 'leaf' GROUP BY example) ON examples.{key} = example)"""


def build_request_scoring_query(relation: str, key: str) -> str:
    return build_scoring_query(relation, key, REQUEST_WEEKDAY)


SCORED_FLIGHTS = build_scoring_query("flights", "flight_id")
SCORED_MESSAGES = build_request_scoring_query(ACCEPTED_MESSAGES, "message_id")
