"""DuckDB reference SQL for the queries in ``history``."""

from tarmac.plans.shared_sql import HISTORY

FLIGHT_NULL_PROFILE = """
    SELECT * FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM flights)
        ON COLUMNS(*) INTO NAME column_name VALUE null_count)
    WHERE null_count > 0"""

INCOMPLETE_FLIGHTS = """
    SELECT flight_id, carrier, flight_date, origin, dest, concat_ws(',',
        if(arr_delay IS NULL, 'arr_delay', NULL), if(carrier IS NULL, 'carrier', NULL),
        if(day_of_month IS NULL, 'day_of_month', NULL), if(day_of_week IS NULL, 'day_of_week', NULL),
        if(day_of_year IS NULL, 'day_of_year', NULL), if(dep_delay IS NULL, 'dep_delay', NULL),
        if(dest IS NULL, 'dest', NULL), if(distance IS NULL, 'distance', NULL),
        if(origin IS NULL, 'origin', NULL)) AS null_columns
    FROM flights WHERE null_columns <> ''"""

EARLIEST_DEPARTURES = """
    SELECT flight_date,
        row_number() OVER (PARTITION BY flight_date ORDER BY crs_dep_time NULLS FIRST, flight_id)::INT AS place,
        flight_id, crs_dep_time, carrier, flight_num, origin, dest
    FROM flights WHERE flight_date IS NOT NULL QUALIFY place <= 6"""

DEDUPLICATE_FLIGHTS = """
    SELECT flight_id, min(flight_id) OVER versions AS first_flight_id, count(*) OVER versions AS version_count,
        carrier, flight_date, flight_num, origin, dest, dep_delay, arr_delay
    FROM flights
    WINDOW versions AS (PARTITION BY carrier, flight_date, flight_num, origin,
        if(carrier || flight_date || flight_num || origin IS NULL, flight_id, NULL))
    QUALIFY flight_id = max(flight_id) OVER versions"""

MERGE_HISTORY_FEED = f"""
    WITH feed AS (
        SELECT * FROM {HISTORY} WHERE carrier || flight_date || flight_num || origin IS NOT NULL
        QUALIFY line_id = max(line_id) OVER (PARTITION BY carrier, flight_date, flight_num, origin))
    SELECT flight_id, line_id,
        CASE WHEN flight_id IS NULL THEN 'inserted' WHEN line_id IS NULL THEN 'kept' ELSE 'updated' END AS merge_action,
        carrier, flight_date, flight_num, origin, if(flight_id IS NULL, feed.dest, flights.dest) AS dest,
        if(line_id IS NULL, flights.dep_delay, feed.dep_delay) AS dep_delay,
        if(line_id IS NULL, flights.arr_delay, feed.arr_delay) AS arr_delay
    FROM flights FULL JOIN feed USING (carrier, flight_date, flight_num, origin)"""

FLIGHT_CONSISTENCY_AUDIT = """
    SELECT flight_id, 'calendar' AS problem FROM flights WHERE day_of_month <> day(flight_date)
        OR day_of_week <> isodow(flight_date) OR day_of_year <> dayofyear(flight_date)
    UNION ALL SELECT flight_id, 'schedule' FROM flights WHERE crs_arr_time <= crs_dep_time
    UNION ALL SELECT flight_id, 'distance' FROM flights f JOIN route_distances d USING (origin, dest)
        WHERE isfinite(f.distance) AND isfinite(d.distance) AND abs(f.distance - d.distance) > 10
    UNION ALL SELECT flight_id, 'unknown_route' FROM flights ANTI JOIN route_distances USING (origin, dest)
        WHERE origin IS NOT NULL AND dest IS NOT NULL
    UNION ALL SELECT flight_id, 'unknown_carrier' FROM flights ANTI JOIN airlines USING (carrier)
        WHERE carrier IS NOT NULL
    UNION ALL SELECT flight_id, 'unknown_airplane' FROM flights ANTI JOIN airplanes USING (tail_num)
        WHERE tail_num <> ''"""
