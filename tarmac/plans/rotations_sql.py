"""DuckDB reference SQL for the queries in ``rotations``."""

from tarmac.plans.shared_sql import finite_or_null

_LEGS = f"""(
    SELECT * REPLACE ({finite_or_null("arr_delay")} AS arr_delay) FROM flights
    WHERE tail_num <> '' AND crs_dep_time IS NOT NULL
    QUALIFY flight_id = max(flight_id) OVER (PARTITION BY tail_num, crs_dep_time))"""

INBOUND_DELAY_FEATURES = f"""
    SELECT flight_id, tail_num, lag(flight_id) OVER legs AS previous_flight_id,
        lag(arr_delay) OVER legs AS inbound_delay,
        (epoch_us(crs_dep_time) - epoch_us(lag(crs_arr_time) OVER legs)) / 6e7 AS ground_minutes,
        coalesce(lag(dest) OVER legs = origin, false) AS connected
    FROM {_LEGS} WINDOW legs AS (PARTITION BY tail_num ORDER BY crs_dep_time)"""

KNOCK_ON_DELAY_CHAINS = f"""
    WITH marked AS (
        SELECT *, if(arr_delay >= 30 AND lag(arr_delay) OVER legs >= 30 AND lag(dest) OVER legs = origin
            AND lag(flight_date) OVER legs = flight_date, 0, 1) AS starts
        FROM {_LEGS} WINDOW legs AS (PARTITION BY tail_num ORDER BY crs_dep_time))
    SELECT first(flight_id ORDER BY crs_dep_time) AS first_flight_id,
        last(flight_id ORDER BY crs_dep_time) AS last_flight_id, tail_num, min(flight_date) AS flight_date,
        first(origin ORDER BY crs_dep_time) AS first_origin, last(dest ORDER BY crs_dep_time) AS last_dest,
        count(*) AS leg_count, sum(arr_delay) AS total_arr_delay
    FROM (SELECT *, sum(starts) OVER (PARTITION BY tail_num ORDER BY crs_dep_time) AS chain FROM marked)
    GROUP BY tail_num, chain HAVING count(*) >= 2"""

AIRPLANE_CARRIER_PERIODS = """
    WITH marked AS (
        SELECT *,
            if(lag(carrier) OVER (PARTITION BY tail_num ORDER BY crs_dep_time, flight_id) = carrier, 0, 1) AS starts
        FROM flights WHERE tail_num <> '' AND carrier IS NOT NULL AND crs_dep_time IS NOT NULL),
    numbered AS (
        SELECT *, sum(starts) OVER (PARTITION BY tail_num ORDER BY crs_dep_time, flight_id)::INT AS period_no
        FROM marked)
    SELECT tail_num, period_no, carrier, min(crs_dep_time) AS valid_from,
        lead(min(crs_dep_time)) OVER (PARTITION BY tail_num ORDER BY period_no) AS valid_to, count(*) AS flight_count
    FROM numbered GROUP BY tail_num, period_no, carrier"""
