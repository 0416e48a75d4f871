"""DuckDB reference SQL for the exact (non-approximate) queries in ``airports``."""

from tarmac.plans.shared_sql import finite_or_null

DEPARTURE_CONGESTION = f"""
    SELECT flight_id,
        count(*) OVER (airport RANGE BETWEEN 1800000000 PRECEDING AND 1800000000 FOLLOWING) - 1 AS nearby_departures,
        avg({finite_or_null("dep_delay")}) OVER (airport RANGE BETWEEN 7200000000 PRECEDING AND 1 PRECEDING) AS prior_mean_delay
    FROM flights WHERE origin IS NOT NULL AND crs_dep_time IS NOT NULL
    WINDOW airport AS (PARTITION BY origin ORDER BY epoch_us(crs_dep_time))"""

ROLLING_ORIGIN_DELAY = """
    SELECT origin, flight_date, count(*) AS day_flights, avg(dep_delay) AS day_mean_delay,
        min(week_flights) AS week_flights, min(week_mean_delay) AS week_mean_delay
    FROM (
        SELECT *, count(*) OVER week AS week_flights, avg(dep_delay) OVER week AS week_mean_delay
        FROM flights WHERE origin IS NOT NULL AND flight_date IS NOT NULL AND isfinite(dep_delay)
        WINDOW week AS (PARTITION BY origin ORDER BY flight_date RANGE INTERVAL 6 DAYS PRECEDING))
    GROUP BY origin, flight_date"""

WEATHER_DELAY_HISTOGRAM = """
    SELECT bin_start, bin_start || coalesce('-' || bin_end, '+') AS bin_label, (
        SELECT count(*) FROM flights WHERE isfinite(weather_delay) AND weather_delay > 0
            AND weather_delay >= bin_start AND (bin_end IS NULL OR weather_delay < bin_end)) AS flight_count
    FROM (VALUES (0, 15), (15, 30), (30, 60), (60, 120), (120, 240), (240, 480), (480, NULL))
        AS bins(bin_start, bin_end)"""

WEATHER_DISRUPTION_SPELLS = """
    WITH days AS (
        SELECT origin, flight_date, count(*) AS flights, count(minutes) AS hits, sum(minutes) AS minutes
        FROM (SELECT *, if(isfinite(weather_delay) AND weather_delay > 0, weather_delay, NULL) AS minutes FROM flights)
        WHERE origin IS NOT NULL AND flight_date IS NOT NULL GROUP BY ALL HAVING hits * 5 >= count(*)),
    marked AS (
        SELECT *, if(lag(flight_date) OVER (PARTITION BY origin ORDER BY flight_date) = flight_date - 1, 0, 1) AS starts
        FROM days)
    SELECT origin, min(flight_date) AS first_day, max(flight_date) AS last_day, sum(flights)::BIGINT AS flight_count,
        sum(hits)::BIGINT AS hit_count, sum(minutes) AS weather_minutes
    FROM (SELECT *, sum(starts) OVER (PARTITION BY origin ORDER BY flight_date) AS spell FROM marked)
    GROUP BY origin, spell"""

MISSED_CONNECTIONS = """
    WITH legs AS (FROM flights WHERE carrier || origin || dest IS NOT NULL AND crs_arr_time > crs_dep_time),
    connections AS (
        SELECT a.carrier, a.dest AS airport, date_trunc('month', a.crs_arr_time)::DATE AS month_start,
            (epoch_us(d.crs_dep_time) - epoch_us(a.crs_arr_time)) / 60e6 AS layover,
            if(isfinite(a.arr_delay) AND isfinite(d.dep_delay), a.arr_delay - d.dep_delay, NULL) AS lost
        FROM legs a JOIN legs d ON a.carrier = d.carrier AND a.dest = d.origin WHERE layover BETWEEN 45 AND 180)
    SELECT carrier, airport, month_start, count(*) AS connection_count, count(*) - count(lost) AS unflown,
        count(*) FILTER (lost > layover - 45) AS missed, missed / nullif(count(lost), 0) AS missed_share
    FROM connections GROUP BY carrier, airport, month_start"""
