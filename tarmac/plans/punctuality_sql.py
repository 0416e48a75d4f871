"""DuckDB reference SQL for the queries in ``punctuality``."""

from tarmac.plans.shared_sql import finite_or_null

CARRIER_PUNCTUALITY_ROLLUP = f"""
    SELECT CASE grouping(carrier, month_start) WHEN 0 THEN 'month' WHEN 1 THEN 'carrier' ELSE 'all' END AS grain,
        carrier, month_start, count(*) AS flight_count, count(*) - count(delay) AS unarrived,
        count(*) FILTER (delay < -15) AS early, count(*) FILTER (delay >= -15 AND delay < 0) AS slightly_early,
        count(*) FILTER (delay >= 0 AND delay < 30) AS slightly_late, count(*) FILTER (delay >= 30) AS very_late,
        avg(delay) AS mean_arr_delay
    FROM (SELECT carrier, date_trunc('month', flight_date)::DATE AS month_start, {finite_or_null("arr_delay")} AS delay
        FROM flights WHERE carrier IS NOT NULL AND flight_date IS NOT NULL)
    GROUP BY ROLLUP (carrier, month_start)"""

ROUTE_DELAY_PROFILE = """
    SELECT origin, dest, count(*) AS flight_count, count(DISTINCT carrier) AS carrier_count,
        avg(arr_delay) AS mean_delay, stddev_samp(arr_delay) AS stddev_delay,
        list(arr_delay ORDER BY arr_delay)[(count(*) + 1) // 2] AS median_delay,
        list(arr_delay ORDER BY arr_delay)[(count(*) * 9 + 9) // 10] AS p90_delay
    FROM flights WHERE origin IS NOT NULL AND dest IS NOT NULL AND isfinite(arr_delay) GROUP BY origin, dest"""

WORST_ROUTES_PER_CARRIER = """
    SELECT carrier, row_number() OVER (
            PARTITION BY carrier ORDER BY very_late / flight_count DESC, flight_count DESC, origin, dest)::INT AS place,
        origin, dest, flight_count, very_late, very_late / flight_count AS very_late_share
    FROM (SELECT carrier, origin, dest, count(*) AS flight_count, count(*) FILTER (arr_delay >= 30) AS very_late
        FROM flights WHERE carrier || origin || dest IS NOT NULL AND isfinite(arr_delay) GROUP BY ALL)
    WHERE flight_count >= 5 QUALIFY place <= 5"""

DELAY_BY_WEEKDAY_HOUR = """
    SELECT clock // 100 % 24 AS dep_hour, count(*) AS flight_count,
        avg(dep_delay) FILTER (dayname(flight_date) = 'Monday') AS monday,
        avg(dep_delay) FILTER (dayname(flight_date) = 'Tuesday') AS tuesday,
        avg(dep_delay) FILTER (dayname(flight_date) = 'Wednesday') AS wednesday,
        avg(dep_delay) FILTER (dayname(flight_date) = 'Thursday') AS thursday,
        avg(dep_delay) FILTER (dayname(flight_date) = 'Friday') AS friday,
        avg(dep_delay) FILTER (dayname(flight_date) = 'Saturday') AS saturday,
        avg(dep_delay) FILTER (dayname(flight_date) = 'Sunday') AS sunday
    FROM (SELECT *, try_cast(dep_time AS INT) AS clock FROM flights WHERE regexp_full_match(dep_time, '[0-9]{4}'))
    WHERE flight_date IS NOT NULL AND isfinite(dep_delay) AND clock <= 2400 AND clock % 100 < 60 GROUP BY 1"""

CARRIER_DELAY_REGRESSION = """
    WITH points AS (
        SELECT carrier, arr_delay AS y, dep_delay AS x, distance AS z FROM flights
        WHERE carrier IS NOT NULL AND isfinite(arr_delay) AND isfinite(dep_delay) AND isfinite(distance)),
    apart AS (
        SELECT *, x - z * regr_slope(x, z) OVER whole AS own_x, z - x * regr_slope(z, x) OVER whole AS own_z
        FROM points WINDOW whole AS (PARTITION BY carrier)),
    slopes AS (
        SELECT carrier, min(x) < max(x) AND min(z) < max(z) AND corr(x, z) ** 2 < 1 - 1e-12 AS solvable,
            if(solvable, regr_slope(y, own_x), NULL) AS a, if(solvable, regr_slope(y, own_z), NULL) AS b
        FROM apart GROUP BY carrier)
    SELECT carrier, count(*) AS flight_count, avg(y - a * x - b * z) AS intercept, a AS dep_delay_slope,
        b AS distance_slope, stddev_pop(y - a * x - b * z) AS rmse
    FROM points JOIN slopes USING (carrier) GROUP BY carrier, a, b HAVING count(*) >= 30"""
