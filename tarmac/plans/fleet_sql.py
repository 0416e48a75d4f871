"""DuckDB reference SQL for the queries in ``fleet``."""

FLIGHTS_BY_MONTH = """
    SELECT year(flight_date)::INT AS flight_year, month(flight_date)::INT AS flight_month, count(*) AS total_flights
    FROM flights WHERE flight_date IS NOT NULL GROUP BY ALL"""

LIST_CARRIERS = "SELECT DISTINCT carrier FROM flights WHERE carrier IS NOT NULL"

CARRIER_FLEET = """
    SELECT carrier, count(DISTINCT nullif(tail_num, '')) AS fleet_count,
        coalesce(list(DISTINCT tail_num ORDER BY tail_num) FILTER (tail_num <> ''), []) AS tail_numbers
    FROM flights WHERE carrier IS NOT NULL GROUP BY carrier"""

AIRLINE_PROFILE = f"""
    SELECT carrier, airline_name, site_domain, site_url, logo_url, summary, fleet_count, tail_numbers
    FROM ({CARRIER_FLEET}) LEFT JOIN (SELECT DISTINCT * FROM airlines) USING (carrier)"""

_LOGBOOK_ORDER_BY = ", ".join(
    f"{name} NULLS FIRST"
    for name in ("carrier", "flight_date", "flight_num", "origin", "dest")
)
_LOGBOOK_ENTRIES = f"list(struct_pack(carrier, flight_date, flight_num, origin, dest) ORDER BY {_LOGBOOK_ORDER_BY})"

FLIGHTS_PER_AIRPLANE = f"""
    SELECT tail_num, count(*) AS flight_count, {_LOGBOOK_ENTRIES} AS flights
    FROM flights WHERE tail_num <> '' GROUP BY tail_num"""

AIRPLANE_LOGBOOK_PAGES = f"""
    SELECT tail_num, (place - 1) // 100 + 1 AS page_no, {_LOGBOOK_ENTRIES} AS flights
    FROM (SELECT *, row_number() OVER (PARTITION BY tail_num ORDER BY {_LOGBOOK_ORDER_BY}) AS place FROM flights)
    WHERE tail_num <> '' GROUP BY tail_num, page_no"""

AIRPLANES_BY_MANUFACTURER = """
    SELECT coalesce(nullif(manufacturer, ''), 'UNKNOWN') AS manufacturer, count(DISTINCT tail_num) AS total
    FROM airplanes WHERE tail_num <> '' GROUP BY 1"""

DELAY_BY_MANUFACTURER_AGE = """
    WITH registry AS (
        SELECT * FROM airplanes WHERE tail_num <> '' QUALIFY row_number() OVER (
            PARTITION BY tail_num ORDER BY build_year DESC NULLS LAST, manufacturer NULLS LAST) = 1)
    SELECT coalesce(nullif(manufacturer, ''), 'UNKNOWN') AS manufacturer,
        if(age BETWEEN 0 AND 99, age // 5 * 5, -1)::INT AS age_band, count(*) AS flight_count,
        count(DISTINCT nullif(tail_num, '')) AS airplane_count, avg(arr_delay) AS mean_arr_delay
    FROM (SELECT *, year(flight_date) - build_year AS age FROM flights LEFT JOIN registry USING (tail_num))
    WHERE flight_date IS NOT NULL AND isfinite(arr_delay) GROUP BY 1, 2"""
