"""DuckDB reference SQL for the queries in ``search``."""


def _searches(page_kind: str, page_size: int) -> str:
    return f"""(
        SELECT *, greatest(start_offset, 0)::BIGINT AS page_start,
            coalesce(end_offset, page_start + {page_size}) AS page_end
        FROM search_requests WHERE page_kind = '{page_kind}')"""


def _build_match_condition(*terms: str) -> str:
    return " AND ".join(
        f"(coalesce(s.{term}, '') = '' OR s.{term} = r.{term}::VARCHAR)"
        for term in terms
    )


def _build_pagination_query(table: str, page_size: int, condition: str) -> str:
    return f"""
        SELECT search_id, total_hits, page_start + {page_size} AS next_start, page_end + {page_size} AS next_end,
            next_end > 0 AND total_hits > next_start AS has_next,
            greatest(page_start - {page_size}, 0) AS previous_start, greatest(page_end - {page_size}, 0) AS previous_end,
            previous_end > 0 AND total_hits > previous_start AS has_previous
        FROM (SELECT search_id, page_start, page_end, count(hit) AS total_hits
            FROM {_searches(table, page_size)} s LEFT JOIN (SELECT *, 1 AS hit FROM {table}) r ON {condition} GROUP BY ALL)"""


_FLIGHT_MATCH_CONDITION = _build_match_condition(
    "carrier", "origin", "dest", "flight_date", "tail_num", "flight_num"
)
_AIRPLANE_MATCH_CONDITION = _build_match_condition(
    "tail_num", "manufacturer", "model_name"
)

SEARCH_FLIGHTS = f"""
    SELECT search_id,
        row_number() OVER (PARTITION BY search_id ORDER BY crs_dep_time NULLS LAST, flight_id) - 1 AS hit_index,
        count(*) OVER (PARTITION BY search_id) AS total_hits, flight_id, r.carrier, r.flight_num, r.origin, r.dest,
        r.flight_date, dep_time, r.tail_num, air_time, distance
    FROM {_searches("flights", 15)} s JOIN flights r ON {_FLIGHT_MATCH_CONDITION}
    QUALIFY hit_index >= page_start AND hit_index < page_end"""

SEARCH_PAGE_NAVIGATION = _build_pagination_query("flights", 15, _FLIGHT_MATCH_CONDITION)

FLIGHT_DETAIL = """
    SELECT search_id, flight_id, f.carrier, f.flight_num, f.origin, f.dest, f.tail_num, f.flight_date,
        air_time, distance
    FROM search_requests s JOIN flights f
        ON s.carrier = f.carrier AND s.flight_date = f.flight_date::VARCHAR AND s.flight_num = f.flight_num
    WHERE page_kind = 'flight' AND s.carrier <> '' AND s.flight_num <> ''"""

SEARCH_AIRPLANES = f"""
    SELECT search_id, row_number() OVER (PARTITION BY search_id ORDER BY r.tail_num NULLS LAST,
            r.manufacturer NULLS LAST, r.model_name NULLS LAST, build_year NULLS LAST) - 1 AS hit_index,
        count(*) OVER (PARTITION BY search_id) AS total_hits, r.tail_num, r.manufacturer, r.model_name, build_year
    FROM {_searches("airplanes", 5)} s JOIN airplanes r ON {_AIRPLANE_MATCH_CONDITION}
    QUALIFY hit_index >= page_start AND hit_index < page_end"""

PAGINATE = _build_pagination_query("airplanes", 5, _AIRPLANE_MATCH_CONDITION)

HITS_WITH_TOTAL = f"""
    SELECT * FROM (SELECT search_id, total_hits FROM ({PAGINATE}))
    LEFT JOIN ({SEARCH_AIRPLANES}) USING (search_id, total_hits)"""
