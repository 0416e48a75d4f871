"""DuckDB reference SQL for the non-iterative queries in ``network``."""

MISSING_ROUTE_DISTANCES = """
    SELECT origin, dest, form_count,
        (SELECT distance FROM route_distances d
            WHERE d.origin = asked.dest AND d.dest = asked.origin) AS reverse_distance,
        (SELECT distance FROM flights f
            WHERE f.origin = asked.origin AND f.dest = asked.dest AND isfinite(distance) AND distance > 0
            GROUP BY distance ORDER BY count(*) DESC, distance LIMIT 1) AS flown_distance
    FROM (SELECT origin, dest, count(*) AS form_count FROM request_forms ANTI JOIN route_distances USING (origin, dest)
        WHERE origin <> '' AND dest <> '' GROUP BY ALL) asked"""
