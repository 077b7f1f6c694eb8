"""DuckDB SQL for the graph analyses that can be expressed as recursive CTEs."""

from flagfall.functions.sql import format_each, is_not_blank, is_valid_location
from flagfall.plans.networks.rides import RIDE_COLUMNS

_RIDE_IDENTITY_COLUMNS = ["trip_id", *RIDE_COLUMNS]

RIDE_GROUPS = f"""
WITH RECURSIVE claims AS (
    SELECT DISTINCT {format_each("{0}", _RIDE_IDENTITY_COLUMNS)} FROM bronze_trips
    WHERE {format_each(is_not_blank("{0}"), _RIDE_IDENTITY_COLUMNS, " AND ")}
),
links AS MATERIALIZED (
    SELECT DISTINCT one.trip_id, other.trip_id AS partner
    FROM claims one JOIN claims other USING ({format_each("{0}", RIDE_COLUMNS)})
    WHERE one.trip_id <> other.trip_id
),
reach AS (
    SELECT trip_id, partner FROM links
    UNION
    SELECT reach.trip_id, links.partner FROM reach JOIN links ON links.trip_id = reach.partner
)
SELECT trip_id, min(partner) AS ride_id, count(*) AS group_size FROM reach GROUP BY trip_id
"""

FASTEST_TIMES = f"""
WITH RECURSIVE hops AS MATERIALIZED (
    SELECT pickup_census_tract AS source, dropoff_census_tract AS target, count(*) AS trips,
           list(trip_seconds ORDER BY trip_seconds)[(count(*) + 1) // 2] AS secs
    FROM trip_telemetry
    WHERE trip_seconds >= 100 AND {is_not_blank("source")} AND {is_not_blank("target")} AND source <> target
    GROUP BY 1, 2
),
origin AS (SELECT source FROM hops GROUP BY source ORDER BY sum(trips) DESC, source LIMIT 1),
best(tract, path) USING KEY (tract) AS (
    SELECT source, [0, 0]::BIGINT[] FROM origin
    UNION ALL
    SELECT target, min([best.path[1] + secs, best.path[2] + 1]) AS offered
    FROM best JOIN hops ON source = best.tract
    LEFT JOIN recurring.best known ON known.tract = target
    GROUP BY target, known.path HAVING known.path IS NULL OR offered < known.path
)
SELECT tract, (FROM origin) AS origin_tract, path[1] AS travel_seconds, path[2]::INTEGER AS legs
FROM best
"""

HOTSPOT_REGIONS = f"""
WITH RECURSIVE cells AS (
    SELECT floor(pickup_centroid_latitude * 100)::INTEGER AS y,
           floor(pickup_centroid_longitude * 100)::INTEGER AS x, count(*) AS n
    FROM trip_telemetry
    WHERE {is_valid_location("pickup_centroid_latitude", "pickup_centroid_longitude")} GROUP BY ALL
),
busy AS MATERIALIZED (FROM cells WHERE n * 500 >= (SELECT sum(n) FROM cells)),
reach AS (
    SELECT y AS cell_y, x AS cell_x, n AS pickups, y, x, n FROM busy
    UNION
    SELECT cell_y, cell_x, pickups, busy.*
    FROM reach JOIN busy ON abs(busy.y - reach.y) <= 1 AND abs(busy.x - reach.x) <= 1
)
SELECT cell_y, cell_x, pickups, min([y, x])[1] AS region_y, min([y, x])[2] AS region_x,
       count(*) AS region_cells, sum(n)::BIGINT AS region_pickups
FROM reach GROUP BY cell_y, cell_x, pickups
"""
