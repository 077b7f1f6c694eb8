"""DuckDB SQL for the tariff fit and for the exact inputs and labels of the other models."""

from flagfall.functions.sql import (
    STARTED_AT,
    is_not_blank,
    finite_or_null,
    is_valid_location,
)

TARIFFS = f"""
WITH plausible AS (
    SELECT company, trip_miles AS miles, trip_seconds / 60 AS minutes, fare FROM trip_telemetry
    WHERE {is_not_blank("company")} AND trip_seconds BETWEEN 100 AND 21600
      AND trip_miles > 0 AND {finite_or_null("trip_miles")} <= 100 AND fare > 0 AND {finite_or_null("fare")} <= 500
),
beyond_miles AS (
    SELECT *, minutes - regr_slope(minutes, miles) OVER (PARTITION BY company) * miles AS waiting
    FROM plausible
),
timed AS (
    SELECT *, CASE WHEN var_pop(miles) OVER firm > 1e-18 AND var_pop(waiting) OVER firm > 1e-18
                   THEN regr_slope(fare, waiting) OVER firm END AS per_minute
    FROM beyond_miles WINDOW firm AS (PARTITION BY company)
),
fitted AS (
    SELECT *, regr_intercept(fare - per_minute * minutes, miles) OVER firm AS base_fare,
           regr_slope(fare - per_minute * minutes, miles) OVER firm AS per_mile
    FROM timed WINDOW firm AS (PARTITION BY company)
)
SELECT company, count(*) AS trips, avg(base_fare) AS base_fare, avg(per_mile) AS per_mile,
       avg(per_minute) AS per_minute,
       sqrt(avg((base_fare + per_mile * miles + per_minute * minutes - fare) ** 2)) AS rmse
FROM fitted GROUP BY company HAVING count(*) >= 30
"""

TRIP_DURATIONS = f"""
SELECT trip_id, {STARTED_AT} AS started_at, trip_seconds FROM trip_telemetry
WHERE started_at IS NOT NULL AND trip_seconds BETWEEN 100 AND 21600
  AND {is_valid_location("pickup_centroid_latitude", "pickup_centroid_longitude")}
  AND {is_valid_location("dropoff_centroid_latitude", "dropoff_centroid_longitude")}
"""

TRIPS_TIPPED = f"""
SELECT trip_id, {STARTED_AT} AS started_at, tips > 0 AS tipped FROM trip_telemetry
WHERE started_at IS NOT NULL AND {finite_or_null("fare")} > 0 AND {finite_or_null("tips")} >= 0
"""

BEHAVIOUR_FEATURES = f"""
SELECT taxi_id, count(*) AS trips,
       avg((hour({STARTED_AT}) NOT BETWEEN 6 AND 19)::INTEGER) AS night_share,
       avg((trip_miles > 8)::INTEGER) AS long_share,
       avg((trip_seconds < 100)::INTEGER) AS short_share
FROM trip_telemetry
WHERE {is_not_blank("taxi_id")} AND {STARTED_AT} IS NOT NULL
  AND trip_seconds IS NOT NULL AND isfinite(trip_miles)
GROUP BY taxi_id HAVING count(*) >= 10
"""

DAILY_PICKUPS = f"""
SELECT pickup_community_area AS area_id, ({STARTED_AT})::DATE AS trip_date, count(*) AS trips
FROM trip_telemetry GROUP BY ALL
"""
