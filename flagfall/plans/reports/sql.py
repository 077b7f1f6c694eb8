"""DuckDB reference queries for the exact reports, and ground truth for the approximate ones."""

from flagfall.functions.sql import (
    ENDED_AT,
    HAS_IDS,
    LATEST_FIRST,
    STARTED_AT,
    is_not_blank,
    finite_or_null,
    number,
    blank_to_null,
    whole,
)

_TAXI_TRIPS_CTE = f"""
taxi_trips AS MATERIALIZED (
    SELECT DISTINCT taxi_id, trip_id, {STARTED_AT} AS started_at, {ENDED_AT} AS ended_at
    FROM bronze_trips WHERE {HAS_IDS} AND ended_at >= started_at
)
"""

COMPANY_REVENUE = f"""
WITH latest AS (
    SELECT * FROM bronze_trips WHERE {is_not_blank("trip_id")}
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY {LATEST_FIRST}) = 1
)
SELECT ({STARTED_AT})::DATE AS trip_date, {blank_to_null("company")} AS company,
       count(*) AS trips, count(DISTINCT {blank_to_null("taxi_id")}) AS taxis,
       sum({number("trip_miles")}) AS miles, sum({number("fare")}) AS fares,
       sum({number("tips")}) AS tips, sum({number("trip_total")}) AS revenue
FROM latest GROUP BY 1, 2
"""

TIPPING = f"""
WITH paid AS (
    SELECT district, coalesce(nullif(lower(trim(payment_type, ' ')), ''), 'unknown') AS payment,
           fare, tips AS tip
    FROM trip_telemetry LEFT JOIN community_areas ON pickup_community_area = area_id
    WHERE {finite_or_null("fare")} > 0 AND {finite_or_null("tips")} >= 0
)
SELECT CASE grouping(district, payment)
           WHEN 0 THEN 'district_payment' WHEN 1 THEN 'district' WHEN 2 THEN 'payment' ELSE 'total'
       END AS grain,
       district, payment, count(*) AS trips, count(*) FILTER (tip > 0) AS tipped_trips,
       sum(fare) AS fares, sum(tip) AS tips, sum(tip) / sum(fare) AS tip_rate
FROM paid GROUP BY CUBE (district, payment) HAVING count(*) > 0
"""

FARE_OUTLIERS = f"""
WITH fares AS (
    SELECT trip_id, {whole("pickup_community_area")} AS pickup_area,
           {whole("dropoff_community_area")} AS dropoff_area, {number("fare")} AS fare
    FROM bronze_trips WHERE {number("fare")} > 0
),
routes AS (
    SELECT pickup_area, dropoff_area,
           list(fare ORDER BY fare)[(count(*) + 3) // 4] AS q1,
           list(fare ORDER BY fare)[(3 * count(*) + 3) // 4] AS q3, count(*) AS route_rows
    FROM fares GROUP BY pickup_area, dropoff_area
)
SELECT * FROM fares JOIN routes USING (pickup_area, dropoff_area)
WHERE route_rows >= 8 AND fare > q3 + 3 * (q3 - q1)
"""

HOURLY_PROFILE = f"""
WITH starts AS (SELECT pickup_community_area, {STARTED_AT} AS started_at FROM trip_telemetry)
SELECT area_id, area_name, district, isodow(started_at)::INTEGER AS weekday,
       hour(started_at)::INTEGER AS start_hour, count(*) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY area_id) AS area_share
FROM starts LEFT JOIN community_areas ON pickup_community_area = area_id
WHERE started_at IS NOT NULL GROUP BY 1, 2, 3, 4, 5
"""

FLOW_MATRIX = f"""
WITH routes AS (
    SELECT pickup_community_area AS pickup_area, dropoff_community_area AS dropoff_area,
           count(*) AS trips,
           median(trip_seconds::DOUBLE) FILTER (trip_seconds > 0) AS median_seconds,
           avg(trip_miles) FILTER ({finite_or_null("trip_miles")} > 0) AS mean_miles
    FROM trip_telemetry WHERE pickup_area IS NOT NULL AND dropoff_area IS NOT NULL GROUP BY 1, 2
)
SELECT there.pickup_area, there.dropoff_area, there.trips,
       there.trips / sum(there.trips) OVER (PARTITION BY there.pickup_area) AS origin_share,
       coalesce(back.trips, 0) AS return_trips, there.median_seconds, there.mean_miles
FROM routes there LEFT JOIN routes back
  ON back.pickup_area = there.dropoff_area AND back.dropoff_area = there.pickup_area
"""

DAILY_TREND = f"""
WITH starts AS (
    SELECT area_id, ({STARTED_AT})::DATE AS trip_date, 1 AS trip
    FROM trip_telemetry JOIN community_areas ON pickup_community_area = area_id
),
calendar AS (
    SELECT unnest(generate_series(min(trip_date), max(trip_date), to_days(1)))::DATE AS trip_date
    FROM starts
),
series AS (
    SELECT area_id, trip_date, count(trip) AS trips
    FROM (FROM community_areas, calendar) LEFT JOIN starts USING (area_id, trip_date) GROUP BY ALL
)
SELECT *,
       if(row_number() OVER days >= 7, avg(trips) OVER (days ROWS 6 PRECEDING), NULL) AS mean_7d,
       trips - lag(trips, 7) OVER days AS week_change
FROM series WINDOW days AS (PARTITION BY area_id ORDER BY trip_date)
"""

SUSPECT_METERS = f"""
WITH taxis AS (
    SELECT company, taxi_id, count({number("trip_seconds")}) AS timed_rows,
           count(*) FILTER ({number("trip_seconds")} < 100) AS short_rows
    FROM bronze_trips WHERE {is_not_blank("company")} AND {is_not_blank("taxi_id")} GROUP BY ALL
)
SELECT company,
       row_number() OVER (
           PARTITION BY company ORDER BY short_rows / timed_rows DESC, timed_rows DESC, taxi_id
       )::INTEGER AS place,
       taxi_id, timed_rows, short_rows, short_rows / timed_rows AS short_share
FROM taxis WHERE timed_rows >= 20 AND short_rows >= 1 QUALIFY place <= 3
"""

SHIFTS = f"""
WITH {_TAXI_TRIPS_CTE},
gaps AS (
    SELECT *, epoch(started_at) - epoch(max(ended_at) OVER (
        PARTITION BY taxi_id ORDER BY started_at, ended_at, trip_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) AS gap
    FROM taxi_trips
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 7200) OVER taxi AS shift_no,
           count(*) FILTER (gap > 0) OVER taxi AS spell_no
    FROM gaps WINDOW taxi AS (PARTITION BY taxi_id ORDER BY started_at, ended_at, trip_id)
),
spells AS (
    SELECT taxi_id, shift_no, min(started_at) AS started_at, max(ended_at) AS ended_at,
           count(*) AS trips
    FROM numbered GROUP BY taxi_id, shift_no, spell_no
)
SELECT taxi_id, min(started_at) AS shift_start, max(ended_at) AS shift_end,
       sum(trips)::BIGINT AS trips, sum(epoch(ended_at) - epoch(started_at))::BIGINT AS busy_seconds
FROM spells GROUP BY taxi_id, shift_no
"""

OVERLAPPING_TRIPS = f"""
WITH {_TAXI_TRIPS_CTE}, lasting AS (FROM taxi_trips WHERE ended_at > started_at)
SELECT one.*, count(*) - 1 AS overlap_count
FROM lasting one JOIN lasting other
  ON one.taxi_id = other.taxi_id
 AND one.started_at < other.ended_at AND other.started_at < one.ended_at
GROUP BY ALL HAVING count(*) > 1
"""

WAITS_BY_AREA = f"""
WITH trips AS (
    SELECT DISTINCT taxi_id, {STARTED_AT} AS started_at, {ENDED_AT} AS ended_at, trip_id,
           pickup_community_area AS pickup_area, dropoff_community_area AS dropoff_area
    FROM trip_telemetry WHERE {is_not_blank("taxi_id")} AND ended_at >= started_at
),
waits AS (
    SELECT dropoff_area, epoch(lead(started_at) OVER taxi) - epoch(ended_at) AS secs,
           lead(pickup_area) OVER taxi AS next_area
    FROM trips WINDOW taxi AS (
        PARTITION BY taxi_id ORDER BY started_at, ended_at,
            trip_id NULLS FIRST, pickup_area NULLS FIRST, dropoff_area NULLS FIRST
    )
)
SELECT dropoff_area, count(*) AS waits, avg(secs) AS mean_wait_seconds,
       count(*) FILTER (next_area <> dropoff_area) AS moved_away
FROM waits WHERE secs BETWEEN 0 AND 7200 GROUP BY dropoff_area
"""

PEAK_CONCURRENCY = f"""
WITH trips AS MATERIALIZED (
    SELECT DISTINCT trip_id, {STARTED_AT} AS started_at, {ENDED_AT} AS ended_at
    FROM bronze_trips WHERE {is_not_blank("trip_id")} AND ended_at > started_at
),
instants AS (SELECT started_at AS instant, count(*) AS starts FROM trips GROUP BY ALL),
levels AS (
    SELECT instant, starts, count(*) AS under_way
    FROM instants JOIN trips ON started_at <= instant AND instant < ended_at GROUP BY ALL
)
SELECT instant::DATE AS trip_date, sum(starts)::BIGINT AS trips_started,
       max(under_way) AS peak_trips, first(instant ORDER BY under_way DESC, instant) AS peak_at
FROM levels GROUP BY ALL
"""

EXACT_DISTINCT_IDS = f"""
WITH periods AS (
    SELECT *, unnest(['day', 'month', 'all']) AS grain,
           unnest([ingestion_date, date_trunc('month', ingestion_date)::DATE]) AS period_start
    FROM bronze_trips
)
SELECT grain, period_start, count(*) AS row_count,
       count(DISTINCT {blank_to_null("trip_id")}) AS trips,
       count(DISTINCT {blank_to_null("taxi_id")}) AS taxis
FROM periods WHERE grain = 'all' OR period_start IS NOT NULL GROUP BY ALL
"""

DURATIONS_BY_AREA = f"""
SELECT {whole("pickup_community_area")} AS pickup_area, list({number("trip_seconds")}) AS durations
FROM bronze_trips WHERE {number("trip_seconds")} >= 0 GROUP BY ALL
"""

TRIP_ROUTES = f"""
SELECT pickup_census_tract AS pickup_tract, dropoff_census_tract AS dropoff_tract
FROM trip_telemetry WHERE {is_not_blank("pickup_tract")} AND {is_not_blank("dropoff_tract")}
"""

KNOWN_TRIP_IDS = f"""
SELECT trip_id, count(*) AS source_rows,
       EXISTS (FROM bronze_trips b WHERE b.trip_id = c.trip_id) AS known
FROM cleaned_trips c WHERE {is_not_blank("trip_id")} GROUP BY trip_id
"""
