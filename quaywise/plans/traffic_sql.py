"""SQL (DuckDB dialect) for the bike-share queries, over table ``trips``."""

STATION_TRAFFIC = """
WITH dep AS (SELECT from_station_id AS station_id, count(*) AS num_departures
             FROM trips GROUP BY 1),
     arr AS (SELECT to_station_id AS station_id, count(*) AS num_arrivals
             FROM trips GROUP BY 1),
     names AS (SELECT DISTINCT from_station_id AS station_id, from_station_name AS station_name
               FROM trips)
SELECT n.station_id, n.station_name, CAST(d.num_departures AS BIGINT) AS num_departures,
       CAST(a.num_arrivals AS BIGINT) AS num_arrivals
FROM names n JOIN dep d ON n.station_id = d.station_id JOIN arr a ON n.station_id = a.station_id
"""

TRIPS_CONSTRAINT_CHECK = """
SELECT DISTINCT trip_id, rule FROM (
  SELECT trip_id, 'duplicate_key' AS rule FROM trips GROUP BY trip_id HAVING count(*) > 1
  UNION ALL SELECT trip_id, 'from_station_name_length' FROM trips
    WHERE length(from_station_name) > 100
  UNION ALL SELECT trip_id, 'to_station_name_length' FROM trips WHERE length(to_station_name) > 100
  UNION ALL SELECT trip_id, 'usertype_length' FROM trips WHERE length(usertype) > 20
  UNION ALL SELECT trip_id, 'gender_length' FROM trips WHERE length(gender) > 6
  UNION ALL SELECT trip_id, 'not_null' FROM trips
    WHERE trip_id IS NULL OR start_time IS NULL OR end_time IS NULL OR bikeid IS NULL
       OR tripduration IS NULL OR from_station_id IS NULL OR from_station_name IS NULL
       OR to_station_id IS NULL OR to_station_name IS NULL
) t
"""

TRIPS_ALL = "SELECT * FROM trips"

STATION_DAILY_BALANCE = """
WITH once AS (
  SELECT DISTINCT trip_id, from_station_id, start_time, to_station_id, end_time FROM trips),
events AS (
  SELECT from_station_id AS station_id, CAST(start_time AS DATE) AS day, 1 AS d, 0 AS a FROM once
  UNION ALL SELECT to_station_id, CAST(end_time AS DATE), 0, 1 FROM once),
days AS (
  SELECT station_id, day, CAST(sum(d) AS BIGINT) AS departures, CAST(sum(a) AS BIGINT) AS arrivals
  FROM events GROUP BY 1, 2)
SELECT station_id, day, departures, arrivals, arrivals - departures AS net_change,
       CAST(sum(arrivals - departures) OVER (PARTITION BY station_id ORDER BY day) AS BIGINT) AS running_balance
FROM days
"""
