WITH known AS (
  SELECT gauge_id, date_trunc('hour', date_time) AS hour_start, received_at,
         sum(coalesce(measurement, 0)) OVER (PARTITION BY gauge_id, date_trunc('hour', date_time)
           ORDER BY received_at RANGE UNBOUNDED PRECEDING) AS suma
  FROM rain_readings WHERE date_time IS NOT NULL
),
arrivals AS (
  SELECT *, lag(suma) OVER (PARTITION BY gauge_id, hour_start ORDER BY received_at) AS before
  FROM (SELECT DISTINCT * FROM known)
)
SELECT gauge_id, hour_start, received_at AS known_from,
       lead(received_at) OVER (PARTITION BY gauge_id, hour_start ORDER BY received_at) AS known_until, suma
FROM arrivals
WHERE suma IS DISTINCT FROM before
