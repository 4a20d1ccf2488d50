WITH totals AS (
  SELECT DISTINCT gauge_id, date_time,
         sum(coalesce(measurement, 0)) OVER (PARTITION BY gauge_id ORDER BY date_time
           RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW) AS suma
  FROM rain_readings WHERE date_time IS NOT NULL
),
high AS (
  SELECT *, lag(date_time) OVER (PARTITION BY gauge_id ORDER BY date_time) AS before FROM totals WHERE suma >= 10
)
SELECT gauge_id, date_time AS started_at, suma FROM high
WHERE before IS NULL OR before < date_time - INTERVAL 1 HOUR
