WITH windows AS (
  SELECT gauge_id, 5 AS minutes, measurement, date_time,
         sum(measurement) OVER (PARTITION BY gauge_id ORDER BY date_time
           RANGE BETWEEN CURRENT ROW AND INTERVAL '299999999 microseconds' FOLLOWING) AS suma
  FROM rain_readings WHERE date_time IS NOT NULL
  UNION ALL
  SELECT gauge_id, 10 AS minutes, measurement, date_time,
         sum(measurement) OVER (PARTITION BY gauge_id ORDER BY date_time
           RANGE BETWEEN CURRENT ROW AND INTERVAL '599999999 microseconds' FOLLOWING) AS suma
  FROM rain_readings WHERE date_time IS NOT NULL
  UNION ALL
  SELECT gauge_id, 15 AS minutes, measurement, date_time,
         sum(measurement) OVER (PARTITION BY gauge_id ORDER BY date_time
           RANGE BETWEEN CURRENT ROW AND INTERVAL '899999999 microseconds' FOLLOWING) AS suma
  FROM rain_readings WHERE date_time IS NOT NULL
  UNION ALL
  SELECT gauge_id, 60 AS minutes, measurement, date_time,
         sum(measurement) OVER (PARTITION BY gauge_id ORDER BY date_time
           RANGE BETWEEN CURRENT ROW AND INTERVAL '3599999999 microseconds' FOLLOWING) AS suma
  FROM rain_readings WHERE date_time IS NOT NULL
  UNION ALL
  SELECT gauge_id, 1440 AS minutes, measurement, date_time,
         sum(measurement) OVER (PARTITION BY gauge_id ORDER BY date_time
           RANGE BETWEEN CURRENT ROW AND INTERVAL '86399999999 microseconds' FOLLOWING) AS suma
  FROM rain_readings WHERE date_time IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY gauge_id, minutes ORDER BY suma DESC, date_time) AS k
  FROM windows WHERE measurement > 0
)
SELECT gauge_id, minutes, suma, date_time AS started_at FROM ranked WHERE k = 1
