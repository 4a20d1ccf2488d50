WITH totals AS (
  SELECT DISTINCT gauge_id, date_time,
         sum(coalesce(measurement, 0)) OVER (PARTITION BY gauge_id ORDER BY date_time
           RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW) AS suma
  FROM rain_readings WHERE date_time IS NOT NULL
),
high AS (
  SELECT *, lag(date_time) OVER (PARTITION BY gauge_id ORDER BY date_time) AS before FROM totals WHERE suma >= 10
),
alerts AS (
  SELECT gauge_id, date_time AS started_at, suma FROM high
  WHERE before IS NULL OR before < date_time - INTERVAL 1 HOUR
),
received AS (
  SELECT a.gauge_id, a.started_at, a.suma, r.received_at,
         sum(coalesce(r.measurement, 0)) OVER (PARTITION BY a.gauge_id, a.started_at ORDER BY r.received_at) AS known
  FROM alerts a JOIN rain_readings r
    ON r.gauge_id IS NOT DISTINCT FROM a.gauge_id AND r.date_time BETWEEN a.started_at - INTERVAL 1 HOUR AND a.started_at
),
raised AS (
  SELECT gauge_id, started_at, suma, min(received_at) AS raised_at FROM received WHERE known >= 10 GROUP BY ALL
)
SELECT r.gauge_id, started_at, suma, raised_at,
       (epoch_us(raised_at) - epoch_us(timezone(coalesce(g.time_zone, 'Europe/Warsaw'), started_at))) / 1000000.0::DOUBLE AS delay
FROM raised r LEFT JOIN rain_gauges g ON g.gauge_id = r.gauge_id
