WITH delays AS (
  SELECT r.gauge_id,
         epoch_us(r.received_at) - epoch_us(timezone(coalesce(g.time_zone, 'Europe/Warsaw'), r.date_time)) AS delay
  FROM rain_readings r LEFT JOIN rain_gauges g ON g.gauge_id = r.gauge_id
  WHERE r.date_time IS NOT NULL
),
ranked AS (
  SELECT gauge_id, delay, count(*) OVER (PARTITION BY gauge_id) AS readings,
         count(*) OVER (PARTITION BY gauge_id ORDER BY delay) AS reached
  FROM delays
)
SELECT gauge_id, any_value(readings) AS readings,
       min(delay) FILTER (100 * reached >= 50 * readings) / 1000000.0::DOUBLE AS p50,
       min(delay) FILTER (100 * reached >= 95 * readings) / 1000000.0::DOUBLE AS p95,
       min(delay) FILTER (100 * reached >= 99 * readings) / 1000000.0::DOUBLE AS p99
FROM ranked GROUP BY gauge_id
