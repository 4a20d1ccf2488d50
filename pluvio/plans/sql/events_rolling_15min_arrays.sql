WITH ev AS (
  SELECT event_id AS id,
         CASE WHEN isfinite(value) AND abs(value) < 1e12 THEN CAST(value AS DECIMAL(18,6)) END AS measurement,
         ts AS date_time, event_type, user_id
  FROM events
),
buckets AS (
  SELECT s.ts, CAST(coalesce(sum(e.measurement), 0) AS DECIMAL(28,6)) AS suma
  FROM generate_series(TIMESTAMP '2024-01-28 14:37:00', TIMESTAMP '2024-01-29 14:37:00', INTERVAL 15 MINUTE) AS s(ts)
  LEFT JOIN ev e ON date_trunc('minute', e.date_time) >= s.ts AND date_trunc('minute', e.date_time) < s.ts + INTERVAL 15 MINUTE
  GROUP BY s.ts
)
SELECT CAST(0 AS DOUBLE) AS temp, list(strftime(ts, '%H:%M:%S') ORDER BY ts) AS hours, list(suma ORDER BY ts) AS "values"
FROM buckets
