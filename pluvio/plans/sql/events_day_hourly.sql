WITH ev AS (
  SELECT event_id AS id,
         CASE WHEN isfinite(value) AND abs(value) < 1e12 THEN CAST(value AS DECIMAL(18,6)) END AS measurement,
         ts AS date_time, event_type, user_id
  FROM events
)
SELECT s.ts AS date_time, strftime(s.ts, '%H:%M:%S') AS hour, CAST(coalesce(sum(e.measurement), 0) AS DECIMAL(28,6)) AS suma
FROM generate_series(TIMESTAMP '2024-01-28 15:00:00', TIMESTAMP '2024-01-29 14:00:00', INTERVAL 1 HOUR) AS s(ts)
LEFT JOIN ev e ON e.date_time >= s.ts AND e.date_time < s.ts + INTERVAL 1 HOUR
GROUP BY s.ts
ORDER BY s.ts
