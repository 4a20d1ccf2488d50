WITH ev AS (
  SELECT event_id AS id,
         CASE WHEN isfinite(value) AND abs(value) < 1e12 THEN CAST(value AS DECIMAL(18,6)) END AS measurement,
         ts AS date_time, event_type, user_id
  FROM events
),
keys AS (SELECT DISTINCT event_type FROM events)
SELECT k.event_type, CAST(coalesce(sum(e.measurement), 0) AS DECIMAL(28,6)) AS suma
FROM keys k
LEFT JOIN ev e ON e.event_type IS NOT DISTINCT FROM k.event_type AND e.date_time >= TIMESTAMP '2024-01-29 13:37:30'
GROUP BY k.event_type
