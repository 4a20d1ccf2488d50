WITH ev AS (
  SELECT event_id AS id,
         CASE WHEN isfinite(value) AND abs(value) < 1e12 THEN CAST(value AS DECIMAL(18,6)) END AS measurement,
         ts AS date_time, event_type, user_id
  FROM events
),
r AS (SELECT CAST(date_time AS DATE) AS date, hour(date_time) * 60 + minute(date_time) AS mod, measurement FROM ev WHERE date_time IS NOT NULL),
cells AS (
  SELECT CAST(d.x AS DATE) AS date, s.range AS slot, CAST(coalesce(sum(r.measurement), 0) AS DECIMAL(28,6)) AS suma
  FROM generate_series(DATE '2024-01-22', DATE '2024-01-29', INTERVAL 1 DAY) AS d(x)
  CROSS JOIN range(288) AS s
  LEFT JOIN r ON r.date = CAST(d.x AS DATE) AND r.mod >= s.range * 5 AND r.mod < (s.range + 1) * 5
  GROUP BY d.x, s.range
)
SELECT date, list(printf('%02d:%02d:00', (slot * 5) // 60, (slot * 5) % 60) ORDER BY slot) AS hours,
       list(suma ORDER BY slot) AS "values"
FROM cells
GROUP BY date

