WITH buckets AS (
  SELECT s.ts, CAST(coalesce(sum(r.measurement), 0) AS DECIMAL(28,6)) AS suma
  FROM generate_series(TIMESTAMP '2025-03-30 09:00:00', TIMESTAMP '2025-03-30 14:00:00', INTERVAL 15 MINUTE) AS s(ts)
  LEFT JOIN rain_readings r
    ON date_trunc('minute', r.date_time) >= s.ts AND date_trunc('minute', r.date_time) < s.ts + INTERVAL 15 MINUTE
  GROUP BY s.ts
)
SELECT CAST(0 AS DOUBLE) AS temp, list(strftime(ts, '%H:%M:%S') ORDER BY ts) AS hours, list(suma ORDER BY ts) AS "values"
FROM buckets
