WITH keys AS (SELECT gauge_id FROM rain_gauges UNION SELECT gauge_id FROM rain_readings),
buckets AS (
  SELECT k.gauge_id, s.ts, CAST(coalesce(sum(r.measurement), 0) AS DECIMAL(28,6)) AS suma
  FROM keys k
  CROSS JOIN generate_series(TIMESTAMP '2025-03-29 15:00:00', TIMESTAMP '2025-03-30 14:00:00', INTERVAL 1 HOUR) AS s(ts)
  LEFT JOIN rain_readings r
    ON r.gauge_id IS NOT DISTINCT FROM k.gauge_id AND r.date_time >= s.ts AND r.date_time < s.ts + INTERVAL 1 HOUR
  GROUP BY k.gauge_id, s.ts
)
SELECT gauge_id, CAST(0 AS DOUBLE) AS temp, list(strftime(ts, '%H:%M:%S') ORDER BY ts) AS hours, list(suma ORDER BY ts) AS "values"
FROM buckets
GROUP BY gauge_id
