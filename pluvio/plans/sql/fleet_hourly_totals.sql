WITH keys AS (SELECT gauge_id FROM rain_gauges UNION SELECT gauge_id FROM rain_readings)
SELECT k.gauge_id, s.ts AS hour_start, CAST(coalesce(sum(r.measurement), 0) AS DECIMAL(28,6)) AS suma
FROM keys k
CROSS JOIN generate_series(TIMESTAMP '2025-03-03 00:00:00', TIMESTAMP '2025-04-01 23:00:00', INTERVAL 1 HOUR) AS s(ts)
LEFT JOIN rain_readings r ON r.gauge_id IS NOT DISTINCT FROM k.gauge_id AND r.date_time >= s.ts AND r.date_time < s.ts + INTERVAL 1 HOUR
GROUP BY k.gauge_id, s.ts
