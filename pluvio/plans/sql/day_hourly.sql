SELECT s.ts AS date_time, strftime(s.ts, '%H:%M:%S') AS hour,
       CAST(coalesce(sum(r.measurement), 0) AS DECIMAL(28,6)) AS suma
FROM generate_series(TIMESTAMP '2025-03-29 15:00:00', TIMESTAMP '2025-03-30 14:00:00', INTERVAL 1 HOUR) AS s(ts)
LEFT JOIN rain_readings r ON r.date_time >= s.ts AND r.date_time < s.ts + INTERVAL 1 HOUR
GROUP BY s.ts
ORDER BY s.ts
