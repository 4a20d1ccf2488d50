SELECT CAST(k AS INTEGER) AS i, s.ts AS bucket_start, strftime(s.ts, '%H:%M:%S') AS hour,
       CAST(coalesce(sum(r.measurement), 0) AS DECIMAL(28,6)) AS suma
FROM (SELECT k, TIMESTAMP '2025-03-29 00:00:00' + k * INTERVAL 60 MINUTE AS ts FROM range(72) t(k)) s
LEFT JOIN rain_readings r ON r.date_time >= s.ts AND r.date_time < s.ts + INTERVAL 60 MINUTE
GROUP BY k, s.ts
