SELECT CAST(coalesce(sum(measurement), 0) AS DECIMAL(28,6)) AS suma
FROM rain_readings
WHERE date_time >= TIMESTAMP '2025-03-30 14:37:30' - INTERVAL 10 MINUTE
