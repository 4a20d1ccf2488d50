SELECT id, gauge_id, measurement, date, time, date_time, received_at
FROM rain_readings
WHERE date_time >= TIMESTAMP '2025-03-30 13:37:30'
