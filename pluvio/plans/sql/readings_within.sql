SELECT id, gauge_id, measurement, date, time, date_time, received_at
FROM rain_readings
WHERE date_time >= TIMESTAMP '2025-03-29 14:37:00' AND date_time < TIMESTAMP '2025-03-30 14:37:00'
