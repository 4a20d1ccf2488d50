SELECT id, gauge_id, measurement, date, time, date_time, received_at FROM rain_readings
