SELECT id, gauge_id, measurement, date, time, date_time,
       count(*) AS copies, count(DISTINCT received_at) AS arrivals,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM rain_readings
GROUP BY id, gauge_id, measurement, date, time, date_time
HAVING count(*) > 1
