SELECT g.gauge_id,
       (SELECT max(r.date_time) FROM rain_readings r
         WHERE r.gauge_id = g.gauge_id AND r.date_time <= TIMESTAMP '2025-03-30 14:37:30' - INTERVAL 24 HOUR) AS last_seen
FROM rain_gauges g
WHERE g.installed_on <= DATE '2025-03-30'
  AND (g.retired_on IS NULL OR g.retired_on >= DATE '2025-03-30')
  AND NOT EXISTS (
    SELECT 1 FROM rain_readings r
    WHERE r.gauge_id = g.gauge_id
      AND r.date_time >= TIMESTAMP '2025-03-30 14:37:30' - INTERVAL 24 HOUR
      AND r.date_time <= TIMESTAMP '2025-03-30 14:37:30')
