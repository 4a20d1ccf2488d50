WITH named AS (
  SELECT gauge_id FROM rain_readings WHERE gauge_id IS NOT NULL
  UNION
  SELECT gauge_id FROM report_requests WHERE gauge_id IS NOT NULL
)
SELECT n.gauge_id,
       (SELECT count(*) FROM rain_readings r WHERE r.gauge_id = n.gauge_id) AS readings,
       (SELECT count(*) FROM report_requests q WHERE q.gauge_id = n.gauge_id) AS requests,
       (SELECT min(date_time) FROM rain_readings r WHERE r.gauge_id = n.gauge_id) AS first_date_time,
       (SELECT max(date_time) FROM rain_readings r WHERE r.gauge_id = n.gauge_id) AS last_date_time
FROM named n
WHERE n.gauge_id NOT IN (SELECT gauge_id FROM rain_gauges)
