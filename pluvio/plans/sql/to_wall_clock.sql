SELECT q.request_id, coalesce(g.time_zone, 'Europe/Warsaw') AS time_zone,
       timezone(coalesce(g.time_zone, 'Europe/Warsaw'), q.requested_at) AS local_time
FROM report_requests q
LEFT JOIN rain_gauges g ON g.gauge_id = q.gauge_id
