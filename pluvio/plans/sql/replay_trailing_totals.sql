WITH rq AS (
  SELECT q.request_id, q.requested_at, q.gauge_id,
         timezone(coalesce(g.time_zone, 'Europe/Warsaw'), q.requested_at) AS as_of,
         lower(regexp_replace(regexp_replace(q.route, '\?.*$', ''), '/$', '')) AS path
  FROM report_requests q
  LEFT JOIN rain_gauges g ON g.gauge_id = q.gauge_id
),
req AS (
  SELECT request_id, requested_at, gauge_id, as_of,
         CAST(CASE path WHEN '/lasthour' THEN 60 WHEN '/last10minutes' THEN 10 END AS INTEGER) AS span_minutes
  FROM rq
  WHERE path IN ('/lasthour', '/last10minutes')
)
,
hits AS (
  SELECT q.request_id, sum(r.measurement) AS s
  FROM req q
  JOIN rain_readings r
    ON r.received_at <= q.requested_at
   AND (q.gauge_id IS NULL OR r.gauge_id = q.gauge_id)
   AND r.date_time >= q.as_of - q.span_minutes * INTERVAL 1 MINUTE
  GROUP BY q.request_id
)
SELECT q.request_id, q.span_minutes, q.as_of, CAST(coalesce(h.s, 0) AS DECIMAL(28,6)) AS suma
FROM req q
LEFT JOIN hits h ON h.request_id = q.request_id
