WITH rq AS (
  SELECT q.request_id, q.requested_at, q.gauge_id,
         timezone(coalesce(g.time_zone, 'Europe/Warsaw'), q.requested_at) AS as_of,
         lower(regexp_replace(regexp_replace(q.route, '\?.*$', ''), '/$', '')) AS path
  FROM report_requests q
  LEFT JOIN rain_gauges g ON g.gauge_id = q.gauge_id
),
cells AS (
  SELECT request_id, requested_at, gauge_id, date_trunc('hour', as_of) - INTERVAL 23 HOUR + k * INTERVAL 1 HOUR AS start
  FROM rq, range(24) AS t(k)
  WHERE path = '/lastday'
),
hits AS (
  SELECT c.request_id, c.start,
         sum(r.measurement) FILTER (WHERE r.received_at <= c.requested_at) AS a,
         sum(r.measurement) AS n
  FROM cells c
  JOIN rain_readings r
    ON r.date_time >= c.start AND r.date_time < c.start + INTERVAL 1 HOUR
   AND (c.gauge_id IS NULL OR r.gauge_id = c.gauge_id)
  GROUP BY c.request_id, c.start
),
sums AS (
  SELECT c.request_id, c.start,
         CAST(coalesce(h.a, 0) AS DECIMAL(28,6)) AS answered,
         CAST(coalesce(h.n, 0) AS DECIMAL(28,6)) AS current
  FROM cells c
  LEFT JOIN hits h ON h.request_id = c.request_id AND h.start = c.start
)
SELECT request_id, start AS date_time, answered, current, CAST(current - answered AS DECIMAL(28,6)) AS missed
FROM sums
WHERE current <> answered
