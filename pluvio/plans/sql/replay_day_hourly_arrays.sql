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
  WHERE path = '/lastdayarrays'
),
hits AS (
  SELECT c.request_id, c.start, sum(r.measurement) AS s
  FROM cells c
  JOIN rain_readings r
    ON r.date_time >= c.start AND r.date_time < c.start + INTERVAL 1 HOUR
   AND r.received_at <= c.requested_at
   AND (c.gauge_id IS NULL OR r.gauge_id = c.gauge_id)
  GROUP BY c.request_id, c.start
),
s AS (
  SELECT c.request_id, c.start, CAST(coalesce(h.s, 0) AS DECIMAL(28,6)) AS suma
  FROM cells c
  LEFT JOIN hits h ON h.request_id = c.request_id AND h.start = c.start
)
SELECT request_id, CAST(0 AS DOUBLE) AS temp, list(strftime(start, '%H:%M:%S') ORDER BY start) AS hours,
       list(suma ORDER BY start) AS "values"
FROM s
GROUP BY request_id
