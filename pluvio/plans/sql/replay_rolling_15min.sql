WITH rq AS (
  SELECT q.request_id, q.requested_at, q.gauge_id,
         timezone(coalesce(g.time_zone, 'Europe/Warsaw'), q.requested_at) AS as_of,
         lower(regexp_replace(regexp_replace(q.route, '\?.*$', ''), '/$', '')) AS path
  FROM report_requests q
  LEFT JOIN rain_gauges g ON g.gauge_id = q.gauge_id
),
b AS (
  SELECT request_id, requested_at, gauge_id, as_of, k,
         date_trunc('minute', as_of) - INTERVAL 24 HOUR + k * INTERVAL 15 MINUTE AS start
  FROM rq, range(97) AS t(k)
  WHERE path = '/interval15min'
),
hits AS (
  SELECT b.request_id, b.k, sum(r.measurement) AS s
  FROM b
  JOIN rain_readings r
    ON date_trunc('minute', r.date_time) >= b.start AND date_trunc('minute', r.date_time) < b.start + INTERVAL 15 MINUTE
   AND r.received_at <= b.requested_at
   AND (b.gauge_id IS NULL OR r.gauge_id = b.gauge_id)
  GROUP BY b.request_id, b.k
),
s AS (
  SELECT b.request_id, b.as_of, b.k, b.start, CAST(coalesce(h.s, 0) AS DECIMAL(28,6)) AS suma
  FROM b
  LEFT JOIN hits h ON h.request_id = b.request_id AND h.k = b.k
)
SELECT request_id, as_of, list(strftime(start, '%H:%M:%S') ORDER BY k) AS hours, list(suma ORDER BY k) AS "values"
FROM s
GROUP BY request_id, as_of
