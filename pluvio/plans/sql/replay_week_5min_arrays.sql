WITH rq AS (
  SELECT q.request_id, q.requested_at, q.gauge_id,
         timezone(coalesce(g.time_zone, 'Europe/Warsaw'), q.requested_at) AS as_of,
         lower(regexp_replace(regexp_replace(q.route, '\?.*$', ''), '/$', '')) AS path
  FROM report_requests q
  LEFT JOIN rain_gauges g ON g.gauge_id = q.gauge_id
),
slots AS (SELECT 0 AS slot UNION ALL SELECT range FROM range(12, 288)),
c AS (
  SELECT request_id, requested_at, gauge_id, CAST(as_of AS DATE) - CAST(7 - d AS INTEGER) AS date, slots.slot
  FROM rq, range(8) AS t(d), slots
  WHERE path = '/lastweekarrays5min'
),
r AS (
  SELECT gauge_id, date, received_at,
         TRY_CAST(substr(time, 1, 2) AS INTEGER) * 60 + TRY_CAST(substr(time, 4, 2) AS INTEGER) AS mod, measurement
  FROM rain_readings
  WHERE regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?')
),
hits AS (
  SELECT c.request_id, c.date, c.slot, sum(r.measurement) AS s
  FROM c
  JOIN r ON r.date = c.date AND r.mod >= c.slot * 5 AND r.mod < (c.slot + 1) * 5 AND r.received_at <= c.requested_at
        AND (c.gauge_id IS NULL OR r.gauge_id = c.gauge_id)
  GROUP BY c.request_id, c.date, c.slot
),
s AS (
  SELECT c.request_id, c.date, c.slot,
         CASE WHEN c.slot = 287 THEN CAST(0 AS DECIMAL(28,6)) ELSE CAST(coalesce(h.s, 0) AS DECIMAL(28,6)) END AS suma
  FROM c
  LEFT JOIN hits h ON h.request_id = c.request_id AND h.date = c.date AND h.slot = c.slot
)
SELECT request_id, date, list(printf('%02d:%02d:00', (slot * 5) // 60, (slot * 5) % 60) ORDER BY slot) AS hours,
       list(suma ORDER BY slot) AS "values"
FROM s
GROUP BY request_id, date
