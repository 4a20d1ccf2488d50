WITH folded AS (
  SELECT translate(trim(gauge_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded, min(gauge_id) AS gauge_id
  FROM rain_gauges GROUP BY 1 HAVING count(*) = 1
),
resolved AS (
  SELECT r.* REPLACE (coalesce(g.gauge_id, f.gauge_id, r.gauge_id) AS gauge_id)
  FROM rain_readings r
  LEFT JOIN rain_gauges g ON g.gauge_id = r.gauge_id
  LEFT JOIN folded f
    ON f.folded = translate(trim(r.gauge_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
),
merged AS (
  SELECT id, gauge_id, measurement, date, time, date_time, min(received_at) AS received_at, count(*) AS copies
  FROM resolved GROUP BY ALL
)
SELECT m.*,
       CASE WHEN g.gauge_id IS NULL THEN 'unknown_gauge'
            WHEN m.date_time IS NULL THEN 'no_time'
            WHEN m.date_time::DATE < g.installed_on OR m.date_time::DATE > g.retired_on THEN 'out_of_service'
            WHEN m.date_time > timezone(g.time_zone, m.received_at) + INTERVAL 1 HOUR THEN 'future' END AS problem
FROM merged m LEFT JOIN rain_gauges g ON g.gauge_id = m.gauge_id
