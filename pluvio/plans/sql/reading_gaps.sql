WITH g AS (
  SELECT gauge_id FROM rain_gauges
  WHERE installed_on <= DATE '2025-04-01' AND (retired_on IS NULL OR retired_on >= DATE '2025-03-03')
),
r AS (
  SELECT r.gauge_id, r.date_time AS t
  FROM rain_readings r JOIN g ON g.gauge_id = r.gauge_id
  WHERE r.date_time >= TIMESTAMP '2025-03-03 00:00:00' AND r.date_time < TIMESTAMP '2025-04-02 00:00:00'
),
pts AS (
  SELECT gauge_id, t FROM r
  UNION ALL SELECT gauge_id, TIMESTAMP '2025-03-03 00:00:00' FROM g
  UNION ALL SELECT gauge_id, TIMESTAMP '2025-04-02 00:00:00' FROM g
),
gaps AS (
  SELECT gauge_id, lag(t) OVER (PARTITION BY gauge_id ORDER BY t) AS gap_start, t AS gap_end
  FROM pts
),
ranked AS (
  SELECT gauge_id, gap_start, gap_end, epoch_us(gap_end) - epoch_us(gap_start) AS gap_micros,
         row_number() OVER (PARTITION BY gauge_id ORDER BY epoch_us(gap_end) - epoch_us(gap_start) DESC, gap_start) AS k
  FROM gaps WHERE gap_start IS NOT NULL
)
SELECT x.gauge_id, (SELECT count(*) FROM r WHERE r.gauge_id = x.gauge_id) AS readings,
       x.gap_start, x.gap_end, x.gap_micros
FROM ranked x
WHERE k = 1
