WITH wet AS (
  SELECT gauge_id, date_time AS t,
         epoch_us(date_time) - epoch_us(lag(date_time) OVER (PARTITION BY gauge_id ORDER BY date_time)) AS since_last
  FROM rain_readings
  WHERE measurement > 0 AND date_time IS NOT NULL
),
numbered AS (
  SELECT gauge_id, t,
         count(*) FILTER (since_last IS NULL OR since_last >= 21600000000)
           OVER (PARTITION BY gauge_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS n
  FROM wet
),
events AS (
  SELECT gauge_id, min(t) AS started_at, max(t) AS ended_at FROM numbered GROUP BY gauge_id, n
)
SELECT e.gauge_id, e.started_at, e.ended_at, sum(r.measurement) AS suma
FROM events e
JOIN rain_readings r
  ON r.gauge_id IS NOT DISTINCT FROM e.gauge_id AND r.date_time BETWEEN e.started_at AND e.ended_at
GROUP BY ALL
