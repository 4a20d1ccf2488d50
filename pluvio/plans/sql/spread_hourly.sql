WITH times AS (
  SELECT gauge_id, epoch_us(date_time) AS t, coalesce(sum(measurement), 0)::DOUBLE AS rain
  FROM rain_readings
  WHERE gauge_id IS NOT NULL
    AND date_time >= TIMESTAMP '2025-03-03 00:00:00' AND date_time < TIMESTAMP '2025-04-02 00:00:00'
  GROUP BY ALL
),
spans AS (
  SELECT *, lag(t) OVER (PARTITION BY gauge_id ORDER BY t) AS p FROM times
),
hours AS (
  SELECT gauge_id, unnest(range(min(t) // 3600000000, max(t) // 3600000000 + 1)) AS h FROM times GROUP BY gauge_id
),
shares AS (
  SELECT h.gauge_id, h.h,
         sum(CASE WHEN s.p IS NULL THEN s.rain
                  ELSE s.rain * (least(s.t, (h.h + 1) * 3600000000) - greatest(s.p, h.h * 3600000000)) / (s.t - s.p) END) AS rain
  FROM hours h
  LEFT JOIN spans s
    ON s.gauge_id = h.gauge_id
   AND ((s.p IS NULL AND s.t // 3600000000 = h.h) OR (s.p < (h.h + 1) * 3600000000 AND s.t > h.h * 3600000000))
  GROUP BY ALL
)
SELECT gauge_id, make_timestamp(h * 3600000000) AS hour_start,
       CASE WHEN abs(coalesce(rain, 0)) <= 1e-9 THEN 0 ELSE rain END AS rain_mm
FROM shares
