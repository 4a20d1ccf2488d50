WITH keys AS (SELECT gauge_id FROM rain_gauges UNION SELECT gauge_id FROM rain_readings),
r AS (
  SELECT gauge_id, date, TRY_CAST(substr(time, 1, 2) AS INTEGER) * 60 + TRY_CAST(substr(time, 4, 2) AS INTEGER) AS mod, measurement
  FROM rain_readings
  WHERE regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?')
),
cells AS (
  SELECT k.gauge_id, CAST(d.x AS DATE) AS date, s.range AS slot, CAST(coalesce(sum(r.measurement), 0) AS DECIMAL(28,6)) AS suma
  FROM keys k
  CROSS JOIN generate_series(DATE '2025-03-23', DATE '2025-03-30', INTERVAL 1 DAY) AS d(x)
  CROSS JOIN range(96) AS s
  LEFT JOIN r ON r.gauge_id IS NOT DISTINCT FROM k.gauge_id AND r.date = CAST(d.x AS DATE)
             AND r.mod >= s.range * 15 AND r.mod < (s.range + 1) * 15
  GROUP BY k.gauge_id, d.x, s.range
)
SELECT gauge_id, date, list(printf('%02d:%02d:00', (slot * 15) // 60, (slot * 15) % 60) ORDER BY slot) AS hours,
       list(suma ORDER BY slot) AS "values"
FROM cells
GROUP BY gauge_id, date
