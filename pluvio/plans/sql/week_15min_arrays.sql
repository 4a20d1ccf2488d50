WITH r AS (
  SELECT date, TRY_CAST(substr(time, 1, 2) AS INTEGER) * 60 + TRY_CAST(substr(time, 4, 2) AS INTEGER) AS mod, measurement
  FROM rain_readings
  WHERE regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?')
),
cells AS (
  SELECT CAST(d.x AS DATE) AS date, s.k AS slot,
         CASE WHEN s.k = -1 THEN CAST(0 AS DECIMAL(28,6))
              ELSE CAST(coalesce(sum(r.measurement), 0) AS DECIMAL(28,6)) END AS suma
  FROM generate_series(DATE '2025-03-23', DATE '2025-03-30', INTERVAL 1 DAY) AS d(x)
  CROSS JOIN (SELECT range AS k FROM range(96)) AS s(k)
  LEFT JOIN r ON r.date = CAST(d.x AS DATE) AND r.mod >= s.k * 15 AND r.mod < (s.k + 1) * 15
  GROUP BY d.x, s.k
)
SELECT date, list(printf('%02d:%02d:00', (slot * 15) // 60, (slot * 15) % 60) ORDER BY slot) AS hours,
       list(suma ORDER BY slot) AS "values"
FROM cells
GROUP BY date
ORDER BY date DESC
