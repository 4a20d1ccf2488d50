WITH r AS (
  SELECT date, TRY_CAST(substr(time, 1, 2) AS INTEGER) * 60 + TRY_CAST(substr(time, 4, 2) AS INTEGER) AS mod, measurement
  FROM rain_readings
  WHERE regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?')
)
SELECT CAST(d.x AS DATE) AS date, CAST(s.k AS INTEGER) AS slot, printf('%02d:%02d:00', (s.k * 30) // 60, (s.k * 30) % 60) AS hour,
       CAST(coalesce(sum(r.measurement), 0) AS DECIMAL(28,6)) AS suma
FROM generate_series(DATE '2025-03-23', DATE '2025-03-30', INTERVAL 1 DAY) AS d(x)
CROSS JOIN range(48) AS s(k)
LEFT JOIN r ON r.date = CAST(d.x AS DATE) AND r.mod >= s.k * 30 AND r.mod < (s.k + 1) * 30
GROUP BY d.x, s.k
