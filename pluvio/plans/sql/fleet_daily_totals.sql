WITH keys AS (SELECT gauge_id FROM rain_gauges UNION SELECT gauge_id FROM rain_readings)
SELECT k.gauge_id, CAST(d.x AS DATE) AS day, CAST(coalesce(sum(r.measurement), 0) AS DECIMAL(28,6)) AS suma
FROM keys k
CROSS JOIN generate_series(DATE '2025-03-03', DATE '2025-04-01', INTERVAL 1 DAY) AS d(x)
LEFT JOIN rain_readings r ON r.gauge_id IS NOT DISTINCT FROM k.gauge_id AND CAST(r.date_time AS DATE) = CAST(d.x AS DATE)
GROUP BY k.gauge_id, d.x
