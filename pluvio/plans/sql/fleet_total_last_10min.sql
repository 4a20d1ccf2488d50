WITH keys AS (SELECT gauge_id FROM rain_gauges UNION SELECT gauge_id FROM rain_readings)
SELECT k.gauge_id, CAST(coalesce(sum(r.measurement), 0) AS DECIMAL(28,6)) AS suma
FROM keys k
LEFT JOIN rain_readings r
  ON r.gauge_id IS NOT DISTINCT FROM k.gauge_id AND r.date_time >= TIMESTAMP '2025-03-30 14:37:30' - INTERVAL 10 MINUTE
GROUP BY k.gauge_id
