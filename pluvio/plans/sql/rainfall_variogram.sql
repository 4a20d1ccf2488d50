WITH placed AS (
  SELECT gauge_id, latitude AS lat, longitude AS lon, time_zone
  FROM rain_gauges WHERE latitude IS NOT NULL AND longitude IS NOT NULL
),
distances AS (
  SELECT a.gauge_id, b.gauge_id AS neighbour,
         2 * 6371 * asin(sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))) AS km
  FROM placed a JOIN placed b ON a.gauge_id <> b.gauge_id
),
totals AS (
  SELECT gauge_id, date_time::DATE AS day, sum(measurement) AS suma
  FROM rain_readings
  WHERE measurement IS NOT NULL
    AND date_time >= TIMESTAMP '2025-03-03 00:00:00' AND date_time < TIMESTAMP '2025-04-02 00:00:00'
  GROUP BY ALL
)
SELECT (floor(d.km / 25) * 25)::INT AS distance_km, count(*) AS pairs,
       pow(avg(sqrt(abs(a.suma - b.suma)::DOUBLE)), 4) / (2 * (0.457 + 0.494 / count(*))) AS semivariance
FROM distances d
JOIN totals a ON a.gauge_id = d.gauge_id
JOIN totals b ON b.gauge_id = d.neighbour AND b.day = a.day
WHERE d.gauge_id < d.neighbour AND d.km < 300
GROUP BY 1
