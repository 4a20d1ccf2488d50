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
neighbours AS (
  SELECT gauge_id, neighbour FROM distances
  QUALIFY row_number() OVER (PARTITION BY gauge_id ORDER BY round(km, 6), neighbour) <= 5
),

timed AS (
  SELECT r.gauge_id, timezone(p.time_zone, r.date_time) AS instant, r.date_time, r.measurement
  FROM rain_readings r JOIN placed p ON p.gauge_id = r.gauge_id
  WHERE r.date_time IS NOT NULL AND r.measurement IS NOT NULL
),
asked AS (
  SELECT DISTINCT gauge_id, date_time, instant FROM timed WHERE measurement >= 10
),
sums AS (
  SELECT a.gauge_id, a.date_time, n.neighbour, sum(t.measurement)::DOUBLE AS suma
  FROM asked a
  JOIN neighbours n ON n.gauge_id = a.gauge_id
  JOIN timed t ON t.gauge_id = n.neighbour AND t.instant BETWEEN a.instant - INTERVAL 1 HOUR AND a.instant + INTERVAL 1 HOUR
  GROUP BY ALL
),
found AS (
  SELECT gauge_id, date_time, count(*) AS neighbours, median(suma) AS neighbour_median FROM sums GROUP BY ALL
)
SELECT r.id, r.gauge_id, r.date_time, r.measurement, coalesce(f.neighbours, 0)::INT AS neighbours, f.neighbour_median
FROM rain_readings r
LEFT JOIN found f ON f.gauge_id = r.gauge_id AND f.date_time = r.date_time
WHERE r.measurement >= 10
