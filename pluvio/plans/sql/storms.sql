WITH RECURSIVE placed AS (
  SELECT gauge_id, latitude AS lat, longitude AS lon, time_zone
  FROM rain_gauges WHERE latitude IS NOT NULL AND longitude IS NOT NULL
),
distances AS (
  SELECT a.gauge_id, b.gauge_id AS neighbour,
         2 * 6371 * asin(sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))) AS km
  FROM placed a JOIN placed b ON a.gauge_id <> b.gauge_id
),
wet AS (
  SELECT r.gauge_id, epoch_us(timezone(p.time_zone, r.date_time)) // 3600000000 AS hour, sum(r.measurement) AS suma
  FROM rain_readings r JOIN placed p ON p.gauge_id = r.gauge_id
  WHERE r.date_time IS NOT NULL
  GROUP BY ALL
  HAVING sum(r.measurement) >= 2
),
touching AS (
  SELECT a.gauge_id, a.hour, b.gauge_id AS other_gauge, b.hour AS other_hour
  FROM wet a
  JOIN wet b ON b.hour BETWEEN a.hour - 1 AND a.hour + 1
  LEFT JOIN distances d ON d.gauge_id = a.gauge_id AND d.neighbour = b.gauge_id
  WHERE a.gauge_id = b.gauge_id OR d.km <= 50
),
reached AS (
  SELECT gauge_id, hour, gauge_id AS end_gauge, hour AS end_hour FROM wet
  UNION
  SELECT r.gauge_id, r.hour, t.other_gauge, t.other_hour
  FROM reached r JOIN touching t ON t.gauge_id = r.end_gauge AND t.hour = r.end_hour
),
named AS (
  SELECT gauge_id, hour, min((end_hour, end_gauge)) AS storm FROM reached GROUP BY ALL
)
SELECT make_timestamptz(storm[1] * 3600000000) AS started_at, storm[2] AS gauge_id,
       make_timestamptz((max(hour) + 1) * 3600000000) AS ended_at, count(DISTINCT gauge_id) AS gauges, sum(suma) AS suma
FROM named JOIN wet USING (gauge_id, hour)
GROUP BY storm
