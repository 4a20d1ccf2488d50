WITH sources AS (
  SELECT g.gauge_id, any_value(g.latitude) AS lat, any_value(g.longitude) AS lon, sum(r.measurement)::DOUBLE AS total
  FROM rain_gauges g JOIN rain_readings r ON r.gauge_id = g.gauge_id
  WHERE g.latitude IS NOT NULL AND g.longitude IS NOT NULL AND r.measurement IS NOT NULL
    AND r.date_time BETWEEN TIMESTAMP '2025-03-29 14:37:30' AND TIMESTAMP '2025-03-30 14:37:30'
  GROUP BY g.gauge_id
),
grid AS (
  SELECT (a.i / 10)::DECIMAL(4, 1) AS latitude, (o.i / 10)::DECIMAL(4, 1) AS longitude
  FROM range(490, 551) a(i), range(140, 241) o(i)
),
near AS (
  SELECT g.latitude, g.longitude, s.total,
         2 * 6371 * asin(sqrt(pow(sin(radians(s.lat - g.latitude::DOUBLE) / 2), 2)
           + cos(radians(g.latitude::DOUBLE)) * cos(radians(s.lat)) * pow(sin(radians(s.lon - g.longitude::DOUBLE) / 2), 2))) AS km
  FROM grid g LEFT JOIN sources s ON true
  QUALIFY row_number() OVER (PARTITION BY g.latitude, g.longitude ORDER BY round(km, 6), s.gauge_id) <= 5
)
SELECT latitude, longitude,
       coalesce(avg(total) FILTER (km = 0),
                sum(total / (km * km)) FILTER (km > 0) / sum(1 / (km * km)) FILTER (km > 0)) AS rain_mm
FROM near GROUP BY ALL
