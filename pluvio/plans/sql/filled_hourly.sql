WITH placed AS (
  SELECT gauge_id, latitude AS lat, longitude AS lon, time_zone, retired_on
  FROM rain_gauges WHERE latitude IS NOT NULL AND longitude IS NOT NULL
),
near AS (
  SELECT a.gauge_id, b.gauge_id AS neighbour,
         2 * 6371 * asin(sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))) AS km
  FROM placed a JOIN placed b ON a.gauge_id <> b.gauge_id
  QUALIFY row_number() OVER (PARTITION BY a.gauge_id ORDER BY round(km, 6), b.gauge_id) <= 5
),
hourly AS (
  SELECT gauge_id, epoch_us(timezone(time_zone, date_time)) // 3600000000 AS hour, sum(measurement)::DOUBLE AS rain_mm
  FROM rain_readings JOIN placed USING (gauge_id)
  WHERE measurement IS NOT NULL AND date_time IS NOT NULL
    AND hour >= epoch_us(TIMESTAMP '2025-03-03') // 3600000000 AND hour < epoch_us(TIMESTAMP '2025-04-02') // 3600000000
  GROUP BY ALL
),
lives AS (
  SELECT gauge_id, min(hour) AS first,
         least(epoch_us(TIMESTAMP '2025-04-02'),
               coalesce(epoch_us(timezone(any_value(time_zone), any_value(retired_on) + INTERVAL 1 DAY)), 9e18::BIGINT)) AS until
  FROM hourly JOIN placed USING (gauge_id) GROUP BY gauge_id
),
missing AS (
  SELECT gauge_id, hour FROM (SELECT gauge_id, unnest(range(first, (until + 3599999999) // 3600000000)) AS hour FROM lives)
  ANTI JOIN hourly USING (gauge_id, hour)
),
estimates AS (
  SELECT m.gauge_id, m.hour, count(h.hour)::INT AS neighbours,
         coalesce(avg(h.rain_mm) FILTER (km = 0),
                  sum(h.rain_mm / (km * km)) FILTER (km > 0) / sum(1 / (km * km)) FILTER (km > 0 AND h.hour IS NOT NULL)) AS rain_mm
  FROM missing m LEFT JOIN near n ON n.gauge_id = m.gauge_id
  LEFT JOIN hourly h ON h.gauge_id = n.neighbour AND h.hour = m.hour
  GROUP BY ALL
)
SELECT gauge_id, make_timestamptz(hour * 3600000000) AS hour_start, rain_mm, false AS estimated, 0 AS neighbours FROM hourly
UNION ALL
SELECT gauge_id, make_timestamptz(hour * 3600000000), rain_mm, true, neighbours FROM estimates
