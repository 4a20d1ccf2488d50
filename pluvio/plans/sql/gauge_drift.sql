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
totals AS (
  SELECT gauge_id, date_time::DATE AS day, sum(measurement) AS suma
  FROM rain_readings
  WHERE measurement IS NOT NULL
    AND date_time >= TIMESTAMP '2025-03-03 00:00:00' AND date_time < TIMESTAMP '2025-04-02 00:00:00'
  GROUP BY ALL
),
compared AS (
  SELECT t.gauge_id, t.day, t.suma, count(o.suma)::INT AS neighbours, median(o.suma::DOUBLE) AS neighbour_median
  FROM totals t
  JOIN placed p ON p.gauge_id = t.gauge_id
  LEFT JOIN neighbours n ON n.gauge_id = t.gauge_id
  LEFT JOIN totals o ON o.gauge_id = n.neighbour AND o.day = t.day
  GROUP BY ALL
),
ratios AS (
  SELECT gauge_id, day, round(suma::DOUBLE / neighbour_median, 6) AS ratio FROM compared WHERE neighbour_median > 0
),
shifts AS (
  SELECT t.gauge_id, t.day, (SELECT count(*) FROM ratios n WHERE n.gauge_id = t.gauge_id) AS days,
         sum(sign(j.ratio - i.ratio)) AS shift
  FROM ratios t
  JOIN ratios i ON i.gauge_id = t.gauge_id AND i.day < t.day
  JOIN ratios j ON j.gauge_id = t.gauge_id AND j.day >= t.day
  GROUP BY ALL
)
SELECT gauge_id, days::INT AS days, day AS changed_on, shift::BIGINT AS shift,
       least(1, 2 * exp(-6 * shift::DOUBLE * shift / (pow(days, 3) + pow(days, 2)))) AS p_value
FROM shifts
QUALIFY row_number() OVER (PARTITION BY gauge_id ORDER BY abs(shift) DESC, day) = 1
