WITH r AS (
  SELECT *, regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?') AS valid
  FROM rain_readings
  WHERE date IS NOT NULL AND time IS NOT NULL AND date_time IS NOT NULL
),
o AS (
  SELECT *, CASE WHEN valid THEN epoch_us(date + TRY_CAST(time AS TIME)) - epoch_us(date_time) END AS offset_us FROM r
)
SELECT id, gauge_id, measurement, date, time, date_time, received_at, offset_us
FROM o
WHERE NOT valid OR offset_us <> 0
