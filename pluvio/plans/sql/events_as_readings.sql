SELECT event_id AS id,
       CASE WHEN isfinite(value) AND abs(value) < 1e12 THEN CAST(value AS DECIMAL(18,6)) END AS measurement,
       CAST(ts AS DATE) AS date,
       CASE WHEN ts IS NULL THEN NULL
            WHEN epoch_us(ts) % 1000000 = 0 THEN strftime(ts, '%H:%M:%S')
            ELSE strftime(ts, '%H:%M:%S') || '.' || rtrim(lpad(CAST(epoch_us(ts) % 1000000 AS VARCHAR), 6, '0'), '0') END AS time,
       ts AS date_time, event_type, user_id
FROM events
