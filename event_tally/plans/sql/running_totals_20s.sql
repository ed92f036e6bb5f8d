-- Running totals of each 20 s window after every counted event.
WITH items AS (
  SELECT topic, "partition", "offset", name, value, event_time, ingest_time,
         epoch_ms(event_time) AS ms,
         CASE WHEN value % 15 = 0 THEN 'FizzBuzz' WHEN value % 5 = 0 THEN 'Buzz'
              WHEN value % 3 = 0 THEN 'Fizz' ELSE 'None' END AS class
  FROM input_events
  WHERE name IS NOT NULL AND name <> 'None' AND value IS NOT NULL
    AND event_time IS NOT NULL AND epoch_us(event_time) >= 0
),
counted AS (SELECT * FROM items WHERE class <> 'None'),
win AS (
  SELECT c.*, (c.ms // 20000 - r.k) * 20000 AS ws FROM counted c, range(1) AS r(k)
)
SELECT "partition", "offset", name,
       strftime(make_timestamp((ws) * 1000), '%Y-%m-%dT%H:%M:%S') || CASE WHEN (ws) % 1000 <> 0 THEN '.' || lpad(CAST((ws) % 1000 AS VARCHAR), 3, '0') ELSE '' END || 'Z' AS window_start,
       strftime(make_timestamp((ws + 20000) * 1000), '%Y-%m-%dT%H:%M:%S') || CASE WHEN (ws + 20000) % 1000 <> 0 THEN '.' || lpad(CAST((ws + 20000) % 1000 AS VARCHAR), 3, '0') ELSE '' END || 'Z' AS window_stop,
       CAST(sum(CASE WHEN class = 'Fizz' THEN 1 ELSE 0 END) OVER w AS BIGINT) AS fizz,
       CAST(sum(CASE WHEN class = 'Buzz' THEN 1 ELSE 0 END) OVER w AS BIGINT) AS buzz,
       CAST(sum(CASE WHEN class = 'FizzBuzz' THEN 1 ELSE 0 END) OVER w AS BIGINT) AS fizz_buzz
FROM win
WHERE ws >= 0 AND ms < ws + 20000
WINDOW w AS (PARTITION BY name, ws ORDER BY ingest_time, "partition", "offset"
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
