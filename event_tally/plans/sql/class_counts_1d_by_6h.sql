-- Class totals per client in 1-day windows every 6 hours.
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
  SELECT c.name, c.class, c.ms, (c.ms // 21600000 - r.k) * 21600000 AS ws
  FROM counted c, range(4) AS r(k)
)
SELECT name,
       strftime(make_timestamp((ws) * 1000), '%Y-%m-%dT%H:%M:%S') || CASE WHEN (ws) % 1000 <> 0 THEN '.' || lpad(CAST((ws) % 1000 AS VARCHAR), 3, '0') ELSE '' END || 'Z' AS window_start,
       strftime(make_timestamp((ws + 86400000) * 1000), '%Y-%m-%dT%H:%M:%S') || CASE WHEN (ws + 86400000) % 1000 <> 0 THEN '.' || lpad(CAST((ws + 86400000) % 1000 AS VARCHAR), 3, '0') ELSE '' END || 'Z' AS window_stop,
       count(*) FILTER (WHERE class = 'Fizz') AS fizz,
       count(*) FILTER (WHERE class = 'Buzz') AS buzz,
       count(*) FILTER (WHERE class = 'FizzBuzz') AS fizz_buzz
FROM win
WHERE ws >= 0 AND ms < ws + 86400000
GROUP BY name, ws
