-- Each counted event once per 20 s window (every 10 s) containing it.
WITH items AS (
  SELECT topic, "partition", "offset", name, value, event_time, ingest_time,
         epoch_ms(event_time) AS ms,
         CASE WHEN value % 15 = 0 THEN 'FizzBuzz' WHEN value % 5 = 0 THEN 'Buzz'
              WHEN value % 3 = 0 THEN 'Fizz' ELSE 'None' END AS class
  FROM input_events
  WHERE name IS NOT NULL AND name <> 'None' AND value IS NOT NULL
    AND event_time IS NOT NULL AND epoch_us(event_time) >= 0
),
counted AS (SELECT * FROM items WHERE class <> 'None')
SELECT "partition", "offset", name, class,
       strftime(make_timestamp((ws) * 1000), '%Y-%m-%dT%H:%M:%S') || CASE WHEN (ws) % 1000 <> 0 THEN '.' || lpad(CAST((ws) % 1000 AS VARCHAR), 3, '0') ELSE '' END || 'Z' AS window_start,
       strftime(make_timestamp((ws + 20000) * 1000), '%Y-%m-%dT%H:%M:%S') || CASE WHEN (ws + 20000) % 1000 <> 0 THEN '.' || lpad(CAST((ws + 20000) % 1000 AS VARCHAR), 3, '0') ELSE '' END || 'Z' AS window_stop
FROM (SELECT c.*, (c.ms // 10000 - r.k) * 10000 AS ws FROM counted c, range(2) AS r(k))
WHERE ws >= 0 AND ms < ws + 20000
