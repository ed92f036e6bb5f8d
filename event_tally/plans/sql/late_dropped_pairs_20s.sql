-- Every (event, 20 s window) pair the default grace expires.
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
st AS (
  SELECT c.*, max(ms) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sms
  FROM counted c
)
SELECT "partition", "offset", name, class, event_time,
       strftime(make_timestamp((ws) * 1000), '%Y-%m-%dT%H:%M:%S') || CASE WHEN (ws) % 1000 <> 0 THEN '.' || lpad(CAST((ws) % 1000 AS VARCHAR), 3, '0') ELSE '' END || 'Z' AS window_start,
       strftime(make_timestamp((ws + 20000) * 1000), '%Y-%m-%dT%H:%M:%S') || CASE WHEN (ws + 20000) % 1000 <> 0 THEN '.' || lpad(CAST((ws + 20000) % 1000 AS VARCHAR), 3, '0') ELSE '' END || 'Z' AS window_stop,
       event_time + to_milliseconds(sms - ms) AS stream_time
FROM (SELECT s.*, (s.ms // 20000) * 20000 AS ws FROM st s)
WHERE ws + 20000 <= sms - 86380000
