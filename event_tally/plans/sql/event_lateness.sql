-- Lateness of each counted event behind its partition's stream time.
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
SELECT "partition", "offset", name, event_time, event_time + to_milliseconds(sms - ms) AS stream_time,
       sms - ms AS lateness_ms
FROM st
