-- All-time class totals per client.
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
SELECT name,
       count(*) FILTER (WHERE class = 'Fizz') AS fizz,
       count(*) FILTER (WHERE class = 'Buzz') AS buzz,
       count(*) FILTER (WHERE class = 'FizzBuzz') AS fizz_buzz
FROM counted
GROUP BY name
