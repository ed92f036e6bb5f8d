-- The 20 clients with the most counted events, share of all counted events, partition spread.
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
per AS (
  SELECT name, count(*) AS events, count(DISTINCT (topic, "partition")) AS partitions FROM counted GROUP BY name
)
SELECT CAST(row_number() OVER (ORDER BY events DESC, name) AS INTEGER) AS rank, name, events,
       events / (SELECT count(*) FROM counted) AS share, partitions
FROM per
ORDER BY events DESC, name
LIMIT 20
