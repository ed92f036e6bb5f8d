-- Class totals under every valid job profile.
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
profiles AS (
  SELECT profile, window_size_ms AS size, window_step_ms AS step
  FROM job_profiles
  WHERE window_size_ms > 0 AND window_step_ms > 0 AND window_step_ms <= window_size_ms
),
win AS (
  SELECT p.profile, p.size, c.name, c.class, c.ms, (c.ms // p.step - r.k) * p.step AS ws
  FROM counted c, profiles p, range(0, 1000) AS r(k)
  WHERE r.k < (p.size + p.step - 1) // p.step
)
SELECT profile, name,
       strftime(make_timestamp((ws) * 1000), '%Y-%m-%dT%H:%M:%S') || CASE WHEN (ws) % 1000 <> 0 THEN '.' || lpad(CAST((ws) % 1000 AS VARCHAR), 3, '0') ELSE '' END || 'Z' AS window_start,
       strftime(make_timestamp((ws + size) * 1000), '%Y-%m-%dT%H:%M:%S') || CASE WHEN (ws + size) % 1000 <> 0 THEN '.' || lpad(CAST((ws + size) % 1000 AS VARCHAR), 3, '0') ELSE '' END || 'Z' AS window_stop,
       count(*) FILTER (WHERE class = 'Fizz') AS fizz,
       count(*) FILTER (WHERE class = 'Buzz') AS buzz,
       count(*) FILTER (WHERE class = 'FizzBuzz') AS fizz_buzz
FROM win
WHERE ws >= 0 AND ms < ws + size
GROUP BY profile, name, ws, size
