-- Increment and class each update added over its key's previous update.
WITH d AS (SELECT DISTINCT ON ("partition", "offset") * FROM window_updates),
p AS (
  SELECT d.*,
         lag("offset") OVER w AS prev_offset,
         CAST(fizz AS BIGINT) - coalesce(lag(fizz) OVER w, 0) AS d_fizz,
         CAST(buzz AS BIGINT) - coalesce(lag(buzz) OVER w, 0) AS d_buzz,
         CAST(fizz_buzz AS BIGINT) - coalesce(lag(fizz_buzz) OVER w, 0) AS d_fizz_buzz
  FROM d
  WINDOW w AS (PARTITION BY "partition", name, window_start, window_stop ORDER BY "offset")
)
SELECT "partition", "offset", name, window_start, window_stop, d_fizz, d_buzz, d_fizz_buzz,
       CASE WHEN d_fizz = 1 AND d_buzz = 0 AND d_fizz_buzz = 0 THEN 'Fizz'
            WHEN d_fizz = 0 AND d_buzz = 1 AND d_fizz_buzz = 0 THEN 'Buzz'
            WHEN d_fizz = 0 AND d_buzz = 0 AND d_fizz_buzz = 1 THEN 'FizzBuzz' END AS class
FROM p
