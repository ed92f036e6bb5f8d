-- Updates that do not raise exactly one total by one.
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
SELECT "partition", "offset", name, window_start, window_stop, fizz, buzz, fizz_buzz,
       d_fizz, d_buzz, d_fizz_buzz, prev_offset
FROM p
WHERE NOT (d_fizz >= 0 AND d_buzz >= 0 AND d_fizz_buzz >= 0 AND d_fizz + d_buzz + d_fizz_buzz = 1)
