-- Latest totals of each window key (greatest offset).
SELECT "partition", name, window_start, window_stop, fizz, buzz, fizz_buzz, "offset"
FROM (SELECT *, row_number() OVER (PARTITION BY "partition", name, window_start, window_stop
                                   ORDER BY "offset" DESC) AS rn
      FROM window_updates)
WHERE rn = 1
