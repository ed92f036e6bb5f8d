-- Current-totals table after merging the whole update stream.
SELECT "partition", name, window_start, window_stop, fizz, buzz, fizz_buzz, "offset", record_time
FROM (SELECT *, row_number() OVER (PARTITION BY "partition", name, window_start, window_stop
                                   ORDER BY "offset" DESC) AS rn
      FROM window_updates)
WHERE rn = 1
