-- Every landed event with the class of its integer.
SELECT topic, "partition", "offset", name, value, event_time,
       CASE WHEN value IS NULL THEN NULL WHEN value % 15 = 0 THEN 'FizzBuzz' WHEN value % 5 = 0 THEN 'Buzz'
            WHEN value % 3 = 0 THEN 'Fizz' ELSE 'None' END AS class
FROM input_events
