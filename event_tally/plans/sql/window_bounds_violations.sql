-- Update-stream records whose window bounds are not canonical 20 s windows.
WITH d AS (SELECT DISTINCT ON ("partition", "offset") * FROM window_updates),
c AS (SELECT d.*, CASE WHEN regexp_full_match(window_start, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{3})?Z')
            THEN epoch_ms(try_strptime(rtrim(window_start, 'Z'), ['%Y-%m-%dT%H:%M:%S.%g', '%Y-%m-%dT%H:%M:%S'])) END AS s0, CASE WHEN regexp_full_match(window_stop, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{3})?Z')
            THEN epoch_ms(try_strptime(rtrim(window_stop, 'Z'), ['%Y-%m-%dT%H:%M:%S.%g', '%Y-%m-%dT%H:%M:%S'])) END AS e0 FROM d),
p AS (
  SELECT c.*,
         CASE WHEN strftime(make_timestamp((s0) * 1000), '%Y-%m-%dT%H:%M:%S') || CASE WHEN (s0) % 1000 <> 0 THEN '.' || lpad(CAST((s0) % 1000 AS VARCHAR), 3, '0') ELSE '' END || 'Z' = window_start THEN s0 END AS s,
         CASE WHEN strftime(make_timestamp((e0) * 1000), '%Y-%m-%dT%H:%M:%S') || CASE WHEN (e0) % 1000 <> 0 THEN '.' || lpad(CAST((e0) % 1000 AS VARCHAR), 3, '0') ELSE '' END || 'Z' = window_stop THEN e0 END AS e
  FROM c
),
q AS (
  SELECT p.*, CASE WHEN s IS NULL THEN 'bad_start'
                   WHEN e IS NULL THEN 'bad_stop'
                   WHEN s % 20000 <> 0 THEN 'misaligned'
                   WHEN e - s <> 20000 THEN 'bad_length'
                   WHEN record_time IS NULL OR epoch_us(record_time) < s * 1000
                        OR epoch_us(record_time) >= e * 1000 THEN 'late_record_time' END AS problem
  FROM p
)
SELECT "partition", "offset", name, window_start, window_stop, problem FROM q WHERE problem IS NOT NULL
