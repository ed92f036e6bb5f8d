-- Resolved defaults and problems of each event generator setting.
SELECT producer_id, problem IS NULL AS valid, problem,
       emv AS effective_max_value, emd AS effective_max_delay_ms, event_count
FROM (
  SELECT *, CASE WHEN client_id IS NULL THEN 'no_client'
                 WHEN emv < 1 THEN 'bad_max_value'
                 WHEN emd < 1 THEN 'bad_max_delay' END AS problem
  FROM (SELECT *, coalesce(max_value, 300) AS emv, coalesce(max_delay_ms, 3000) AS emd
        FROM producer_configs))
