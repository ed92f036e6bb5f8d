-- Framed fields per topic, field and schema id, with registered subject and version.
WITH f AS (
  SELECT topic, 'key' AS field, "key" AS b FROM topic_records WHERE "key" IS NOT NULL
  UNION ALL
  SELECT topic, 'value' AS field, "value" AS b FROM topic_records WHERE "value" IS NOT NULL
),
ids AS (
  SELECT topic, field,
         CASE WHEN octet_length(b) >= 5 AND substr(hex(b), 1, 2) = '00'
              THEN CAST(('0x' || substr(hex(b), 3, 8)) AS UBIGINT)::BIGINT END AS sid_u
  FROM f
)
SELECT i.topic, i.field, i.schema_id, r.subject, r.version, count(*) AS records
FROM (SELECT topic, field, CAST(CASE WHEN sid_u >= 2147483648 THEN sid_u - 4294967296 ELSE sid_u END AS INTEGER) AS schema_id
      FROM ids) i LEFT JOIN schema_registry r ON i.schema_id = r.schema_id
GROUP BY i.topic, i.field, i.schema_id, r.subject, r.version
