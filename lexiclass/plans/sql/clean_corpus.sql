-- Labelled articles.
WITH f AS (
  SELECT *, string_split(regexp_replace(value, 'ï+$', ''), 'ï') AS fields
  FROM news_lines
), p AS (
  SELECT *, fields[1] AS category, fields[2] AS title, fields[3] AS time, fields[4] AS content,
         regexp_replace(fields[1], '\|+$', '') AS stripped
  FROM f
  WHERE len(fields) >= 4
), l AS (
  SELECT *, string_split(stripped, '|')[-1] AS leaf
  FROM p
  WHERE NOT (length(category) > 0 AND length(stripped) = 0)
), r AS (
  SELECT *,
         CASE WHEN contains(leaf, '文化') THEN '文化'
              WHEN contains(leaf, '财经') THEN '财经'
              WHEN contains(leaf, '军事') THEN '军事'
              WHEN contains(leaf, '体育') THEN '体育'
              ELSE '其他' END AS label
  FROM l
), clean AS (
  SELECT *, split_part(shard, '/', 1) AS side FROM r WHERE label <> '其他'
)
SELECT line_id, label, title, time, content FROM clean
