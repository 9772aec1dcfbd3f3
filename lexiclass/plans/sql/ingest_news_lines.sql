-- Status of every line: ok, malformed or unlabelled.
WITH f AS (
  SELECT line_id, string_split(regexp_replace(value, 'ï+$', ''), 'ï') AS fields FROM news_lines
), k AS (
  SELECT line_id, len(fields) AS n, fields[1] AS category,
         regexp_replace(fields[1], '\|+$', '') AS stripped
  FROM f
), m AS (
  SELECT line_id, n,
         CASE WHEN length(category) > 0 AND length(stripped) = 0 THEN NULL
              ELSE string_split(stripped, '|')[-1] END AS leaf
  FROM k
), r AS (
  SELECT line_id, n, leaf,
         CASE WHEN contains(leaf, '文化') THEN '文化'
              WHEN contains(leaf, '财经') THEN '财经'
              WHEN contains(leaf, '军事') THEN '军事'
              WHEN contains(leaf, '体育') THEN '体育'
              ELSE '其他' END AS label
  FROM m
)
SELECT line_id,
       CASE WHEN n < 4 OR leaf IS NULL THEN 'malformed'
            WHEN label = '其他' THEN 'unlabelled' ELSE 'ok' END AS status,
       CASE WHEN n >= 4 AND leaf IS NOT NULL AND label <> '其他' THEN label END AS label
FROM r
