-- Exact area under the ROC curve by comparing every positive with every negative.
WITH d AS (SELECT DISTINCT * FROM score_log WHERE task IN ('domestic_vs_foreign', 'culture_vs_entertainment')),
s AS (
  SELECT task, model, score,
         actual = CASE task WHEN 'domestic_vs_foreign' THEN '国内' ELSE '文化' END AS pos
  FROM d WHERE actual IS NOT NULL AND score IS NOT NULL
), counts AS (
  SELECT task, model, count(*) FILTER (WHERE pos) AS positives, count(*) FILTER (WHERE NOT pos) AS negatives
  FROM s GROUP BY task, model
), wins AS (
  SELECT p.task, p.model,
         sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS w
  FROM s p JOIN s n ON p.task = n.task AND p.model = n.model AND p.pos AND NOT n.pos
  GROUP BY p.task, p.model
)
SELECT c.task, c.model, positives, negatives,
       CASE WHEN positives > 0 AND negatives > 0 THEN w / (positives * negatives) END AS area_under_roc
FROM counts c LEFT JOIN wins ON c.task = wins.task AND c.model = wins.model
