-- Every pair of a positive and a negative row of one day, task and model, compared directly.
WITH counted AS (
  SELECT DISTINCT score_id, task, model, score, CAST(scored_at AS DATE) AS score_day,
         actual = CASE task WHEN 'domestic_vs_foreign' THEN '国内' ELSE '文化' END AS positive
  FROM score_log
  WHERE task IN ('domestic_vs_foreign', 'culture_vs_entertainment') AND actual IS NOT NULL AND score IS NOT NULL
),
sizes AS (
  SELECT score_day, task, model, count(*) FILTER (positive) AS positives, count(*) FILTER (NOT positive) AS negatives
  FROM counted GROUP BY ALL
),
pairs AS (
  SELECT score_day, task, model, avg(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS area
  FROM counted p JOIN counted n USING (score_day, task, model)
  WHERE p.positive AND NOT n.positive
  GROUP BY ALL
)
SELECT score_day, task, model, positives, negatives, area AS area_under_roc
FROM sizes LEFT JOIN pairs USING (score_day, task, model)
