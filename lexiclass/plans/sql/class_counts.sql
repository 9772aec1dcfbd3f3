-- Support, true positives and predictions per task, model and label.
WITH d AS (SELECT DISTINCT * FROM score_log), r AS (SELECT * FROM d WHERE actual IS NOT NULL)
, labels AS (
  SELECT task, model, actual AS label FROM r UNION SELECT task, model, predicted AS label FROM r
), cc AS (
  SELECT l.task, l.model, l.label,
         count(*) FILTER (WHERE r.actual = l.label) AS support,
         count(*) FILTER (WHERE r.actual = l.label AND r.predicted = l.label) AS true_positives,
         count(*) FILTER (WHERE r.predicted = l.label) AS predicted_total
  FROM labels l JOIN r ON r.task = l.task AND r.model = l.model
  GROUP BY l.task, l.model, l.label
), pc AS (
  SELECT *,
         CASE WHEN predicted_total > 0 THEN true_positives / predicted_total ELSE 0.0 END AS precision,
         CASE WHEN support > 0 THEN true_positives / support ELSE 0.0 END AS recall
  FROM cc
), pf AS (
  SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
  FROM pc
), w AS (
  SELECT task, model,
         sum(support * precision) / sum(support) AS weighted_precision,
         sum(support * recall) / sum(support) AS weighted_recall,
         sum(support * f1) / sum(support) AS weighted_f1
  FROM pf GROUP BY task, model HAVING sum(support) > 0
)
SELECT task, model, label, support, true_positives, predicted_total FROM cc
