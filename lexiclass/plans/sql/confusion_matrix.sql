-- Reviewed rows per task, model, actual and predicted label.
WITH d AS (SELECT DISTINCT * FROM score_log), r AS (SELECT * FROM d WHERE actual IS NOT NULL)
SELECT task, model, actual, predicted, count(*) AS pairs FROM r GROUP BY ALL
