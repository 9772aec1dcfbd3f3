-- Share of correct reviewed predictions per task and model.
WITH d AS (SELECT DISTINCT * FROM score_log), r AS (SELECT * FROM d WHERE actual IS NOT NULL)
SELECT task, model, count(*) AS counted, count(*) FILTER (WHERE actual = predicted) AS correct,
       count(*) FILTER (WHERE actual = predicted) / count(*) AS accuracy
FROM r GROUP BY task, model
