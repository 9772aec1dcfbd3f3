-- Daily scored, reviewed and correct rows per task and model, each row once.
WITH d AS (SELECT DISTINCT * FROM score_log)
SELECT CAST(timezone('UTC', scored_at) AS DATE) AS score_day, task, model,
       count(*) AS scored, count(actual) AS reviewed,
       count(*) FILTER (WHERE actual = predicted) AS correct,
       CASE WHEN count(actual) > 0 THEN count(*) FILTER (WHERE actual = predicted) / count(actual) END AS accuracy
FROM d GROUP BY ALL
