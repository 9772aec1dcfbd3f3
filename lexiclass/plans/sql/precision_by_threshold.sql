WITH events AS (
  SELECT DISTINCT ON (score_id) model, predicted, actual, score
  FROM score_log
  WHERE task = 'topic' AND score IS NOT NULL AND NOT isnan(score)
), per_score AS (
  SELECT model, predicted, score,
    count(actual) AS reviewed,
    count(*) FILTER (actual = predicted) AS correct,
    count(*) FILTER (actual IS NULL) AS unreviewed
  FROM events GROUP BY ALL
), above AS (
  SELECT model, predicted, score,
    sum(reviewed) OVER w AS reviewed, sum(correct) OVER w AS correct, sum(unreviewed) OVER w AS unreviewed
  FROM per_score
  WINDOW w AS (PARTITION BY model, predicted ORDER BY score DESC)
)
SELECT model, predicted, score, reviewed::BIGINT AS reviewed, correct::BIGINT AS correct,
  unreviewed::BIGINT AS unreviewed, correct / nullif(reviewed, 0) AS precision
FROM above
