-- The ten most frequent white-space separated words.
WITH wc AS (
  SELECT word, count(*) AS count
  FROM (SELECT unnest(regexp_split_to_array(value, '[ \t\n\v\f\r]+')) AS word FROM news_lines)
  WHERE word <> '' GROUP BY word
)
SELECT word, count, CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank
FROM wc ORDER BY count DESC, word LIMIT 10
