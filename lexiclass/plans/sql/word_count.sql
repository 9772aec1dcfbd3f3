-- Occurrences of each white-space separated word over all raw lines.
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(value, '[ \t\n\v\f\r]+')) AS word FROM news_lines)
WHERE word <> '' GROUP BY word
