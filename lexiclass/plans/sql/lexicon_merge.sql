-- Core dictionary merged with custom dictionaries by priority.
WITH custom AS (
  SELECT regexp_replace(word, '^[\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS word,
         freq, coalesce(tag, default_tag, 'nz') AS tag, dict_name AS source, dict_priority AS priority
  FROM custom_words
), cand AS (
  SELECT word, freq, tag, 'core' AS source, 1 AS custom_last, 0 AS priority, '' AS dict_name, '' AS tag_key, 0 AS freq_key
  FROM lexicon
  UNION ALL
  SELECT word, freq, tag, source, 0, priority, source, tag, coalesce(-freq, 9223372036854775807)
  FROM custom WHERE length(word) > 0
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY word ORDER BY custom_last, priority, dict_name, tag_key, freq_key) AS rn
  FROM cand
), core AS (SELECT word, freq AS core_freq FROM lexicon)
SELECT r.word, coalesce(r.freq, c.core_freq, 1) AS freq, r.tag, r.source
FROM ranked r LEFT JOIN core c ON r.word = c.word
WHERE rn = 1
