-- Distinct stop-list entries as stored.
SELECT DISTINCT word FROM stopwords WHERE word IS NOT NULL
