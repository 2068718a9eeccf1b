-- The ten pathology reports that best match three words.
WITH reports AS (
  SELECT doc_id, title, list_transform(regexp_extract_all(coalesce(content, ''), '[\p{L}\p{Nd}]+'), lambda w: lower(w)) AS words
  FROM study_documents WHERE doc_type = 'Pathology Report'
),
totals AS (SELECT count(*) AS n_all, avg(len(words)) AS mean FROM reports),
uses AS (
  SELECT doc_id, title, len(words) AS length, word, len(list_filter(words, lambda w: w = word)) AS f
  FROM reports, (VALUES ('invasive'), ('lobular'), ('carcinoma')) AS asked(word) WHERE list_contains(words, word)
),
scores AS (
  SELECT doc_id, title, sum(ln(1 + (n_all - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / mean))) AS score
  FROM uses JOIN (SELECT word, count(*) AS n FROM uses GROUP BY word) USING (word), totals GROUP BY doc_id, title
)
SELECT CAST(row_number() OVER (ORDER BY score DESC, doc_id) AS INTEGER) AS rank, doc_id, title, score FROM scores ORDER BY rank LIMIT 10
