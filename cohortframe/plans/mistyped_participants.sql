-- Participant ids one typing slip apart that share dates and results.
WITH rr AS (
  SELECT CASE WHEN regexp_matches(regexp_replace(r.participant_id, '^\s+|\s+$', '', 'g'), '^[0-9]+$') THEN TRY_CAST(regexp_replace(r.participant_id, '^\s+|\s+$', '', 'g') AS BIGINT) END AS pid,
         CASE WHEN regexp_matches(r.visit_date, '^([0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{4}-[0-9]{2}-[0-9]{2})( [0-9]{2}:[0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(replace(r.visit_date, '/', '-') AS TIMESTAMP) END AS d,
         CASE WHEN m.marker_id IS NOT NULL THEN m.display_name ELSE CAST(r.marker_id AS VARCHAR) END AS marker, r.status, r.row_ord, r.modified
  FROM receptor_results r LEFT JOIN marker_codes m ON r.marker_id = m.marker_id
),
kept AS (
  SELECT *, row_number() OVER (PARTITION BY pid, d, marker ORDER BY row_ord DESC) AS rn FROM rr WHERE pid IS NOT NULL AND d IS NOT NULL
),
results AS (SELECT pid, d, marker, status FROM kept WHERE rn = 1 AND marker IS NOT NULL AND status IS NOT NULL),
counts AS (SELECT pid, count(*) AS n FROM results GROUP BY pid),
pairs AS (
  SELECT a.pid AS a, b.pid AS b, count(DISTINCT d) AS dates, count(*) AS shared
  FROM results a JOIN results b USING (d, marker, status) WHERE a.pid < b.pid GROUP BY ALL
)
SELECT a AS Participant_A, b AS Participant_B, x.n AS results_a, y.n AS results_b, dates AS shared_dates, shared AS shared_results, shared / least(x.n, y.n) AS score
FROM pairs JOIN counts x ON x.pid = a JOIN counts y ON y.pid = b
WHERE damerau_levenshtein(CAST(a AS VARCHAR), CAST(b AS VARCHAR)) = 1 AND shared / least(x.n, y.n) >= 0.5
