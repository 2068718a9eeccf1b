-- Latest released copy-number result per requested gene.
WITH cn AS (
  SELECT c.row_ord, CASE WHEN regexp_matches(regexp_replace(c.participant_id, '^\s+|\s+$', '', 'g'), '^[0-9]+$') THEN TRY_CAST(regexp_replace(c.participant_id, '^\s+|\s+$', '', 'g') AS BIGINT) END AS pid, CASE WHEN regexp_matches(c.collection_date, '^([0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{4}-[0-9]{2}-[0-9]{2})( [0-9]{2}:[0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(replace(c.collection_date, '/', '-') AS TIMESTAMP) END AS d,
         CASE WHEN g.gene_id IS NOT NULL THEN g.display_name ELSE CAST(c.gene_id AS VARCHAR) END AS gene, c.copy_number_result, c.copy_number, c.reported
  FROM copy_number_calls c LEFT JOIN gene_codes g ON c.gene_id = g.gene_id
),
kc AS (
  SELECT pid, d, gene, copy_number_result, row_number() OVER (PARTITION BY pid, d, gene ORDER BY row_ord DESC) AS rn
  FROM cn WHERE reported AND pid IS NOT NULL AND d IS NOT NULL AND gene IN ('ERBB2', 'CCND1', 'CDKN2A')
),
wc AS (
  SELECT pid, d,
         max(copy_number_result) FILTER (WHERE gene = 'CCND1') AS CCND1,
         max(copy_number_result) FILTER (WHERE gene = 'CDKN2A') AS CDKN2A,
         max(copy_number_result) FILTER (WHERE gene = 'ERBB2') AS ERBB2
  FROM kc WHERE rn = 1 GROUP BY pid, d HAVING count(copy_number_result) > 0
)
SELECT pid AS Participant_ID, d AS Date, CCND1, CDKN2A, ERBB2 FROM wc
