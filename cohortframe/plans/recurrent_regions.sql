-- Each gene's first stretch that is altered in the most participants, counted at every end of a variant.
WITH sv AS (
  SELECT CASE WHEN regexp_matches(regexp_replace(s.participant_id, '^\s+|\s+$', '', 'g'), '^[0-9]+$') THEN TRY_CAST(regexp_replace(s.participant_id, '^\s+|\s+$', '', 'g') AS BIGINT) END AS pid,
         CASE WHEN regexp_matches(s.collection_date, '^([0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{4}-[0-9]{2}-[0-9]{2})( [0-9]{2}:[0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(replace(s.collection_date, '/', '-') AS TIMESTAMP) END AS d,
         CASE WHEN g.gene_id IS NOT NULL THEN g.display_name ELSE CAST(s.gene_id AS VARCHAR) END AS gene, s.*
  FROM sequence_variants s LEFT JOIN gene_codes g ON s.gene_id = g.gene_id WHERE s.reported
),
spans AS (
  SELECT DISTINCT pid, gene, position_start AS s, position_end AS e FROM sv
  WHERE pid IS NOT NULL AND gene IS NOT NULL AND position_start <= position_end
),
places AS (SELECT gene, s AS p FROM spans UNION SELECT gene, e + 1 FROM spans),
counts AS (
  SELECT places.gene, p, count(DISTINCT pid) AS n
  FROM places LEFT JOIN spans ON spans.gene = places.gene AND p BETWEEN s AND e GROUP BY ALL
),
peak AS (
  SELECT gene, n, min(p) AS p FROM counts c WHERE n = (SELECT max(n) FROM counts o WHERE o.gene = c.gene) GROUP BY ALL
)
SELECT gene AS Gene, p AS Region_Start, (SELECT min(c.p) - 1 FROM counts c WHERE c.gene = peak.gene AND c.p > peak.p AND c.n <> peak.n) AS Region_End, n AS participants
FROM peak
