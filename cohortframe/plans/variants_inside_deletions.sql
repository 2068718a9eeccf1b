-- Released point variants at positions that a deletion of the same participant and gene removes.
WITH sv AS (
  SELECT CASE WHEN regexp_matches(regexp_replace(s.participant_id, '^\s+|\s+$', '', 'g'), '^[0-9]+$') THEN TRY_CAST(regexp_replace(s.participant_id, '^\s+|\s+$', '', 'g') AS BIGINT) END AS pid,
         CASE WHEN regexp_matches(s.collection_date, '^([0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{4}-[0-9]{2}-[0-9]{2})( [0-9]{2}:[0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(replace(s.collection_date, '/', '-') AS TIMESTAMP) END AS d,
         CASE WHEN g.gene_id IS NOT NULL THEN g.display_name ELSE CAST(s.gene_id AS VARCHAR) END AS gene, s.*
  FROM sequence_variants s LEFT JOIN gene_codes g ON s.gene_id = g.gene_id WHERE s.reported
),
points AS (
  SELECT pid, gene, position_start, reference_base, variant_base, min(d) AS d FROM sv
  WHERE variant_type = 'SNV' AND pid IS NOT NULL AND gene IS NOT NULL AND position_start IS NOT NULL GROUP BY ALL
),
deletions AS (
  SELECT pid, gene, position_start, position_end, min(d) AS d FROM sv
  WHERE variant_type = 'Deletion' AND pid IS NOT NULL AND gene IS NOT NULL AND position_start IS NOT NULL AND position_end IS NOT NULL GROUP BY ALL
)
SELECT p.pid AS Participant_ID, p.gene AS Gene, p.position_start AS "Position", p.reference_base AS Reference_Base, p.variant_base AS Variant_Base,
       x.position_start AS Deletion_Start, x.position_end AS Deletion_End, p.d AS Variant_Date, x.d AS Deletion_Date
FROM points p JOIN deletions x ON p.pid = x.pid AND p.gene = x.gene AND p.position_start > x.position_start AND p.position_start <= x.position_end
