-- Participant ids linked through shared specimen ids, grouped by connected component.
WITH RECURSIVE carriers AS (
  SELECT DISTINCT CASE WHEN regexp_matches(regexp_replace(participant_id, '^\s+|\s+$', '', 'g'), '^[0-9]+$')
                       THEN TRY_CAST(regexp_replace(participant_id, '^\s+|\s+$', '', 'g') AS BIGINT) END AS pid, bems_id
  FROM (SELECT participant_id, bems_id FROM specimens UNION ALL SELECT participant_id, bems_id FROM library_metadata)
  WHERE bems_id IS NOT NULL
),
links AS (
  SELECT DISTINCT a.pid AS a, b.pid AS b FROM carriers a JOIN carriers b ON a.bems_id = b.bems_id
  WHERE a.pid IS NOT NULL AND b.pid IS NOT NULL AND a.pid <> b.pid
),
reach(node, label) AS (
  SELECT a, a FROM links
  UNION
  SELECT l.b, r.label FROM reach r JOIN links l ON r.node = l.a
),
comp AS (SELECT node, min(label) AS group_id FROM reach GROUP BY node)
SELECT node AS Participant_ID, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM comp
