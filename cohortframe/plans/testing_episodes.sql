-- Entries of each participant, in episodes without a gap of more than 30 days.
WITH entries AS (
  SELECT participant_id, modified, 1 AS r, 0 AS c, 0 AS v FROM receptor_results
  UNION ALL SELECT participant_id, modified, 0, 1, 0 FROM copy_number_calls
  UNION ALL SELECT participant_id, modified, 0, 0, 1 FROM sequence_variants
),
e AS (SELECT CASE WHEN regexp_matches(regexp_replace(participant_id, '^\s+|\s+$', '', 'g'), '^[0-9]+$') THEN TRY_CAST(regexp_replace(participant_id, '^\s+|\s+$', '', 'g') AS BIGINT) END AS pid, modified, r, c, v FROM entries),
marked AS (
  SELECT *, CASE WHEN modified - lag(modified) OVER w <= INTERVAL 30 DAY THEN 0 ELSE 1 END AS begins
  FROM e WHERE pid IS NOT NULL WINDOW w AS (PARTITION BY pid ORDER BY modified)
),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY pid ORDER BY modified RANGE UNBOUNDED PRECEDING) AS episode FROM marked)
SELECT pid AS Participant_ID, min(modified) AS Started, max(modified) AS Ended,
       CAST(sum(r) AS BIGINT) AS receptor_entries, CAST(sum(c) AS BIGINT) AS copy_number_entries, CAST(sum(v) AS BIGINT) AS variant_entries
FROM numbered GROUP BY pid, episode
