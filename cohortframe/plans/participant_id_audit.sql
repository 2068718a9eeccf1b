-- Every stored participant id text, the id it stands for, and its rows.
WITH t AS (
  SELECT participant_id FROM receptor_results UNION ALL SELECT participant_id FROM copy_number_calls UNION ALL SELECT participant_id FROM sequence_variants
)
SELECT participant_id, CASE WHEN regexp_matches(regexp_replace(participant_id, '^\s+|\s+$', '', 'g'), '^[0-9]+$') THEN TRY_CAST(regexp_replace(participant_id, '^\s+|\s+$', '', 'g') AS BIGINT) END AS id, count(*) AS rows FROM t GROUP BY participant_id
