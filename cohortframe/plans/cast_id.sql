-- Integer id of every receptor result's participant text.
SELECT row_ord, participant_id, CASE WHEN regexp_matches(regexp_replace(participant_id, '^\s+|\s+$', '', 'g'), '^[0-9]+$') THEN TRY_CAST(regexp_replace(participant_id, '^\s+|\s+$', '', 'g') AS BIGINT) END AS parsed_id FROM receptor_results
