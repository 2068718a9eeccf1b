-- Receptor results of participants 100 to 199.
SELECT * FROM (SELECT *, CASE WHEN regexp_matches(regexp_replace(participant_id, '^\s+|\s+$', '', 'g'), '^[0-9]+$') THEN TRY_CAST(regexp_replace(participant_id, '^\s+|\s+$', '', 'g') AS BIGINT) END AS parsed_id FROM receptor_results) WHERE parsed_id >= 100 AND parsed_id < 200
