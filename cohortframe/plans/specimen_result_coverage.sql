-- Which results exist for each specimen's participant and collection date.
WITH r AS (SELECT DISTINCT CASE WHEN regexp_matches(regexp_replace(participant_id, '^\s+|\s+$', '', 'g'), '^[0-9]+$') THEN TRY_CAST(regexp_replace(participant_id, '^\s+|\s+$', '', 'g') AS BIGINT) END AS pid, CASE WHEN regexp_matches(visit_date, '^([0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{4}-[0-9]{2}-[0-9]{2})( [0-9]{2}:[0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(replace(visit_date, '/', '-') AS TIMESTAMP) END AS d FROM receptor_results),
c AS (SELECT DISTINCT CASE WHEN regexp_matches(regexp_replace(participant_id, '^\s+|\s+$', '', 'g'), '^[0-9]+$') THEN TRY_CAST(regexp_replace(participant_id, '^\s+|\s+$', '', 'g') AS BIGINT) END AS pid, CASE WHEN regexp_matches(collection_date, '^([0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{4}-[0-9]{2}-[0-9]{2})( [0-9]{2}:[0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(replace(collection_date, '/', '-') AS TIMESTAMP) END AS d FROM copy_number_calls),
v AS (SELECT DISTINCT CASE WHEN regexp_matches(regexp_replace(participant_id, '^\s+|\s+$', '', 'g'), '^[0-9]+$') THEN TRY_CAST(regexp_replace(participant_id, '^\s+|\s+$', '', 'g') AS BIGINT) END AS pid, CASE WHEN regexp_matches(collection_date, '^([0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{4}-[0-9]{2}-[0-9]{2})( [0-9]{2}:[0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(replace(collection_date, '/', '-') AS TIMESTAMP) END AS d FROM sequence_variants),
s AS (SELECT row_ord, bems_id, CASE WHEN regexp_matches(regexp_replace(participant_id, '^\s+|\s+$', '', 'g'), '^[0-9]+$') THEN TRY_CAST(regexp_replace(participant_id, '^\s+|\s+$', '', 'g') AS BIGINT) END AS pid, CASE WHEN regexp_matches(collection_date, '^([0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{4}-[0-9]{2}-[0-9]{2})( [0-9]{2}:[0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(replace(collection_date, '/', '-') AS TIMESTAMP) END AS d FROM specimens)
SELECT s.row_ord, s.bems_id, s.pid AS Participant_ID, s.d AS Date,
       EXISTS (SELECT 1 FROM r WHERE r.pid = s.pid AND r.d = s.d) AS has_receptor,
       EXISTS (SELECT 1 FROM c WHERE c.pid = s.pid AND c.d = s.d) AS has_copy_number,
       EXISTS (SELECT 1 FROM v WHERE v.pid = s.pid AND v.d = s.d) AS has_variants
FROM s WHERE s.pid IS NOT NULL AND s.d IS NOT NULL
