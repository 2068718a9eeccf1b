-- Follow-up span and rows per observation table, per participant.
WITH t AS (
  SELECT CASE WHEN regexp_matches(regexp_replace(participant_id, '^\s+|\s+$', '', 'g'), '^[0-9]+$') THEN TRY_CAST(regexp_replace(participant_id, '^\s+|\s+$', '', 'g') AS BIGINT) END AS pid, CASE WHEN regexp_matches(visit_date, '^([0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{4}-[0-9]{2}-[0-9]{2})( [0-9]{2}:[0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(replace(visit_date, '/', '-') AS TIMESTAMP) END AS d, 0 AS src FROM receptor_results
  UNION ALL SELECT CASE WHEN regexp_matches(regexp_replace(participant_id, '^\s+|\s+$', '', 'g'), '^[0-9]+$') THEN TRY_CAST(regexp_replace(participant_id, '^\s+|\s+$', '', 'g') AS BIGINT) END, CASE WHEN regexp_matches(collection_date, '^([0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{4}-[0-9]{2}-[0-9]{2})( [0-9]{2}:[0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(replace(collection_date, '/', '-') AS TIMESTAMP) END, 1 FROM copy_number_calls
  UNION ALL SELECT CASE WHEN regexp_matches(regexp_replace(participant_id, '^\s+|\s+$', '', 'g'), '^[0-9]+$') THEN TRY_CAST(regexp_replace(participant_id, '^\s+|\s+$', '', 'g') AS BIGINT) END, CASE WHEN regexp_matches(collection_date, '^([0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{4}-[0-9]{2}-[0-9]{2})( [0-9]{2}:[0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(replace(collection_date, '/', '-') AS TIMESTAMP) END, 2 FROM sequence_variants
)
SELECT pid AS Participant_ID, min(d) AS first_date, max(d) AS last_date, count(DISTINCT d) AS dates,
       count(*) FILTER (WHERE src = 0) AS receptor_rows, count(*) FILTER (WHERE src = 1) AS copy_number_rows, count(*) FILTER (WHERE src = 2) AS variant_rows
FROM t WHERE pid IS NOT NULL AND d IS NOT NULL GROUP BY pid
