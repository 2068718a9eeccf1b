-- Failed checks of receptor results.
SELECT row_ord, 'bad_id' AS reason FROM receptor_results WHERE (CASE WHEN regexp_matches(regexp_replace(participant_id, '^\s+|\s+$', '', 'g'), '^[0-9]+$') THEN TRY_CAST(regexp_replace(participant_id, '^\s+|\s+$', '', 'g') AS BIGINT) END) IS NULL
UNION ALL SELECT row_ord, 'bad_date' FROM receptor_results WHERE (CASE WHEN regexp_matches(visit_date, '^([0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{4}-[0-9]{2}-[0-9]{2})( [0-9]{2}:[0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(replace(visit_date, '/', '-') AS TIMESTAMP) END) IS NULL
UNION ALL SELECT row_ord, 'unknown_marker' FROM receptor_results WHERE marker_id IS NULL OR marker_id NOT IN (SELECT marker_id FROM marker_codes)
