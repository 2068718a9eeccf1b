-- Libraries without a specimen, with a bad id, or exported more than once.
SELECT DISTINCT library_id, 'no_specimen' AS reason FROM library_metadata l
WHERE bems_id IS NULL OR NOT EXISTS (SELECT 1 FROM specimens s WHERE s.bems_id = l.bems_id)
UNION ALL SELECT DISTINCT library_id, 'bad_id' FROM library_metadata WHERE (CASE WHEN regexp_matches(regexp_replace(participant_id, '^\s+|\s+$', '', 'g'), '^[0-9]+$') THEN TRY_CAST(regexp_replace(participant_id, '^\s+|\s+$', '', 'g') AS BIGINT) END) IS NULL
UNION ALL SELECT library_id, 'repeated' FROM library_metadata GROUP BY library_id HAVING count(*) > 1
