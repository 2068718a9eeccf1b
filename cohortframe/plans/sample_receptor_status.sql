-- Receptor results dated on each Exome library's specimen collection day.
WITH rec AS (SELECT r.participant_id, r.visit_date, CASE WHEN m.marker_id IS NOT NULL THEN m.display_name ELSE CAST(r.marker_id AS VARCHAR) END AS Marker, r.status FROM receptor_results r LEFT JOIN marker_codes m ON r.marker_id = m.marker_id),
ls AS (SELECT l.library_id, l.participant_id AS lib_pid, s.bems_id, s.collection_date FROM library_metadata l JOIN specimens s ON l.bems_id = s.bems_id WHERE l.library_type = 'Exome')
SELECT DISTINCT rec.participant_id AS Participant_ID, ls.collection_date AS Collection_Date, ls.library_id AS Library_ID, ls.bems_id AS BEMS_ID, rec.Marker, rec.status AS Status
FROM ls JOIN rec ON rec.visit_date = ls.collection_date AND rec.participant_id = ls.lib_pid
