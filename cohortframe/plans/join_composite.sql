-- Libraries with their specimens and the receptor results of the library's participant on the collection date.
SELECT l.library_id AS Library_ID, l.participant_id AS Participant_ID_x, l.sample_code AS Sample_Code, l.library_type AS Protocol_Library_Type,
       l.bems_id AS Sample_BEMS_ID, s.participant_id AS Participant_ID_y, s.bems_id AS BEMS_ID, s.collection_date AS Collection_Date,
       r.participant_id, r.visit_date, CASE WHEN m.marker_id IS NOT NULL THEN m.display_name ELSE CAST(r.marker_id AS VARCHAR) END AS Marker, r.status
FROM library_metadata l JOIN specimens s ON l.bems_id = s.bems_id
JOIN receptor_results r ON r.visit_date = s.collection_date AND r.participant_id = l.participant_id
LEFT JOIN marker_codes m ON r.marker_id = m.marker_id
