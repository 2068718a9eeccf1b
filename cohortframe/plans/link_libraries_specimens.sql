-- Library and specimen rows with equal specimen ids.
SELECT l.library_id AS Library_ID, l.participant_id AS Participant_ID_x, l.sample_code AS Sample_Code, l.library_type AS Protocol_Library_Type,
       l.bems_id AS Sample_BEMS_ID, s.participant_id AS Participant_ID_y, s.bems_id AS BEMS_ID, s.collection_date AS Collection_Date
FROM library_metadata l JOIN specimens s ON l.bems_id = s.bems_id
