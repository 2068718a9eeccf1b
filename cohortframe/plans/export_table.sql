-- Receptor results decoded under display headers, as read back from the export (empty text reads as NULL).
SELECT nullif(r.participant_id, '') AS Participant_ID, nullif(r.visit_date, '') AS Date,
       nullif(CASE WHEN m.marker_id IS NOT NULL THEN m.display_name ELSE CAST(r.marker_id AS VARCHAR) END, '') AS Marker,
       nullif(r.status, '') AS Status, nullif(r.lab_comment, '') AS Lab_Comment, r.modified AS Modified
FROM receptor_results r LEFT JOIN marker_codes m ON r.marker_id = m.marker_id
