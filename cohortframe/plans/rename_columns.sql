-- Visible receptor_results fields under display headers.
SELECT participant_id AS Participant_ID, visit_date AS Date, marker_id AS Marker, status AS Status, lab_comment AS Lab_Comment, modified AS Modified FROM receptor_results
