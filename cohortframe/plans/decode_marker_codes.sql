-- Marker label of every receptor result.
SELECT r.row_ord, r.marker_id, CASE WHEN m.marker_id IS NOT NULL THEN m.display_name ELSE CAST(r.marker_id AS VARCHAR) END AS Marker FROM receptor_results r LEFT JOIN marker_codes m ON r.marker_id = m.marker_id
