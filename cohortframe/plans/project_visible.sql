-- receptor_results without its arrival sequence.
SELECT participant_id, visit_date, marker_id, status, lab_comment, modified FROM receptor_results
