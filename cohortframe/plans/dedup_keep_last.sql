-- Last stored row per participant text, date text and marker code.
SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY participant_id, visit_date, marker_id ORDER BY row_ord DESC) AS rn FROM receptor_results) WHERE rn = 1
