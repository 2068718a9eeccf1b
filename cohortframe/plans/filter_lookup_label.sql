-- Receptor results of the requested markers, by code label.
SELECT * FROM receptor_results WHERE marker_id IN (SELECT marker_id FROM marker_codes WHERE display_name IN ('ER', 'PR', 'HER2', 'Ki-67', 'PD-L1', 'AR'))
