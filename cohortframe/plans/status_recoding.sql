-- Recoding of every stored receptor status.
SELECT status, CASE WHEN status IN ('Positive', 'High Expression') THEN 'Positive' WHEN status IN ('Negative', 'Equivocal', 'Low Expression') THEN 'Negative' ELSE status END AS recoded, count(*) AS rows FROM receptor_results GROUP BY status
