-- Recoded status with missing-value tokens as NULL.
SELECT row_ord, CASE WHEN (CASE WHEN status IN ('Positive', 'High Expression') THEN 'Positive' WHEN status IN ('Negative', 'Equivocal', 'Low Expression') THEN 'Negative' ELSE status END) IN ('Insufficient', 'NA', 'N/A', 'null', '') THEN NULL ELSE CASE WHEN status IN ('Positive', 'High Expression') THEN 'Positive' WHEN status IN ('Negative', 'Equivocal', 'Low Expression') THEN 'Negative' ELSE status END END AS Status FROM receptor_results
