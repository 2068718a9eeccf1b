-- Codes missing from their lookup list, with their rows.
SELECT 'receptor_results' AS source, marker_id AS code, count(*) AS rows FROM receptor_results
WHERE marker_id IS NOT NULL AND marker_id NOT IN (SELECT marker_id FROM marker_codes) GROUP BY marker_id
UNION ALL
SELECT 'copy_number_calls', gene_id, count(*) FROM copy_number_calls WHERE gene_id IS NOT NULL AND gene_id NOT IN (SELECT gene_id FROM gene_codes) GROUP BY gene_id
UNION ALL
SELECT 'sequence_variants', gene_id, count(*) FROM sequence_variants WHERE gene_id IS NOT NULL AND gene_id NOT IN (SELECT gene_id FROM gene_codes) GROUP BY gene_id
