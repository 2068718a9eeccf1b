-- Code and label pairs of both lookup lists.
SELECT 'marker_codes' AS list, marker_id AS code, display_name FROM marker_codes UNION ALL SELECT 'gene_codes', gene_id, display_name FROM gene_codes
