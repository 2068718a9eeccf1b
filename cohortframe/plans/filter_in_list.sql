-- Copy-number calls of the requested genes, gene decoded.
SELECT * FROM (SELECT c.row_ord, c.participant_id, c.collection_date, CASE WHEN g.gene_id IS NOT NULL THEN g.display_name ELSE CAST(c.gene_id AS VARCHAR) END AS Gene, c.copy_number_result, c.copy_number, c.reported, c.modified FROM copy_number_calls c LEFT JOIN gene_codes g ON c.gene_id = g.gene_id) WHERE Gene IN ('ERBB2', 'CCND1', 'CDKN2A')
