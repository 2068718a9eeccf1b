-- Gene symbol of every copy-number call.
SELECT c.row_ord, c.gene_id, CASE WHEN g.gene_id IS NOT NULL THEN g.display_name ELSE CAST(c.gene_id AS VARCHAR) END AS Gene FROM copy_number_calls c LEFT JOIN gene_codes g ON c.gene_id = g.gene_id
