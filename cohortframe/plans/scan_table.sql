-- Released copy-number calls of gene codes 1, 2 and 3.
SELECT * FROM copy_number_calls WHERE reported = true AND gene_id IN (1, 2, 3)
