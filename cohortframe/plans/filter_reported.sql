-- Released copy-number calls.
SELECT * FROM copy_number_calls WHERE reported
