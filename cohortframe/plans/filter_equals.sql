-- Exome library rows.
SELECT * FROM library_metadata WHERE library_type = 'Exome'
