-- Library rows without exact repeats.
SELECT DISTINCT * FROM library_metadata
