-- Three columns of every library row.
SELECT library_id, participant_id, bems_id FROM library_metadata
