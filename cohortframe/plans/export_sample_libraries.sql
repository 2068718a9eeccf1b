-- Libraries of sample code SC00-000003.
SELECT library_id AS Library_ID, participant_id AS Participant_ID, sample_code AS Sample_Code, library_type AS Protocol_Library_Type,
       bems_id AS Sample_BEMS_ID, read_count AS Read_Count, sequenced_at AS Sequenced_At
FROM library_metadata WHERE sample_code = 'SC00-000003'
