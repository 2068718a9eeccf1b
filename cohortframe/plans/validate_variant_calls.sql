-- Failed checks of sequence variant calls.
SELECT row_ord, 'bad_id' AS reason FROM sequence_variants WHERE (CASE WHEN regexp_matches(regexp_replace(participant_id, '^\s+|\s+$', '', 'g'), '^[0-9]+$') THEN TRY_CAST(regexp_replace(participant_id, '^\s+|\s+$', '', 'g') AS BIGINT) END) IS NULL
UNION ALL SELECT row_ord, 'bad_date' FROM sequence_variants WHERE (CASE WHEN regexp_matches(collection_date, '^([0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{4}-[0-9]{2}-[0-9]{2})( [0-9]{2}:[0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(replace(collection_date, '/', '-') AS TIMESTAMP) END) IS NULL
UNION ALL SELECT row_ord, 'bad_span' FROM sequence_variants WHERE position_start IS NULL OR position_end IS NULL OR position_end < position_start
UNION ALL SELECT row_ord, 'unknown_gene' FROM sequence_variants WHERE gene_id IS NULL OR gene_id NOT IN (SELECT gene_id FROM gene_codes)
