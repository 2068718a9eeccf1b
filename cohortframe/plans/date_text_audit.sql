-- Every stored date text, the timestamp it stands for, and its rows.
WITH t AS (
  SELECT visit_date AS date_text FROM receptor_results UNION ALL SELECT collection_date FROM copy_number_calls
  UNION ALL SELECT collection_date FROM sequence_variants UNION ALL SELECT collection_date FROM specimens
)
SELECT date_text, CASE WHEN regexp_matches(date_text, '^([0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{4}-[0-9]{2}-[0-9]{2})( [0-9]{2}:[0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(replace(date_text, '/', '-') AS TIMESTAMP) END AS parsed, count(*) AS rows FROM t GROUP BY date_text
