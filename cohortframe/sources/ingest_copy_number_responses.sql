-- Decoded records of saved copy-number responses.
WITH r AS (
  SELECT response_id, any_value(body) AS body FROM api_responses WHERE query_name = 'copy_number_variant' GROUP BY response_id
),
e AS (
  SELECT response_id, body,
         CAST(json_extract(body, '$.columnModel') AS STRUCT(dataIndex VARCHAR, header VARCHAR, hidden BOOLEAN)[]) AS cm,
         CAST(json_array_length(body, '$.rows') AS BIGINT) AS n
  FROM r
),
x AS (SELECT response_id, body, cm, unnest(range(n)) AS i FROM e WHERE n > 0),
t AS (
  SELECT response_id, CAST(i AS INTEGER) AS row_index,
         json_extract_string(json_extract(body, '$.rows[' || i || ']'), '$."' || list_filter(cm, lambda x: x.header = 'Participant ID' AND NOT coalesce(x.hidden, false))[1].dataIndex || '"') AS Participant_ID,
         json_extract_string(json_extract(body, '$.rows[' || i || ']'), '$."' || list_filter(cm, lambda x: x.header = 'Collection Date' AND NOT coalesce(x.hidden, false))[1].dataIndex || '"') AS Collection_Date,
         json_extract_string(json_extract(body, '$.rows[' || i || ']'), '$."' || list_filter(cm, lambda x: x.header = 'Gene' AND NOT coalesce(x.hidden, false))[1].dataIndex || '"') AS Gene,
         json_extract_string(json_extract(body, '$.rows[' || i || ']'), '$."' || list_filter(cm, lambda x: x.header = 'Copy Number Result' AND NOT coalesce(x.hidden, false))[1].dataIndex || '"') AS Copy_Number_Result,
         json_extract_string(json_extract(body, '$.rows[' || i || ']'), '$."' || list_filter(cm, lambda x: x.header = 'Reported' AND NOT coalesce(x.hidden, false))[1].dataIndex || '"') AS Reported
  FROM x
)
SELECT t.response_id, t.row_index, t.Participant_ID, t.Collection_Date, CASE WHEN l.gene_id IS NOT NULL THEN l.display_name ELSE t.Gene END AS Gene, t.Copy_Number_Result, t.Reported
FROM t LEFT JOIN gene_codes l ON CAST(l.gene_id AS VARCHAR) = t.Gene
