-- Failed checks of saved responses.
WITH r AS (SELECT response_id, count(*) AS n, any_value(body) AS body FROM api_responses GROUP BY response_id),
c AS (
  SELECT response_id, n, body,
         coalesce(json_valid(body) AND json_type(body) = 'OBJECT', false) AS ok
  FROM r
)
SELECT response_id, 'bad_json' AS reason FROM c WHERE NOT ok
UNION ALL
SELECT response_id, 'row_count' FROM c
WHERE ok AND (json_extract(body, '$.rowCount') IS NULL OR json_extract(body, '$.rows') IS NULL
              OR TRY_CAST(json_extract_string(body, '$.rowCount') AS BIGINT) IS DISTINCT FROM json_array_length(body, '$.rows'))
UNION ALL
SELECT response_id, 'no_columns' FROM c
WHERE ok AND (json_extract(body, '$.columnModel') IS NULL OR json_type(body, '$.columnModel') <> 'ARRAY' OR json_array_length(body, '$.columnModel') = 0)
UNION ALL
SELECT response_id, 'repeated' FROM c WHERE n > 1
