-- Timestamp of every receptor result's visit date text.
SELECT row_ord, visit_date, CASE WHEN regexp_matches(visit_date, '^([0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{4}-[0-9]{2}-[0-9]{2})( [0-9]{2}:[0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(replace(visit_date, '/', '-') AS TIMESTAMP) END AS Date FROM receptor_results
