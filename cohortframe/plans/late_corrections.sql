-- Receptor results changed by an entry made more than 90 days after the visit.
WITH sup AS (
WITH rr AS (
  SELECT r.row_ord, CASE WHEN regexp_matches(regexp_replace(r.participant_id, '^\s+|\s+$', '', 'g'), '^[0-9]+$') THEN TRY_CAST(regexp_replace(r.participant_id, '^\s+|\s+$', '', 'g') AS BIGINT) END AS pid, CASE WHEN regexp_matches(r.visit_date, '^([0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{4}-[0-9]{2}-[0-9]{2})( [0-9]{2}:[0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(replace(r.visit_date, '/', '-') AS TIMESTAMP) END AS d,
         CASE WHEN m.marker_id IS NOT NULL THEN m.display_name ELSE CAST(r.marker_id AS VARCHAR) END AS marker, CASE WHEN r.status IN ('Positive', 'High Expression') THEN 'Positive' WHEN r.status IN ('Negative', 'Equivocal', 'Low Expression') THEN 'Negative' ELSE r.status END AS status, r.status AS stored_status
  FROM receptor_results r LEFT JOIN marker_codes m ON r.marker_id = m.marker_id
),
keyed AS (SELECT * FROM rr WHERE pid IS NOT NULL AND d IS NOT NULL),
kept AS (SELECT pid, d, marker, max(row_ord) AS kept_row_ord, arg_max_null(stored_status, row_ord) AS kept_status FROM keyed GROUP BY pid, d, marker)
SELECT k.row_ord, k.pid AS Participant_ID, k.d AS Date, k.marker AS Marker, k.stored_status AS Status, t.kept_row_ord, t.kept_status,
       k.stored_status IS DISTINCT FROM t.kept_status AS changed
FROM keyed k JOIN kept t ON k.pid = t.pid AND k.d = t.d AND k.marker IS NOT DISTINCT FROM t.marker
WHERE k.row_ord <> t.kept_row_ord
),
lagged AS (
  SELECT sup.*, (epoch(r.modified) - epoch(sup.Date)) / 86400.0 AS lag_days
  FROM sup JOIN receptor_results r ON r.row_ord = sup.kept_row_ord
  WHERE sup.changed
)
SELECT row_ord, Participant_ID, Date, Marker, Status, kept_row_ord, kept_status, lag_days FROM lagged WHERE lag_days > 90
