-- Each status that was known of a receptor result, with the time during which it was.
WITH rr AS (
  SELECT CASE WHEN regexp_matches(regexp_replace(r.participant_id, '^\s+|\s+$', '', 'g'), '^[0-9]+$') THEN TRY_CAST(regexp_replace(r.participant_id, '^\s+|\s+$', '', 'g') AS BIGINT) END AS pid,
         CASE WHEN regexp_matches(r.visit_date, '^([0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{4}-[0-9]{2}-[0-9]{2})( [0-9]{2}:[0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(replace(r.visit_date, '/', '-') AS TIMESTAMP) END AS d,
         CASE WHEN m.marker_id IS NOT NULL THEN m.display_name ELSE CAST(r.marker_id AS VARCHAR) END AS marker, r.status, r.row_ord, r.modified
  FROM receptor_results r LEFT JOIN marker_codes m ON r.marker_id = m.marker_id
),
e AS (SELECT pid, d, marker, status, row_ord, modified FROM rr WHERE pid IS NOT NULL AND d IS NOT NULL),
moments AS (SELECT DISTINCT pid, d, marker, modified AS since FROM e),
known AS (
  SELECT m.*, e.status, row_number() OVER (PARTITION BY m.pid, m.d, m.marker, since ORDER BY row_ord DESC) AS rn
  FROM moments m JOIN e ON m.pid = e.pid AND m.d = e.d AND m.marker IS NOT DISTINCT FROM e.marker AND e.modified <= since
),
changes AS (
  SELECT *, lag(status) OVER w AS earlier, row_number() OVER w AS place FROM known WHERE rn = 1 WINDOW w AS (PARTITION BY pid, d, marker ORDER BY since)
)
SELECT pid AS Participant_ID, d AS Date, marker AS Marker, status AS Status, since AS Known_From,
       lead(since) OVER (PARTITION BY pid, d, marker ORDER BY since) AS Known_To
FROM changes WHERE place = 1 OR status IS DISTINCT FROM earlier
