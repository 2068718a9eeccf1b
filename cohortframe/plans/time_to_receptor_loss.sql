-- The share of participants still ER positive, by days since the first positive date.
WITH rr AS (
  SELECT CASE WHEN regexp_matches(regexp_replace(r.participant_id, '^\s+|\s+$', '', 'g'), '^[0-9]+$') THEN TRY_CAST(regexp_replace(r.participant_id, '^\s+|\s+$', '', 'g') AS BIGINT) END AS pid,
         CASE WHEN regexp_matches(r.visit_date, '^([0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{4}-[0-9]{2}-[0-9]{2})( [0-9]{2}:[0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(replace(r.visit_date, '/', '-') AS TIMESTAMP) END AS d,
         CASE WHEN m.marker_id IS NOT NULL THEN m.display_name ELSE CAST(r.marker_id AS VARCHAR) END AS marker, r.status, r.row_ord, r.modified
  FROM receptor_results r LEFT JOIN marker_codes m ON r.marker_id = m.marker_id
),
kept AS (
  SELECT *, row_number() OVER (PARTITION BY pid, d ORDER BY row_ord DESC) AS rn FROM rr WHERE pid IS NOT NULL AND d IS NOT NULL AND marker = 'ER'
),
known AS (
  SELECT pid, d, status IN ('Positive', 'High Expression') AS positive FROM kept
  WHERE rn = 1 AND status IN ('Positive', 'High Expression', 'Negative', 'Equivocal', 'Low Expression')
),
entered AS (SELECT pid, min(d) AS d FROM known WHERE positive GROUP BY pid),
ends AS (
  SELECT k.pid, bool_or(NOT positive) AS lost, date_diff('day', e.d::DATE, coalesce(min(k.d) FILTER (WHERE NOT positive), max(k.d))::DATE) AS days
  FROM known k JOIN entered e ON k.pid = e.pid AND k.d >= e.d GROUP BY k.pid, e.d
),
steps AS (
  SELECT x.days, (SELECT count(*) FROM ends e WHERE e.days >= x.days) AS at_risk, count(*) AS losses FROM ends x WHERE lost GROUP BY x.days
)
SELECT CAST(days AS INTEGER) AS Days, at_risk, losses, product(1 - losses / at_risk) OVER (ORDER BY days) AS still_positive FROM steps
