-- Subtype per participant and biopsy date from the latest ER, PR and HER2 statuses.
WITH decoded AS (
  SELECT r.row_ord,
         CASE WHEN regexp_matches(regexp_replace(r.participant_id, '^\s+|\s+$', '', 'g'), '^[0-9]+$')
              THEN TRY_CAST(regexp_replace(r.participant_id, '^\s+|\s+$', '', 'g') AS BIGINT) END AS pid,
         CASE WHEN regexp_matches(r.visit_date, '^([0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{4}-[0-9]{2}-[0-9]{2})( [0-9]{2}:[0-9]{2}:[0-9]{2})?$')
              THEN TRY_CAST(replace(r.visit_date, '/', '-') AS TIMESTAMP) END AS d,
         CASE WHEN m.marker_id IS NOT NULL THEN m.display_name ELSE CAST(r.marker_id AS VARCHAR) END AS marker,
         CASE WHEN r.status IN ('Positive', 'High Expression') THEN 'Positive'
              WHEN r.status IN ('Negative', 'Equivocal', 'Low Expression') THEN 'Negative'
              ELSE r.status END AS status
  FROM receptor_results r LEFT JOIN marker_codes m ON r.marker_id = m.marker_id
),
kept AS (
  SELECT pid, d, marker, status,
         row_number() OVER (PARTITION BY pid, d, marker ORDER BY row_ord DESC) AS rn
  FROM decoded
  WHERE pid IS NOT NULL AND d IS NOT NULL AND marker IN ('ER', 'PR', 'HER2', 'Ki-67', 'PD-L1', 'AR')
),
wide AS (
  SELECT pid, d,
         max(status) FILTER (WHERE marker = 'ER') AS er,
         max(status) FILTER (WHERE marker = 'PR') AS pr,
         max(status) FILTER (WHERE marker = 'HER2') AS her2,
         count(status) AS n
  FROM kept WHERE rn = 1 GROUP BY pid, d
)
SELECT pid AS Participant_ID, d AS Date, er AS ER, pr AS PR, her2 AS HER2,
       CASE WHEN (er = 'Positive' OR pr = 'Positive') AND her2 = 'Negative' THEN 'Luminal A'
            WHEN (er = 'Positive' OR pr = 'Positive') AND her2 = 'Positive' THEN 'Luminal B'
            WHEN er = 'Negative' AND pr = 'Negative' AND her2 = 'Negative' THEN 'Triple Negative'
            ELSE 'Undetermined' END AS Subtype
FROM wide WHERE n > 0
