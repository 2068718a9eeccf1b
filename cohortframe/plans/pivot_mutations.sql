-- Latest released variant attributes per requested gene.
WITH sv AS (
  SELECT s.row_ord, CASE WHEN regexp_matches(regexp_replace(s.participant_id, '^\s+|\s+$', '', 'g'), '^[0-9]+$') THEN TRY_CAST(regexp_replace(s.participant_id, '^\s+|\s+$', '', 'g') AS BIGINT) END AS pid, CASE WHEN regexp_matches(s.collection_date, '^([0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{4}-[0-9]{2}-[0-9]{2})( [0-9]{2}:[0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(replace(s.collection_date, '/', '-') AS TIMESTAMP) END AS d,
         CASE WHEN g.gene_id IS NOT NULL THEN g.display_name ELSE CAST(s.gene_id AS VARCHAR) END AS gene, s.position_start, s.position_end, s.reference_base, s.variant_base,
         s.variant_type, s.protein_variant_type, s.result_type, s.reported, s.allele_fraction
  FROM sequence_variants s LEFT JOIN gene_codes g ON s.gene_id = g.gene_id
),
kv AS (
  SELECT *, row_number() OVER (PARTITION BY pid, d, gene, position_start, position_end, reference_base, variant_base ORDER BY row_ord DESC) AS rn
  FROM sv WHERE reported AND pid IS NOT NULL AND d IS NOT NULL AND gene IN ('BRCA1', 'BRCA2', 'PIK3CA', 'TP53')
),
wv AS (
  SELECT pid, d,
         arg_max(protein_variant_type, row_ord) FILTER (WHERE gene = 'BRCA1' AND protein_variant_type IS NOT NULL) AS BRCA1_Protein_Variant_Type,
         arg_max(result_type, row_ord) FILTER (WHERE gene = 'BRCA1' AND result_type IS NOT NULL) AS BRCA1_Result_Type,
         arg_max(variant_type, row_ord) FILTER (WHERE gene = 'BRCA1' AND variant_type IS NOT NULL) AS BRCA1_Variant_Type,
         arg_max(protein_variant_type, row_ord) FILTER (WHERE gene = 'BRCA2' AND protein_variant_type IS NOT NULL) AS BRCA2_Protein_Variant_Type,
         arg_max(result_type, row_ord) FILTER (WHERE gene = 'BRCA2' AND result_type IS NOT NULL) AS BRCA2_Result_Type,
         arg_max(variant_type, row_ord) FILTER (WHERE gene = 'BRCA2' AND variant_type IS NOT NULL) AS BRCA2_Variant_Type,
         arg_max(protein_variant_type, row_ord) FILTER (WHERE gene = 'PIK3CA' AND protein_variant_type IS NOT NULL) AS PIK3CA_Protein_Variant_Type,
         arg_max(result_type, row_ord) FILTER (WHERE gene = 'PIK3CA' AND result_type IS NOT NULL) AS PIK3CA_Result_Type,
         arg_max(variant_type, row_ord) FILTER (WHERE gene = 'PIK3CA' AND variant_type IS NOT NULL) AS PIK3CA_Variant_Type,
         arg_max(protein_variant_type, row_ord) FILTER (WHERE gene = 'TP53' AND protein_variant_type IS NOT NULL) AS TP53_Protein_Variant_Type,
         arg_max(result_type, row_ord) FILTER (WHERE gene = 'TP53' AND result_type IS NOT NULL) AS TP53_Result_Type,
         arg_max(variant_type, row_ord) FILTER (WHERE gene = 'TP53' AND variant_type IS NOT NULL) AS TP53_Variant_Type
  FROM kv WHERE rn = 1 GROUP BY pid, d
  HAVING count(variant_type) + count(protein_variant_type) + count(result_type) > 0
)
SELECT pid AS Participant_ID, d AS Date, BRCA1_Protein_Variant_Type, BRCA1_Result_Type, BRCA1_Variant_Type, BRCA2_Protein_Variant_Type, BRCA2_Result_Type, BRCA2_Variant_Type, PIK3CA_Protein_Variant_Type, PIK3CA_Result_Type, PIK3CA_Variant_Type, TP53_Protein_Variant_Type, TP53_Result_Type, TP53_Variant_Type FROM wv
