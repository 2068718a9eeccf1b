-- Sequence variants decoded under display headers.
SELECT s.participant_id AS Participant_ID, s.collection_date AS Collection_Date, CASE WHEN g.gene_id IS NOT NULL THEN g.display_name ELSE CAST(s.gene_id AS VARCHAR) END AS Gene,
       s.position_start AS Position_Start, s.position_end AS Position_End, s.reference_base AS Reference_Base, s.variant_base AS Variant_Base,
       s.variant_type AS Variant_Type, s.protein_variant_type AS Protein_Variant_Type, s.result_type AS Result_Type,
       s.protein_change AS Protein_Change, s.allele_fraction AS Allele_Fraction, s.reported AS Reported, s.modified AS Modified
FROM sequence_variants s LEFT JOIN gene_codes g ON s.gene_id = g.gene_id
