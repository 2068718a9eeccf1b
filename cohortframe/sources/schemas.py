"""Declared schemas of the stored study tables and their display headers.

Tables are read with these schemas instead of inferring them, so a job fails fast on a
changed export and never pays for schema discovery. ``HEADERS`` maps stored field names to the
display headers users see; ``HIDDEN`` lists fields that are never shown.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, StructType] = {
    "receptor_results": _schema(
        ("row_ord", LongType()),
        ("participant_id", StringType()),
        ("visit_date", StringType()),
        ("marker_id", IntegerType()),
        ("status", StringType()),
        ("lab_comment", StringType()),
        ("modified", TimestampType()),
    ),
    "copy_number_calls": _schema(
        ("row_ord", LongType()),
        ("participant_id", StringType()),
        ("collection_date", StringType()),
        ("gene_id", IntegerType()),
        ("copy_number_result", StringType()),
        ("copy_number", DoubleType()),
        ("reported", BooleanType()),
        ("modified", TimestampType()),
    ),
    "sequence_variants": _schema(
        ("row_ord", LongType()),
        ("participant_id", StringType()),
        ("collection_date", StringType()),
        ("gene_id", IntegerType()),
        ("position_start", LongType()),
        ("position_end", LongType()),
        ("reference_base", StringType()),
        ("variant_base", StringType()),
        ("variant_type", StringType()),
        ("protein_variant_type", StringType()),
        ("result_type", StringType()),
        ("protein_change", StringType()),
        ("allele_fraction", DoubleType()),
        ("reported", BooleanType()),
        ("modified", TimestampType()),
    ),
    "specimens": _schema(
        ("row_ord", LongType()),
        ("bems_id", StringType()),
        ("participant_id", StringType()),
        ("collection_date", StringType()),
        ("specimen_type", StringType()),
        ("site", StringType()),
    ),
    "library_metadata": _schema(
        ("library_id", StringType()),
        ("participant_id", StringType()),
        ("sample_code", StringType()),
        ("library_type", StringType()),
        ("bems_id", StringType()),
        ("read_count", LongType()),
        ("sequenced_at", TimestampType()),
    ),
    "marker_codes": _schema(
        ("marker_id", IntegerType()),
        ("display_name", StringType()),
    ),
    "gene_codes": _schema(
        ("gene_id", IntegerType()),
        ("display_name", StringType()),
        ("chromosome", StringType()),
    ),
    "api_responses": _schema(
        ("response_id", LongType()),
        ("schema_name", StringType()),
        ("query_name", StringType()),
        ("fetched_at", TimestampType()),
        ("body", StringType()),
    ),
    "study_documents": _schema(
        ("doc_id", LongType()),
        ("participant_id", StringType()),
        ("doc_type", StringType()),
        ("title", StringType()),
        ("file_name", StringType()),
        ("created", TimestampType()),
        ("content", StringType()),
    ),
}

# Display headers of stored fields, per table, in the order they are shown.
HEADERS: dict[str, dict[str, str]] = {
    "receptor_results": {
        "participant_id": "Participant ID",
        "visit_date": "Date",
        "marker_id": "Marker",
        "status": "Status",
        "lab_comment": "Lab Comment",
        "modified": "Modified",
    },
    "copy_number_calls": {
        "participant_id": "Participant ID",
        "collection_date": "Collection Date",
        "gene_id": "Gene",
        "copy_number_result": "Copy Number Result",
        "copy_number": "Copy Number",
        "reported": "Reported",
        "modified": "Modified",
    },
    "sequence_variants": {
        "participant_id": "Participant ID",
        "collection_date": "Collection Date",
        "gene_id": "Gene",
        "position_start": "Position Start",
        "position_end": "Position End",
        "reference_base": "Reference Base",
        "variant_base": "Variant Base",
        "variant_type": "Variant Type",
        "protein_variant_type": "Protein Variant Type",
        "result_type": "Result Type",
        "protein_change": "Protein Change",
        "allele_fraction": "Allele Fraction",
        "reported": "Reported",
        "modified": "Modified",
    },
    "specimens": {
        "participant_id": "Participant ID",
        "bems_id": "BEMS ID",
        "collection_date": "Collection Date",
        "specimen_type": "Specimen Type",
        "site": "Site",
    },
    "library_metadata": {
        "library_id": "Library ID",
        "participant_id": "Participant ID",
        "sample_code": "Sample Code",
        "library_type": "Protocol[Library_Type]",
        "bems_id": "Sample[BEMS_ID]",
        "read_count": "Read Count",
        "sequenced_at": "Sequenced At",
    },
}

# Fields kept in storage but never shown (the arrival sequence).
HIDDEN: dict[str, tuple[str, ...]] = {
    "receptor_results": ("row_ord",),
    "copy_number_calls": ("row_ord",),
    "sequence_variants": ("row_ord",),
    "specimens": ("row_ord",),
}

# Coded fields and the lookup list each one points to: (field, list table, list key column).
LOOKUP_FIELDS: dict[str, tuple[tuple[str, str, str], ...]] = {
    "receptor_results": (("marker_id", "marker_codes", "marker_id"),),
    "copy_number_calls": (("gene_id", "gene_codes", "gene_id"),),
    "sequence_variants": (("gene_id", "gene_codes", "gene_id"),),
}
