"""Shared helpers: building stored-form tables from rows and comparing results."""

from __future__ import annotations

import datetime

from cohortframe.sources.schemas import SCHEMAS


def stored(spark, folder, name, rows):
    """Write ``rows`` (dicts) as the stored table ``name`` under ``folder``."""
    schema = SCHEMAS[name]
    tuples = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    spark.createDataFrame(tuples, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def norm(v):
    if v is None:
        return None
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (bool, int)):
        return v
    return str(v)


def rows_of(df):
    return sorted([tuple(norm(x) for x in r) for r in df.collect()], key=repr)


MARKER_CODES = [
    {"marker_id": 1, "display_name": "ER"},
    {"marker_id": 2, "display_name": "PR"},
    {"marker_id": 3, "display_name": "HER2"},
    {"marker_id": 4, "display_name": "Ki-67"},
    {"marker_id": 5, "display_name": "PD-L1"},
    {"marker_id": 6, "display_name": "AR"},
    {"marker_id": 7, "display_name": "EGFR"},
    {"marker_id": 9, "display_name": None},
]
GENE_CODES = [
    {"gene_id": 1, "display_name": "ERBB2"},
    {"gene_id": 2, "display_name": "CCND1"},
    {"gene_id": 3, "display_name": "CDKN2A"},
    {"gene_id": 5, "display_name": "BRCA1"},
    {"gene_id": 6, "display_name": "BRCA2"},
    {"gene_id": 7, "display_name": "PIK3CA"},
    {"gene_id": 8, "display_name": "TP53"},
    {"gene_id": 18, "display_name": "AR"},
    {"gene_id": 19, "display_name": None},
]


def ts(s):
    return datetime.datetime.fromisoformat(s).replace(tzinfo=datetime.timezone.utc)
