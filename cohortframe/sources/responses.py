"""Saved responses of the study server's row-select call, turned into tables.

A response body is a JSON envelope: ``columnModel`` (field name, display header, hidden flag
per column), ``metaData.fields`` (type and optional lookup descriptor per field),
``rowCount`` and ``rows`` (objects of JSON scalars). Bodies are parsed with ``from_json``
against a declared envelope schema; rows become maps of typed values, so every value keeps
its text (numbers in their shortest decimal form, booleans as 'true'/'false').

Ingesting keeps, per response, the visible columns of its own column model under their
headers, one output row per element of ``rows`` with its 0-based position. Coded fields are
decoded through the list that the response's own lookup descriptor names; a descriptor keyed by
``ParticipantID`` (the participant register) is never decoded. A response saved more than
once is ingested once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortframe.functions.names import display_to_name, qcol
from cohortframe.operators.lookups import Lookup, decode_column, key_column_name
from cohortframe.session import new_run_folder

ENVELOPE_SCHEMA = (
    "rowCount bigint, columnModel array<struct<dataIndex:string, header:string, hidden:boolean>>, "
    "metaData struct<fields:array<struct<name:string, type:string, "
    "lookup:struct<schema:string, queryName:string, keyColumn:string>>>>, rows array<map<string,variant>>"
)

# Lookup key columns that name the participant register rather than a label list.
REGISTER_KEYS = ("ParticipantID",)


def store_envelopes(responses: DataFrame) -> DataFrame:
    """One row per distinct response_id with its column model, fields and records.

    Bodies are parsed here and nowhere else: the result is written to the shared folder and read
    back. Records are maps of the values' text.
    """
    spark = responses.sparkSession
    envelope = F.from_json("body", ENVELOPE_SCHEMA)
    parsed = responses.dropDuplicates(["response_id"]).select("response_id", envelope.alias("env")).select(
        "response_id", F.col("env.columnModel").alias("cm"), F.col("env.metaData.fields").alias("fields"),
        F.transform("env.rows", lambda r: F.transform_values(r, lambda _, v: v.cast("string"))).alias("records"))
    path = f"{new_run_folder(spark, 'envelopes')}/parsed"
    parsed.write.parquet(path)
    return spark.read.parquet(path)


def _visible_index(header: str) -> Column:
    """Per response: the field name of the visible column with this header (NULL if none)."""
    matches = F.filter(F.col("cm"), lambda c: (c["header"] == F.lit(header)) & ~F.coalesce(c["hidden"], F.lit(False)))
    return F.try_element_at(matches, F.lit(1))["dataIndex"]


def _own_lookup(field: Column) -> Column:
    """The lookup descriptor that a response itself gives for ``field``."""
    return F.try_element_at(F.filter(F.col("fields"), lambda f: f["name"] == field), F.lit(1))["lookup"]


def shown_columns(envelopes: DataFrame) -> list:
    """The distinct visible columns of all column models in order: header, field and lookup.

    There are as many as the server's queries have columns, however many responses were saved.
    """
    visible = F.filter("cm", lambda c: ~F.coalesce(c["hidden"], F.lit(False)))
    columns = envelopes.select("fields", F.posexplode(visible).alias("place", "column")).select(
        "place", F.col("column.header").alias("header"), F.col("column.dataIndex").alias("field"), _own_lookup(F.col("column.dataIndex")).alias("lookup"))
    return columns.groupBy("header", "field", "lookup").agg(F.min("place").alias("place")).orderBy("place", "header", "field", "lookup").collect()


def ingest_responses(
    responses: DataFrame,
    query_name: str,
    resolve_list: Callable[[str, str], DataFrame] | None = None,
    headers: Sequence[str] | None = None,
) -> DataFrame:
    """Decoded table of the records of every saved response to ``query_name``.

    Columns: response_id, row_index, then each visible header (as a plain name). ``headers``
    fixes the output columns; by default they are read from the column models.
    ``resolve_list(schema, list_name)`` returns a lookup list as a DataFrame; without it
    nothing is decoded.
    """
    saved = responses.where(F.col("query_name") == F.lit(query_name))
    envelopes = store_envelopes(saved)
    shown = shown_columns(envelopes) if headers is None or resolve_list else []
    if headers is None:
        headers = list(dict.fromkeys(c["header"] for c in shown))
    rows = envelopes.select("response_id", "cm", "fields", F.posexplode("records").alias("row_index", "record"))
    cols = [F.col("response_id"), F.col("row_index")]
    field_of: dict[str, Column] = {}
    for h in headers:
        idx = _visible_index(h)
        field_of[h] = idx
        cols.append(F.col("record")[idx].alias(display_to_name(h)))
    # Field name behind each header (metadata only), to pick its lookup descriptor.
    table = rows.select(*cols, *[
        c for i, h in enumerate(headers)
        for c in (field_of[h].alias(f"_field_{i}"), _own_lookup(field_of[h]).alias(f"_lookup_{i}"))
    ])
    for i, h in enumerate(headers):
        name = display_to_name(h)
        described = [(c["field"], *c["lookup"]) for c in shown if c["header"] == h and c["lookup"]] if resolve_list else []
        for field, schema, list_name, key_column in described:
            if not list_name or not key_column or key_column in REGISTER_KEYS:
                continue
            lookup = Lookup(resolve_list(schema, list_name), key_column_name(key_column))
            table = decode_column(
                table, name, lookup, match_as_text=True,
                only_when=(F.col(f"_field_{i}") == F.lit(field))
                & F.col(f"_lookup_{i}.schema").eqNullSafe(F.lit(schema))
                & (F.col(f"_lookup_{i}.queryName") == F.lit(list_name))
                & (F.col(f"_lookup_{i}.keyColumn") == F.lit(key_column)),
            )
    out_cols = ["response_id", "row_index"] + [display_to_name(h) for h in headers]
    return table.select(*out_cols)


def validate_responses(responses: DataFrame) -> DataFrame:
    """response_id, reason for unreadable bodies, wrong row counts, missing column models, repeats.

    A body that is not a JSON object is reported as 'bad_json' and not checked further.
    """
    per_id = responses.groupBy("response_id").agg(
        F.count(F.lit(1)).alias("n"), F.first("body").alias("body")
    )
    env = F.from_json("body", ENVELOPE_SCHEMA)
    # As the only element of an array, a body with anything after its object does not parse.
    objects = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), "array<map<string,string>>", {"allowSingleQuotes": "false"})
    readable = F.coalesce((F.size(objects) == 1) & F.get(objects, F.lit(0)).isNotNull(), F.lit(False))
    tagged = per_id.select(
        "response_id", "n", (~readable).alias("bad_json"), env.alias("env")
    )
    checks = [
        ("bad_json", F.col("bad_json")),
        ("row_count", ~F.col("bad_json") & (F.col("env.rowCount").isNull() | (F.col("env.rowCount") != F.coalesce(F.size("env.rows"), F.lit(0))) | F.col("env.rows").isNull())),
        ("no_columns", ~F.col("bad_json") & (F.col("env.columnModel").isNull() | (F.size("env.columnModel") == 0))),
        ("repeated", F.col("n") > 1),
    ]
    reasons = F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in checks]), lambda x: x.isNotNull())
    return tagged.select("response_id", F.explode(reasons).alias("reason"))
