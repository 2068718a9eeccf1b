"""Saved server responses: envelopes built from stored rows must ingest back to them."""

import json

from pyspark.sql import functions as F

from cohortframe.plans.clean import decoded_markers
from cohortframe.sources.responses import ingest_responses, validate_responses
from cohortframe.sources.tables import StudyTables
from tests.helpers import MARKER_CODES, rows_of, stored

COLUMN_MODEL = [
    {"dataIndex": "ParticipantID", "header": "Participant ID", "hidden": False},
    {"dataIndex": "date", "header": "Date", "hidden": False},
    {"dataIndex": "marker_id", "header": "Marker", "hidden": False},
    {"dataIndex": "status", "header": "Status", "hidden": False},
    {"dataIndex": "lsid", "header": "Lsid", "hidden": True},
]
FIELDS = [
    {"name": "ParticipantID", "type": "string", "lookup": {"schema": "study", "queryName": "Participant", "keyColumn": "ParticipantID"}},
    {"name": "date", "type": "date"},
    {"name": "marker_id", "type": "int", "lookup": {"schema": "lists", "queryName": "marker_codes", "keyColumn": "marker_codes/marker_id"}},
    {"name": "status", "type": "string"},
]


def _envelope(rows, row_count=None):
    return json.dumps({
        "rowCount": len(rows) if row_count is None else row_count,
        "columnModel": COLUMN_MODEL, "metaData": {"fields": FIELDS}, "rows": rows,
    })


def test_envelopes_round_trip_to_decoded_rows(spark, workdir):
    stored(spark, workdir, "marker_codes", MARKER_CODES)
    tables = StudyTables(spark, workdir)
    # Records made up for the test: ids as numbers and as text, a missing key, an unknown code.
    records = [
        {"ParticipantID": 1009, "date": "2019/01/10 00:00:00", "marker_id": 1, "status": "Positive", "lsid": "x"},
        {"ParticipantID": "118", "date": "2019-02-01", "marker_id": 12, "status": None, "extra": 5},
        {"ParticipantID": 1010, "marker_id": 9, "status": "Negative"},
        {"ParticipantID": 1011, "date": "2019/03/05 00:00:00", "marker_id": "3", "status": "Low Expression"},
    ]
    bodies = [(1, "receptor_status", _envelope(records[:2])), (1, "receptor_status", _envelope(records[:2])),
              (2, "receptor_status", _envelope(records[2:])), (3, "other", _envelope([]))]
    responses = spark.createDataFrame(
        [(rid, "study", q, None, b) for rid, q, b in bodies],
        "response_id bigint, schema_name string, query_name string, fetched_at timestamp, body string",
    )
    out = ingest_responses(responses, "receptor_status", lambda _s, name: tables.read(name))
    assert out.columns == ["response_id", "row_index", "Participant_ID", "Date", "Marker", "Status"]
    assert rows_of(out) == sorted([
        (1, 0, "1009", "2019/01/10 00:00:00", "ER", "Positive"),
        (1, 1, "118", "2019-02-01", "12", None),
        (2, 0, "1010", None, None, "Negative"),
        (2, 1, "1011", "2019/03/05 00:00:00", "HER2", "Low Expression"),
    ], key=repr)


def test_each_response_is_read_by_its_own_description(spark, workdir):
    stored(spark, workdir, "marker_codes", MARKER_CODES)
    stored(spark, workdir, "gene_codes", [{"gene_id": 1, "display_name": "ERBB2"}])
    tables = StudyTables(spark, workdir)
    genes = {"schema": "lists", "queryName": "gene_codes", "keyColumn": "gene_codes/gene_id"}
    other = [{**f, "lookup": genes} if f["name"] == "marker_id" else f for f in FIELDS]
    # Made-up records: a whole number with a decimal point, the same as text, and odd column models.
    rows = [{"ParticipantID": 1009.0, "marker_id": 1, "status": "1009.0"}]
    bodies = [
        json.dumps({"columnModel": model, "metaData": {"fields": fields}, "rows": rows})
        for model, fields in [(COLUMN_MODEL, FIELDS), (COLUMN_MODEL, other), ([], FIELDS), (COLUMN_MODEL[:1], FIELDS)]
    ]
    responses = spark.createDataFrame(
        [(i, "study", "q", None, b) for i, b in enumerate(bodies)],
        "response_id bigint, schema_name string, query_name string, fetched_at timestamp, body string",
    )
    out = ingest_responses(responses, "q", lambda _s, name: tables.read(name)).drop("Date")
    assert rows_of(out) == sorted([
        (0, 0, "1009", "ER", "1009.0"), (1, 0, "1009", "ERBB2", "1009.0"), (2, 0, None, None, None), (3, 0, "1009", None, None),
    ], key=repr)


def test_ingest_matches_decoding_of_stored_table(spark, data_root):
    tables = StudyTables(spark, f"{data_root}/sf0.001")
    rr = decoded_markers(tables).select("row_ord", "participant_id", "visit_date", "Marker", "status")
    # Build one envelope per block of 50 stored rows, carrying codes, then ingest them back.
    coded = tables.receptor_results.select(
        (F.col("row_ord") % 1000000).alias("pos"), F.col("row_ord"),
        F.create_map(
            F.lit("ParticipantID"), F.col("participant_id"), F.lit("date"), F.col("visit_date"),
            F.lit("marker_id"), F.col("marker_id").cast("string"), F.lit("status"), F.col("status"),
        ).alias("rec"),
    )
    blocks = coded.groupBy((F.col("pos") / 50).cast("bigint").alias("response_id")).agg(
        F.collect_list(F.struct("row_ord", "rec")).alias("items")
    )
    envelope = F.to_json(F.struct(
        F.size("items").alias("rowCount"),
        F.from_json(F.lit(json.dumps(COLUMN_MODEL)), "array<struct<dataIndex:string,header:string,hidden:boolean>>").alias("columnModel"),
        F.from_json(F.lit(json.dumps({"fields": FIELDS})), "fields array<struct<name:string,type:string,lookup:struct<schema:string,queryName:string,keyColumn:string>>>").alias("metaData"),
        F.transform("items", lambda x: x["rec"]).alias("rows"),
    ))
    responses = blocks.select("response_id", F.lit("study").alias("schema_name"), F.lit("receptor_status").alias("query_name"),
                              F.current_timestamp().alias("fetched_at"), envelope.alias("body"))
    out = ingest_responses(responses, "receptor_status", lambda _s, name: tables.read(name))
    got = out.select("Participant_ID", "Date", "Marker", "Status")
    want = rr.select("participant_id", "visit_date", "Marker", "status")
    assert out.count() == rr.count()
    assert rows_of(got) == rows_of(want)


def test_validate_responses(spark):
    ok = _envelope([{"a": 1}])
    # Bodies made up for the test, including deliberately broken ones.
    bodies = [(1, ok), (2, "not json"), (3, "[1, 2]"), (4, _envelope([{"a": 1}], row_count=5)),
              (5, json.dumps({"rowCount": 0, "rows": []})), (6, ok), (6, ok)]
    df = spark.createDataFrame([(i, "s", "q", None, b) for i, b in bodies],
                               "response_id bigint, schema_name string, query_name string, fetched_at timestamp, body string")
    got = sorted(map(tuple, validate_responses(df).collect()))
    assert got == [(2, "bad_json"), (3, "bad_json"), (4, "row_count"), (5, "no_columns"), (6, "repeated")]


def test_bodies_that_are_not_one_json_object(spark):
    good = '{"rowCount": 0, "columnModel": [{"dataIndex": "a", "header": "A"}], "rows": []}'
    # Made-up damage: text after the object, single quotes, two objects, no object.
    bodies = [good, good + " tail", "{'rowCount': 0}", good + "," + good, "[1]", "5", ""]
    df = spark.createDataFrame([(i, "s", "q", None, b) for i, b in enumerate(bodies)],
                               "response_id long, schema_name string, query_name string, fetched_at timestamp, body string")
    from cohortframe.sources.responses import validate_responses
    got = sorted((r.response_id, r.reason) for r in validate_responses(df).collect())
    assert got == [(i, "bad_json") for i in range(1, 7)]
