"""Incremental merges, the refreshed summary and the streams against batch results."""

import random

import pytest
from pyspark.sql import functions as F

from cohortframe.operators import merge
from cohortframe.operators.dedup import dedup_keep_last
from cohortframe.operators.merge import merge_latest, read_stored, unused_folders
from cohortframe.plans import incremental, summary
from cohortframe.sources.tables import StudyTables
from cohortframe.streaming.latest import start_receptor_latest_stream, start_subtype_stream
from tests.helpers import rows_of


def _ranges(df, parts):
    lo, hi = df.agg(F.min("row_ord"), F.max("row_ord")).first()
    step = (hi - lo) // parts + 1
    return [df.where((F.col("row_ord") >= lo + i * step) & (F.col("row_ord") < lo + (i + 1) * step)) for i in range(parts)]


def test_merge_is_order_free_and_idempotent(spark, workdir):
    rnd = random.Random(7)
    rows = [(rnd.choice(["a", "b", None]), rnd.randint(1, 3), i, rnd.choice(["x", None])) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, part int, row_ord int, v string")
    batches = [df.where(F.col("row_ord") % 3 == i) for i in range(3)]
    path = f"{workdir}/latest"
    for b in [batches[2], batches[0], batches[1]]:
        merge_latest(b, path, ["k", "part"], "row_ord", "part")
    before = rows_of(read_stored(spark, path, None))
    again = merge_latest(batches[0], path, ["k", "part"], "row_ord", "part")
    assert not again.changed
    assert rows_of(read_stored(spark, path, None)) == before
    assert before == rows_of(dedup_keep_last(df, ["k", "part"]).select("k", "row_ord", "v", "part"))


def test_upsert_batches_equal_keep_last(spark, data_root, workdir):
    tables = StudyTables(spark, f"{data_root}/sf0.001")
    path = f"{workdir}/receptor"
    parts = _ranges(tables.receptor_results, 3)
    for b in [parts[1], parts[2], parts[0], parts[1]]:
        incremental.upsert_latest_receptor(tables, b, path)
    assert rows_of(incremental.read_latest(tables, path)) == rows_of(incremental.latest_receptor(tables))


def test_refresh_equals_full_summary(spark, data_root, workdir):
    tables = StudyTables(spark, f"{data_root}/sf0.001")
    rr, cn, sv = (_ranges(t, 2) for t in (tables.receptor_results, tables.copy_number_calls, tables.sequence_variants))
    for i in range(2):
        incremental.refresh_summary(tables, f"{workdir}/state", f"{workdir}/summary", rr[i], cn[i], sv[i])
    got = incremental.read_summary(tables, f"{workdir}/summary")
    want = summary.patient_summary(tables, summary.SummaryParams(id_range=None))
    assert got.columns == want.columns
    assert rows_of(got) == rows_of(want)


def test_refresh_deletes_visits_that_become_empty(spark, workdir):
    from tests.helpers import GENE_CODES, MARKER_CODES, stored, ts

    stored(spark, workdir, "marker_codes", MARKER_CODES)
    stored(spark, workdir, "gene_codes", GENE_CODES)
    tables = StudyTables(spark, workdir)
    from cohortframe.sources.schemas import SCHEMAS

    schema = SCHEMAS["receptor_results"]
    first = spark.createDataFrame([(1, "101", "2020/01/01 00:00:00", 1, "Positive", None, ts("2020-01-02T00:00:00"))], schema)
    later = spark.createDataFrame([(2, "101", "2020/01/01 00:00:00", 1, None, None, ts("2020-02-02T00:00:00"))], schema)
    incremental.refresh_summary(tables, f"{workdir}/state", f"{workdir}/summary", receptor_batch=first)
    assert incremental.read_summary(tables, f"{workdir}/summary").count() == 1
    incremental.refresh_summary(tables, f"{workdir}/state", f"{workdir}/summary", receptor_batch=later)
    assert incremental.read_summary(tables, f"{workdir}/summary").count() == 0


def test_a_partition_is_written_by_one_task(spark, workdir):
    rows = spark.range(4000).selectExpr("id AS k", "CAST(id % 12 AS int) AS part", "id AS row_ord").repartition(8)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        merge_latest(rows, f"{workdir}/latest", ["k", "part"], "row_ord", "part")
        merge_latest(rows.selectExpr("k", "part", "row_ord + 1 AS row_ord"), f"{workdir}/latest", ["k", "part"], "row_ord", "part")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    stored = read_stored(spark, f"{workdir}/latest", None)
    assert stored.count() == 4000 and len(stored.inputFiles()) == 12


def _stop(*_args, **_kwargs):
    raise RuntimeError("stopped")


def test_merge_stopped_before_publishing_keeps_the_table(spark, workdir, monkeypatch):
    first = spark.createDataFrame([("a", 1, 1), ("b", 1, 2)], "k string, part int, row_ord int")
    second = spark.createDataFrame([("b", 1, 3)], first.schema)
    path = f"{workdir}/latest"
    merge_latest(first, path, ["k"])
    with monkeypatch.context() as m:
        m.setattr(merge, "_publish", _stop)
        with pytest.raises(RuntimeError):
            merge_latest(second, path, ["k"])
    assert sorted(map(tuple, read_stored(spark, path).collect())) == [("a", 1), ("b", 2)]
    assert len(unused_folders(spark, path)) == 1
    merge_latest(second, path, ["k"])
    assert sorted(map(tuple, read_stored(spark, path).collect())) == [("a", 1), ("b", 3)]


def test_refresh_stopped_before_the_summary_is_completed_by_a_replay(spark, workdir, monkeypatch):
    from cohortframe.sources.schemas import SCHEMAS
    from tests.helpers import GENE_CODES, MARKER_CODES, stored, ts

    stored(spark, workdir, "marker_codes", MARKER_CODES)
    stored(spark, workdir, "gene_codes", GENE_CODES)
    tables = StudyTables(spark, workdir)
    batches = [
        spark.createDataFrame([(i, "101", "2020/01/01", 1, status, None, ts("2020-01-02T00:00:00"))], SCHEMAS["receptor_results"])
        for i, status in enumerate(["Positive", "Negative"])
    ]
    paths = f"{workdir}/state", f"{workdir}/summary"
    incremental.refresh_summary(tables, *paths, receptor_batch=batches[0])
    with monkeypatch.context() as m:
        m.setattr(incremental, "replace_partitions", _stop)
        with pytest.raises(RuntimeError):
            incremental.refresh_summary(tables, *paths, receptor_batch=batches[1])
    assert incremental.read_summary(tables, paths[1]).first()["ER"] == "Positive"
    incremental.refresh_summary(tables, *paths, receptor_batch=batches[1])
    assert incremental.read_summary(tables, paths[1]).first()["ER"] == "Negative"


def test_streams_resume_and_match_batch(spark, data_root, workdir):
    tables = StudyTables(spark, f"{data_root}/sf0.001")
    src, ckpt = f"{workdir}/source", f"{workdir}/ckpt"
    parts = _ranges(tables.receptor_results, 4)
    for p in (parts[3], parts[0]):
        p.coalesce(1).write.mode("append").parquet(src)
    start_receptor_latest_stream(tables, src, f"{workdir}/latest", ckpt, max_files_per_trigger=1).awaitTermination()
    start_subtype_stream(tables, src, f"{workdir}/state", f"{workdir}/subtypes", f"{ckpt}2", max_files_per_trigger=1).awaitTermination()
    for p in (parts[2], parts[1]):
        p.coalesce(1).write.mode("append").parquet(src)
    start_receptor_latest_stream(tables, src, f"{workdir}/latest", ckpt, max_files_per_trigger=1).awaitTermination()
    start_subtype_stream(tables, src, f"{workdir}/state", f"{workdir}/subtypes", f"{ckpt}2", max_files_per_trigger=1).awaitTermination()
    latest = read_stored(spark, f"{workdir}/latest", "part")
    assert rows_of(latest) == rows_of(incremental.latest_receptor(tables))
    subtypes = read_stored(spark, f"{workdir}/subtypes", "part").select("Participant_ID", "Date", "Subtype")
    want = summary.subtype_per_visit(tables, summary.SummaryParams(id_range=None)).select("Participant_ID", "Date", "Subtype")
    assert rows_of(subtypes) == rows_of(want)
