"""Histories, identity checks, regions and search against rows worked out by hand."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from cohortframe.functions.parse import parse_date_text, parse_participant_id
from cohortframe.operators.spans import coverage_levels, join_points_to_spans, merge_spans
from cohortframe.plans import histories, search
from cohortframe.sources.schemas import SCHEMAS
from cohortframe.sources.tables import StudyTables
from tests.helpers import GENE_CODES, MARKER_CODES, rows_of, stored, ts

ER, NO_LABEL = 1, 9
TABLES = ("receptor_results", "copy_number_calls", "sequence_variants", "study_documents", "marker_codes", "gene_codes")


@pytest.fixture()
def study(spark, workdir):
    """Builds an export of made-up rows; tables that are not given are empty."""
    def build(**rows):
        for name in TABLES:
            given = rows.get(name, {"marker_codes": MARKER_CODES, "gene_codes": GENE_CODES}.get(name, []))
            filled = [{"row_ord": i, "modified": ts("2020-01-01T00:00:00"), **r} for i, r in enumerate(given)]
            stored(spark, workdir, name, [{k: v for k, v in r.items() if k in SCHEMAS[name].names} for r in filled])
        return StudyTables(spark, workdir)
    return build


def result(pid, date, status, marker=ER, at="2020-01-01T00:00:00", **more):
    return {"participant_id": pid, "visit_date": date, "marker_id": marker, "status": status, "modified": ts(at), **more}


def variant(pid, start, end=None, kind="SNV", bases=("A", "C"), date="2020/01/01", gene=5, reported=True):
    return {"participant_id": pid, "collection_date": date, "gene_id": gene, "position_start": start, "position_end": end if end is not None else start,
            "reference_base": bases[0], "variant_base": bases[1], "variant_type": kind, "reported": reported}


def test_history_follows_entry_numbers_and_merges_equal_statuses(study):
    day = lambda n: f"2020-01-{n:02}T00:00:00"
    table = study(receptor_results=[
        result("101", "2020/01/01", "Positive", at=day(1), row_ord=5), result("0101", "2020-01-01", "Positive", at=day(2), row_ord=6),
        result("101", "2020/01/01", "Negative", at=day(3), row_ord=4),  # made later, numbered earlier
        result("101", "2020/01/01", None, at=day(4), row_ord=7), result("101", "2020/01/01", "Negative", at=day(4), row_ord=8),
        result("101", "2020/01/01", None, at=day(5), row_ord=9), result("101", "2020/01/01", None, at=day(6), row_ord=10),
        result("102", "2020/01/01", None, NO_LABEL, at=day(1), row_ord=11), result("x", "2020/01/01", "Positive", row_ord=12),
    ])
    d = "2020-01-01T00:00:00"
    assert rows_of(histories.result_history(table)) == sorted([
        (101, d, "ER", "Positive", day(1), day(4)), (101, d, "ER", "Negative", day(4), day(5)), (101, d, "ER", None, day(5), None),
        (102, d, None, None, day(1), None)], key=repr)


def test_episodes_end_after_more_than_the_gap(study):
    entry = lambda pid, at: {"participant_id": pid, "modified": ts(at)}
    table = study(
        receptor_results=[entry("101", "2020-01-01T00:00:00"), entry("101", "2020-01-01T00:00:00"), entry(" 0101", "2020-01-31T00:00:00"), entry("?", "2020-01-05T00:00:00")],
        copy_number_calls=[entry("101", "2020-03-01T00:00:00.000001")], sequence_variants=[entry("101", "2020-03-31T00:00:00.000001"), entry("102", "1969-12-31T00:00:00")])
    assert rows_of(histories.testing_episodes(table)) == [
        (101, "2020-01-01T00:00:00", "2020-01-31T00:00:00", 3, 0, 0), (101, "2020-03-01T00:00:00.000001", "2020-03-31T00:00:00.000001", 0, 1, 1),
        (102, "1969-12-31T00:00:00", "1969-12-31T00:00:00", 0, 0, 1)]


def test_share_still_positive(study):
    table = study(receptor_results=[
        result("1", "2020/01/01", "Negative"), result("1", "2020/01/02", "Positive"), result("1", "2020/01/12", "Low Expression"), result("1", "2020/01/20", "Negative"),
        result("2", "2020/01/01", "High Expression"), result("2", "2020/01/11", "Positive"), result("2", "2020/02/11", "Insufficient"),
        result("3", "2020/01/01", "Positive"), result("3", "2020/01/06", "Positive"), result("4", "2020/01/01", "Negative"),
        result("5", "2020/01/01 08:00:00", "Positive"), result("5", "2020/01/01 09:00:00", "Negative"), result("6", "2020/01/01", "Positive"), result("6", "2020/03/01", "Negative")])
    got = rows_of(histories.time_to_receptor_loss(table))
    assert got == [(0, 5, 1, 0.8), (10, 3, 1, round(0.8 * 2 / 3, 6)), (60, 1, 1, 0.0)]


def test_monthly_estimates_match_exact_counts(spark, data_root, workdir):
    tables = StudyTables(spark, f"{data_root}/sf0.01")
    histories.store_monthly_participants(tables, f"{workdir}/months")
    stored_months = spark.read.parquet(f"{workdir}/months")
    seen = set()
    for table, date in histories.OBSERVATIONS.values():
        rows = tables.read(table).select(parse_participant_id("participant_id").alias("p"), parse_date_text(date).alias("d")).dropna()
        seen |= {(r.y * 12 + r.m - 1, r.p) for r in rows.select("p", F.year("d").alias("y"), F.month("d").alias("m")).distinct().collect()}
    for months in (1, 12):
        got = {r.Month.year * 12 + r.Month.month - 1: r.participants_estimate for r in histories.participants_by_period(stored_months, months).collect()}
        assert set(got) == {m for m, _ in seen}
        for month, estimate in got.items():
            exact = len({p for m, p in seen if month - months < m <= month})
            assert abs(estimate - exact) <= 0.05 * exact


def test_spans_match_brute_force(spark):
    rng = random.Random(4)
    spans = [(k, s, s + rng.choice([0, 1, 3, 7, 8, 90, 1000])) for k in "ab" for s in (rng.randrange(-200, 3000) for _ in range(60))]
    points = [(k, p) for k in "abc" for p in range(-250, 4100, 7)]
    frame = spark.createDataFrame(spans, "k string, s long, e long")
    joined = join_points_to_spans(spark.createDataFrame(points, "k string, p long"), frame, ["k"], "p", "s", "e")
    assert sorted(tuple(r) for r in joined.select("k", "p", "s", "e").collect()) == sorted((k, p, s, e) for k, p in points for q, s, e in spans if k == q and s <= p <= e)
    covered = {(k, p) for k, s, e in spans for p in range(s, e + 1)}
    merged = merge_spans(frame, ["k"], "s", "e").collect()
    assert sorted((r.k, p) for r in merged for p in range(r.s, r.e + 1)) == sorted(covered)
    count = lambda k, p: sum(q == k and s <= p <= e for q, s, e in spans)
    levels = coverage_levels(frame, ["k"], "s", "e", "p", "n", bin_positions=100).collect()
    assert sorted((r.k, r.p, r.n) for r in levels) == [(k, p, count(k, p)) for k in "ab" for p in range(-300, 4200) if count(k, p) != count(k, p - 1)]


def rows_shuffled(df):
    """Rows written by each exchange of a query that was run."""
    found, waiting = [], [df._jdf.queryExecution().executedPlan()]
    while waiting:
        node = waiting.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            waiting.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            waiting.append(node.plan())
        if node.nodeName() == "Exchange":
            found.append(node.metrics().apply("shuffleRecordsWritten").value())
        waiting += [node.children().apply(i) for i in range(node.children().size())]
    return found


def test_search(spark, study, workdir):
    report = lambda i, text, kind="Pathology Report": {"doc_id": i, "title": f"t{i}", "doc_type": kind, "content": text, "created": datetime.datetime(2020, 1, 1, tzinfo=datetime.timezone.utc)}
    table = study(study_documents=[
        report(1, "Lobular, LOBULAR! carcinoma"), report(2, "no finding in the tissue"), report(3, "ductal carcinoma of the breast"), report(4, None), report(5, "lobular", "Protocol"),
        report(7, "carcinoma ductal of the breast"), report(8, "lobulár naïve漢字 7")])
    search.store_word_index(table, f"{workdir}/index")
    find = lambda words, k=10: [(r.rank, r.doc_id, r.title) for r in search.search_documents(spark, f"{workdir}/index", words, k).orderBy("rank").collect()]
    assert find("lobular Carcinoma, carcinoma") == [(1, 1, "t1"), (2, 3, "t3"), (3, 7, "t7")]
    assert find("carcinoma", 2) == [(1, 1, "t1"), (2, 3, "t3")]
    assert find("NAÏVE漢字") == [(1, 8, "t8")] and find("absent") == [] and find(" .") == []
