"""Follow-up, variant and validation reports against rows worked out by hand."""

import pytest

from cohortframe.plans import audits, clean, incremental, validation, visits
from cohortframe.sources.tables import StudyTables
from tests.helpers import GENE_CODES, MARKER_CODES, norm, stored, ts

ER, PR, HER2, NO_LABEL, UNLISTED = 1, 2, 3, 9, 99
BRCA1, BRCA2, PIK3CA = 5, 6, 7
JAN, FEB, MAR = (f"2020-0{m}-01" for m in (1, 2, 3))
JAN_, FEB_, MAR_ = (f"{d}T00:00:00" for d in (JAN, FEB, MAR))


def got(df, *columns):
    return sorted((tuple(norm(v) for v in r) for r in df.select(*(columns or df.columns)).collect()), key=repr)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A small study made up for these tests."""
    root = str(tmp_path_factory.mktemp("study"))
    receptor = [
        ("101", JAN, ER, "Positive"), ("0101", JAN, ER, "Negative"), ("101", JAN, PR, "Negative"), ("101", JAN, HER2, "Negative"),
        ("101", FEB, ER, "Insufficient"), ("101", FEB, PR, "Negative"),
        ("101", MAR, ER, "Positive"), ("101", MAR, ER, "Positive"), ("101", MAR, HER2, "Negative"),
        ("x", JAN, ER, "Positive"), ("102", "soon", PR, "Positive"), (None, None, UNLISTED, None),
        ("102", JAN, None, "Positive"), ("102", JAN, NO_LABEL, None),
    ]
    calls = [("101", FEB, 1), ("103", MAR, 77), ("103", MAR, 77), ("103", "?", None)]
    # participant, date, gene, start, end, result type, reported
    found = [
        ("101", JAN, BRCA1, 5, 9, "Pathogenic", True), ("101", JAN, BRCA1, 6, 9, "Likely Pathogenic", True),
        ("101", JAN, BRCA2, 5, 9, "Pathogenic", True), ("101", JAN, PIK3CA, 5, 9, "Benign", True),
        ("102", JAN, BRCA1, 6, 9, "Pathogenic", True), ("102", JAN, BRCA2, 5, 9, "Pathogenic", True),
        ("102", JAN, BRCA2, 5, 9, "Pathogenic", False), ("102", FEB, BRCA1, 6, 9, "Pathogenic", True),
        ("103", "?", None, 9, 5, "Pathogenic", True), ("103", MAR, 78, None, 5, "Pathogenic", True),
    ]
    entered = {"modified": ts("2020-06-01T00:00:00")}
    rows = {
        "marker_codes": MARKER_CODES,
        "gene_codes": GENE_CODES,
        "receptor_results": [
            {"row_ord": i, "participant_id": p, "visit_date": d, "marker_id": m, "status": s, **entered} for i, (p, d, m, s) in enumerate(receptor, 1)],
        "copy_number_calls": [
            {"row_ord": i, "participant_id": p, "collection_date": d, "gene_id": g, "copy_number_result": "Gain", "reported": True, **entered}
            for i, (p, d, g) in enumerate(calls, 1)],
        "sequence_variants": [
            {"row_ord": i, "participant_id": p, "collection_date": d, "gene_id": g, "position_start": a, "position_end": b, "reference_base": "A",
             "variant_base": "T", "result_type": t, "reported": r, **entered} for i, (p, d, g, a, b, t, r) in enumerate(found, 1)],
        "specimens": [
            {"row_ord": i, "bems_id": b, "participant_id": p, "collection_date": d}
            for i, (b, p, d) in enumerate([("B1", "101", JAN), ("B1", "101", JAN), ("B2", "101", FEB), (None, "104", JAN), ("B3", "x", JAN)], 1)],
        "library_metadata": [
            {"library_id": i, "participant_id": p, "bems_id": b} for i, p, b in [
                ("L1", "101", "B1"), ("L2", "101", None), ("L3", "x", "b1"), ("L4", None, "B2"), ("L5", "101", "B3"), ("L5", "101", "B3")]],
    }
    for name, content in rows.items():
        stored(spark, root, name, content)
    return StudyTables(spark, root)


def test_subtype_transitions(tables):
    assert got(visits.subtype_transitions(visits.visits_for(tables))) == [
        (101, JAN_, FEB_, "Triple Negative", "Undetermined"), (101, FEB_, MAR_, "Undetermined", "Luminal A"),
    ]


def test_conversions_skip_other_statuses(tables):
    rows = visits.receptor_conversions(visits.markers_for(tables))
    assert got(rows, "Participant_ID", "Marker", "From_Date", "To_Date", "From_Status", "To_Status") == [
        (101, "ER", JAN_, MAR_, "Negative", "Positive")]


def test_latest_marker_status(tables):
    assert got(visits.latest_marker_status(visits.markers_for(tables))) == [
        (101, "ER", MAR_, "Positive"), (101, "HER2", MAR_, "Negative"), (101, "PR", FEB_, "Negative")]


def test_superseded_results_name_their_replacement(tables):
    rows = incremental.superseded_results(tables)
    assert got(rows, "row_ord", "Marker", "Status", "kept_row_ord", "kept_status", "changed") == [
        (1, "ER", "Positive", 2, "Negative", True), (13, None, "Positive", 14, None, True), (7, "ER", "Positive", 8, "Positive", False),
    ]


def test_timeline_counts_every_parseable_row(tables):
    assert got(visits.participant_timeline(tables)) == [
        (101, JAN_, MAR_, 3, 9, 1, 4), (102, JAN_, FEB_, 2, 2, 0, 4), (103, MAR_, MAR_, 1, 0, 2, 1)]


def test_specimen_coverage(tables):
    assert got(visits.specimen_result_coverage(tables)) == [
        (1, "B1", 101, JAN_, True, False, True), (2, "B1", 101, JAN_, True, False, True),
        (3, "B2", 101, FEB_, True, True, False), (4, None, 104, JAN_, False, False, False)]


def test_unmatched_codes_ignore_nulls_and_unlabelled_ones(tables):
    assert got(audits.unmatched_lookup_codes(tables)) == [
        ("copy_number_calls", 77, 2), ("receptor_results", 99, 1), ("sequence_variants", 78, 1)]


def test_failing_libraries(tables):
    assert got(validation.validate_libraries(tables)) == [
        ("L2", "no_specimen"), ("L3", "bad_id"), ("L3", "no_specimen"), ("L4", "bad_id"), ("L5", "repeated")]


@pytest.mark.parametrize("tag, stored_rows, failures", [
    (validation.tag_receptor_results, 14,
     [(10, "bad_id"), (11, "bad_date"), (12, "bad_date"), (12, "bad_id"), (12, "unknown_marker"), (13, "unknown_marker")]),
    (validation.tag_variant_calls, 10,
     [(10, "bad_span"), (10, "unknown_gene"), (9, "bad_date"), (9, "bad_span"), (9, "unknown_gene")]),
])
def test_every_row_is_clean_or_quarantined(spark, tables, workdir, tag, stored_rows, failures):
    clean, quarantine, counts = validation.run_validation(tag(tables), workdir)
    assert got(spark.read.parquet(quarantine), "row_ord", "reason") == failures
    assert counts == {reason: sum(r == reason for _, r in failures) for _, reason in failures}
    passed = {r.row_ord for r in spark.read.parquet(clean).select("row_ord").collect()}
    assert passed == {*range(1, stored_rows + 1)} - {n for n, _ in failures}


def test_an_unlisted_code_can_be_requested_by_its_text(tables):
    rows = clean.copy_number_long(tables, genes=["77", "ERBB2"])
    assert got(rows, "Gene", "row_ord") == [("77", 2), ("77", 3), ("ERBB2", 1)]
