"""Physical plans: no Python UDFs or cartesian products, filters pushed to the scan."""

import contextlib
import io

import pytest

from cohortframe.plans import study_jobs, summary
from cohortframe.sources.tables import StudyTables, scan_table


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return StudyTables(spark, f"{data_root}/sf0.001")


def test_summary_plan_is_native(tables):
    plan = _plan(summary.patient_summary(tables, summary.SummaryParams(id_range=None)))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
    assert "BroadcastHashJoin" in plan


def test_scan_filters_are_pushed(tables):
    df = scan_table(tables, "copy_number_calls", study_jobs.SCAN_TABLE_FILTERS)
    text = _plan(df)
    assert "PushedFilters: [IsNotNull(reported), EqualTo(reported,true), In(gene_id" in text or (
        "EqualTo(reported,true)" in text and "In(gene_id" in text
    )


def test_scan_reads_only_needed_columns(tables):
    plan = _plan(summary.subtype_per_visit(tables, summary.SummaryParams(id_range=None)))
    assert "lab_comment" not in plan and "modified" not in plan


def test_summary_scans_only_the_codes_of_its_labels(tables):
    plan = _plan(summary.patient_summary(tables, summary.SummaryParams(id_range=None)))
    scans = [part.split("\n\n")[0] for part in plan.split(") Scan parquet")[1:]]
    observations = [scan for scan in scans if "row_ord" in scan]
    assert len(observations) == 3 and all("In(marker_id" in scan or "In(gene_id" in scan for scan in observations)


def test_stored_latest_entries_are_not_sorted_again(tables):
    params = summary.SummaryParams(id_range=None)
    assert "Window" not in _plan(summary.wide_visits(summary.marker_rows(tables, params), params, ("ihc",), latest=True))
