"""Hand-worked cases for the patient summary, the sample linkage and the delimited writer."""

import glob
import os

import pytest

from cohortframe.plans import summary
from cohortframe.sources.delimited import read_delimited, write_delimited
from cohortframe.sources.tables import StudyTables
from tests.helpers import GENE_CODES, MARKER_CODES, rows_of, stored, ts

ER, PR, HER2, EGFR = 1, 2, 3, 7
D = {
    "0110": "2019/01/10 00:00:00", "0201": "2019/02/01 00:00:00", "0305": "2019/03/05 00:00:00",
    "0401": "2019/04/01 00:00:00", "0501": "2019/05/01 00:00:00", "0601": "2019/06/01 00:00:00",
    "0701": "2019/07/01 00:00:00", "0801": "2019/08/01 00:00:00",
}
MARKER_ROWS = [
    (1, "100", D["0110"], ER, "Negative"), (2, "100", D["0110"], ER, "High Expression"),
    (3, "100", D["0110"], HER2, "Equivocal"), (4, "132", D["0201"], PR, "Positive"),
    (5, "132", D["0201"], HER2, "Positive"), (6, "133", D["0305"], ER, "Negative"),
    (7, "133", D["0305"], PR, "Low Expression"), (8, "133", D["0305"], HER2, "Negative"),
    (9, "135", D["0401"], ER, "Negative"), (10, "135", D["0401"], PR, "Negative"),
    (11, "135", D["0401"], HER2, "Positive"), (12, "136", D["0501"], ER, "Positive"),
    (13, "136", D["0501"], HER2, "Negative"), (14, "136", D["0501"], HER2, None),
    (15, "137", D["0601"], ER, "Insufficient"), (16, "147", D["0701"], ER, None),
    (17, "147", None, ER, "Positive"), (18, "99", D["0110"], ER, "Positive"),
    (19, "200", D["0110"], ER, "Positive"), (20, "100", D["0110"], EGFR, "Positive"),
]
CNV_ROWS = [
    (1, "100", D["0110"], 1, "Gain", True), (2, "100", D["0110"], 1, "Loss", False),
    (3, "199", D["0801"], 3, "Loss", True),
]
MUT_ROWS = [
    (1, "132", D["0201"], 8, 10, 10, "C", "T", "SNV", "Missense", "Pathogenic", True),
    (2, "132", D["0201"], 8, 20, 21, "AG", "A", "Deletion", None, "Uncertain", True),
    (3, "199", D["0801"], 8, 10, 10, "C", "T", "SNV", "Missense", "Pathogenic", True),
]


@pytest.fixture()
def golden(spark, workdir):
    modified = ts("2020-01-01T00:00:00")
    stored(spark, workdir, "marker_codes", MARKER_CODES)
    stored(spark, workdir, "gene_codes", GENE_CODES)
    stored(spark, workdir, "receptor_results", [
        dict(row_ord=o, participant_id=p, visit_date=d, marker_id=m, status=s, modified=modified)
        for o, p, d, m, s in MARKER_ROWS
    ])
    stored(spark, workdir, "copy_number_calls", [
        dict(row_ord=o, participant_id=p, collection_date=d, gene_id=g, copy_number_result=r, reported=rep, modified=modified)
        for o, p, d, g, r, rep in CNV_ROWS
    ])
    stored(spark, workdir, "sequence_variants", [
        dict(row_ord=o, participant_id=p, collection_date=d, gene_id=g, position_start=ps, position_end=pe,
             reference_base=rb, variant_base=vb, variant_type=vt, protein_variant_type=pv, result_type=rt,
             reported=rep, modified=modified)
        for o, p, d, g, ps, pe, rb, vb, vt, pv, rt, rep in MUT_ROWS
    ])
    stored(spark, workdir, "library_metadata", [
        dict(participant_id="132", sample_code="S1", library_type="Exome", bems_id="B1", library_id="L1"),
        dict(participant_id="132", sample_code="S1", library_type="Exome", bems_id="B1", library_id="L1"),
        dict(participant_id="132", sample_code="S1", library_type="Transcriptome", bems_id="B1", library_id="L2"),
        dict(participant_id="133", sample_code="S2", library_type="Exome", bems_id=None, library_id="L3"),
        dict(participant_id="135", sample_code="S3", library_type="Exome", bems_id="B9", library_id="L4"),
    ])
    stored(spark, workdir, "specimens", [
        dict(row_ord=1, participant_id="132", bems_id="B1", collection_date=D["0201"]),
        dict(row_ord=2, participant_id="147", bems_id=None, collection_date=D["0305"]),
    ])
    return StudyTables(spark, workdir)


def d(s):
    return f"2019-{s[:2]}-{s[2:]}T00:00:00"


EXPECTED = [
    (100, d("0110"), "Positive", "Negative", None, "Luminal A", None, "Gain", None, None, None),
    (132, d("0201"), None, "Positive", "Positive", "Luminal B", None, None, "Missense", "Uncertain", "Deletion"),
    (133, d("0305"), "Negative", "Negative", "Negative", "Triple Negative", None, None, None, None, None),
    (135, d("0401"), "Negative", "Positive", "Negative", "Undetermined", None, None, None, None, None),
    (136, d("0501"), "Positive", None, None, "Undetermined", None, None, None, None, None),
    (137, d("0601"), "Insufficient", None, None, "Undetermined", None, None, None, None, None),
    (199, d("0801"), None, None, None, None, "Loss", None, "Missense", "Pathogenic", "SNV"),
]
EXPECTED_COLUMNS = [
    "Participant_ID", "Date", "ER", "HER2", "PR", "Subtype", "CDKN2A", "ERBB2",
    "TP53_Protein_Variant_Type", "TP53_Result_Type", "TP53_Variant_Type",
]


def test_summary_with_empty_columns_dropped(golden):
    out = summary.patient_summary(golden, summary.SummaryParams(drop_empty_columns=True))
    assert out.columns == EXPECTED_COLUMNS
    assert rows_of(out) == sorted(EXPECTED, key=repr)


def test_summary_fixed_schema_and_reports(golden, workdir):
    run = summary.run_patient_summary(golden, f"{workdir}/out", summary.SummaryParams(participant=132))
    assert len(run.summary.columns) == 24
    assert run.summary.count() == 7
    assert run.undetermined_visits == 2
    assert sorted(r["Participant_ID"] for r in run.diagnostics.collect()) == [135, 137]
    assert set(run.reports) == {"All_patient_summaries", "132_summary"}
    report = read_delimited(golden.spark, run.reports["All_patient_summaries"], "tsv")
    ids = [r["Participant_ID"] for r in report.collect()]
    assert ids == sorted(ids, key=int)
    single = read_delimited(golden.spark, run.reports["132_summary"], "tsv")
    assert "Participant_ID" not in single.columns and single.count() == 1


def test_cohort_report_replaces_all_patient_report(golden, workdir):
    params = summary.SummaryParams(cohort=summary.COHORT)
    run = summary.run_patient_summary(golden, f"{workdir}/cohort", params)
    assert set(run.reports) == {"Cohort_summaries"}
    rows = read_delimited(golden.spark, run.reports["Cohort_summaries"], "tsv")
    assert [int(r["Participant_ID"]) for r in rows.collect()] == [132, 133, 135, 136, 137]


def test_receptor_groups(golden):
    out = summary.receptor_group_per_visit(golden, summary.SummaryParams(id_range=(100, 200)))
    got = {r["Participant_ID"]: r["Receptor_Group"] for r in out.collect()}
    assert got == {100: "HR Positive", 136: "HR Positive", 132: "HER2", 135: "HER2", 133: "Triple Negative", 137: None}


STRICT = [
    ("132", D["0201"], "L1", "B1", "PR", "Positive"),
    ("132", D["0201"], "L1", "B1", "HER2", "Positive"),
]
NULL_MATCHED = [
    ("133", D["0305"], "L3", None, "ER", "Negative"),
    ("133", D["0305"], "L3", None, "PR", "Low Expression"),
    ("133", D["0305"], "L3", None, "HER2", "Negative"),
]


def test_delimited_writer_keeps_values(spark, workdir):
    # One row of awkward text values made up for the test.
    df = spark.createDataFrame([("  padded ", "", None, 'q"t', "a\tb", "NA")], "a string, b string, c string, d string, e string, f string")
    path = write_delimited(df, f"{workdir}/out", "tsv")
    parts = [open(p).read() for p in sorted(glob.glob(os.path.join(path, "part-*")))]
    header = "a\tb\tc\td\te\tf\n"
    assert all(text.startswith(header) for text in parts)
    body = "".join(text[len(header):] for text in parts)
    assert body == '  padded \t\t\t"q""t"\t"a\tb"\tNA\n'
    back = read_delimited(spark, path, "tsv").first()
    assert back["a"] == "  padded " and back["d"] == 'q"t' and back["e"] == "a\tb" and back["f"] == "NA"
    assert back["b"] is None and back["c"] is None
    csv = write_delimited(df, f"{workdir}/csv", "CSV")
    assert "," in open(sorted(glob.glob(os.path.join(csv, "part-*")))[0]).readline()
    with pytest.raises(ValueError):
        write_delimited(df, f"{workdir}/x", "xlsx")
