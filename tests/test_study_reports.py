"""Releases, laboratory reports and genomic results against rows worked out by hand."""

import datetime

import pytest
from pyspark.sql import functions as F

from cohortframe.plans import genomics, laboratory, release, summary
from cohortframe.sources.schemas import SCHEMAS
from cohortframe.sources.tables import StudyTables, scan_by_label, scan_table
from tests.helpers import GENE_CODES, MARKER_CODES, norm, stored, ts

D1, D2, D3 = "2020/01/01", "2020-02-01", "2020/03/01 10:00:00"


def got(df, *columns):
    return sorted((tuple(norm(v) for v in r) for r in df.select(*columns).collect()), key=repr)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A small study made up for these tests."""
    root = str(tmp_path_factory.mktemp("study"))

    def receptor(n, pid, date, marker, status, modified="2020-06-01T00:00:00"):
        return {"row_ord": n, "participant_id": pid, "visit_date": date, "marker_id": marker, "status": status, "modified": ts(modified)}

    def call(n, date, gene, result, reported=True, pid="101"):
        return {"row_ord": n, "participant_id": pid, "collection_date": date, "gene_id": gene, "copy_number_result": result,
                "copy_number": float(n), "reported": reported, "modified": ts("2020-06-01T00:00:00")}

    def variant(n, date, fraction, result="Pathogenic", start=5, reported=True):
        return {"row_ord": n, "participant_id": "101", "collection_date": date, "gene_id": 5, "position_start": start, "position_end": 9,
                "reference_base": None, "variant_base": "T", "result_type": result, "protein_change": f"p{n}", "allele_fraction": fraction,
                "reported": reported, "modified": ts("2020-06-01T00:00:00")}

    rows = {
        "marker_codes": MARKER_CODES,
        "gene_codes": GENE_CODES,
        "receptor_results": [
            receptor(1, "101", D1, 1, "Positive", "2020-01-03T12:00:00"), receptor(2, " 0101", D1, 1, "Negative"),
            receptor(3, "101", D1, 2, "Negative"), receptor(4, "101", D1, 3, "Negative"),
            receptor(5, "101", D3, 1, "Positive"), receptor(6, "x", D1, 1, "Positive"), receptor(7, "101", D1, 99, "Positive"),
        ],
        "copy_number_calls": [call(1, D1, 1, "Gain"), call(2, D1, 1, None), call(3, D1, 77, "Loss"), call(4, D1, 1, "Loss", False), call(5, D1, 2, "Gain", pid="300")],
        "sequence_variants": [variant(1, D1, 0.1), variant(2, D2, None), variant(3, D3, 0.3), variant(4, D3, 0.4), variant(5, D1, 0.9, "Benign", 6), variant(6, D1, 0.9, "Pathogenic", 7, False)],
        "specimens": [
            {"row_ord": 1, "bems_id": "B1", "participant_id": "101", "collection_date": D1, "site": "Breast"},
            {"row_ord": 2, "bems_id": "B1", "participant_id": "101", "collection_date": D1, "site": "Breast"},
            {"row_ord": 3, "bems_id": "B2", "participant_id": "101", "collection_date": D2, "site": None},
        ],
        "library_metadata": [
            {"library_id": f"L{i}", "participant_id": "101", "sample_code": "S", "library_type": "Exome", "bems_id": b, "read_count": n, "sequenced_at": ts("2021-05-31T23:59:59")}
            for i, b, n in [(1, "B1", 10), (1, "B1", 10), (2, "B1", 20), (3, "B2", 30), (4, "B2", None), (5, "B9", 5), (6, None, 5)]
        ],
        "study_documents": [
            {"doc_id": i, "participant_id": p, "doc_type": "Report", "created": ts(t)}
            for i, p, t in [(1, "101", "2020-01-01T00:00:00"), (2, "101", "2019-12-31T23:59:59"), (3, "101", "2020-03-01T10:00:00"), (4, None, "2021-01-01T00:00:00"), (5, "555", "2021-01-01T00:00:00")]
        ],
        "api_responses": [
            {"response_id": i, "schema_name": "study", "query_name": "receptor_status", "fetched_at": ts(t), "body": "{}"}
            for i, t in [(1, "2020-02-01T00:00:00"), (2, "2020-07-01T00:00:00")]
        ],
    }
    for name, content in rows.items():
        stored(spark, root, name, content)
    return StudyTables(spark, root)


def test_allele_fractions_with_the_last_known_earlier_one(tables):
    rows = genomics.allele_fraction_trend(tables).where("Position_Start = 5")
    day = "2020-0{}-01T00:00:00".format
    assert got(rows, "Date", "Allele_Fraction", "Previous_Date", "Previous_Fraction") == [
        (day(1), 0.1, None, None), (day(2), None, day(1), 0.1), ("2020-03-01T10:00:00", 0.4, day(1), 0.1),
    ]


def test_gene_alterations_join_both_kinds(tables):
    rows = genomics.gene_alterations(tables).where((F.col("Date") == "2020-01-01") & (F.col("Participant_ID") == 101))
    assert got(rows, "Gene", "Copy_Number_Result", "variants", "pathogenic") == [
        ("77", "Loss", 0, 0), ("BRCA1", None, 2, 1), ("ERBB2", None, 0, 0),
    ]


def test_read_depth_counts_linked_libraries_once(tables):
    rows = laboratory.library_read_depth(tables)
    assert got(rows, "Library_Type", "Month", "libraries", "p10_reads", "p50_reads", "p90_reads") == [("Exome", "2021-05-01", 4, 10, 20, 30)]


def test_turnaround_takes_the_first_entry_of_a_case(tables):
    rows = laboratory.receptor_turnaround(tables).where("Marker = 'ER'")
    assert got(rows, "Site", "cases", "p50_days", "p90_days") == [("Breast", 1, 2.5, 2.5)]


def test_documents_follow_the_last_biopsy_date(tables):
    assert got(laboratory.document_index(tables), "doc_id", "Participant_ID", "Biopsy_Date") == [
        (1, 101, "2020-01-01T00:00:00"), (2, 101, None), (3, 101, "2020-03-01T10:00:00"), (5, 555, None),
    ]


def test_samples_take_the_last_determined_subtype(tables):
    rows = laboratory.sample_subtypes(tables).where("Library_ID IN ('L1', 'L3')")
    assert got(rows, "Library_ID", "Subtype", "Age_Days") == [("L1", "Triple Negative", 0), ("L3", "Triple Negative", 31)]


def test_release_accounts_for_every_row(tables, workdir):
    rows = release.release_tables(tables, workdir)
    assert got(rows.where("source = 'receptor_results'"), "row_ord", "outcome") == [
        (1, "superseded"), (2, "kept"), (3, "kept"), (4, "kept"), (5, "kept"), (6, "quarantined"), (7, "quarantined"),
    ]
    assert got(rows.where("source = 'copy_number_calls'"), "row_ord", "outcome") == [
        (1, "superseded"), (2, "superseded"), (3, "quarantined"), (4, "kept"), (5, "kept"),
    ]
    assert tables.spark.read.parquet(f"{workdir}/manifest").agg(F.sum("rows")).first()[0] == 18


def test_cuts_differ_by_later_entries_only(tables):
    cut = lambda month: datetime.datetime(2020, month, 1, tzinfo=datetime.timezone.utc)
    rows = release.data_cut_changes(tables, cut(2), cut(7)).where("Date = '2020-01-01' AND Item IN ('ER', 'PR', 'AR', 'Subtype')")
    assert got(rows.where("Participant_ID = 101"), "Item", "Earlier_Value", "Later_Value") == [
        ("ER", "Positive", "Negative"), ("PR", None, "Negative"), ("Subtype", "Undetermined", "Triple Negative"),
    ]
    assert release.data_cut_changes(tables, cut(7), cut(7)).isEmpty()


def test_shared_summary_hides_ids_and_dates(tables, workdir):
    full = summary.patient_summary(tables, summary.SummaryParams(id_range=None))
    shared = release.share_summary(full, workdir, "made up for this test")
    assert got(shared.where("ERBB2 IS NOT NULL OR ER IS NOT NULL"), "Study_Day", "ER") == [(0, "Negative"), (60, "Positive")]
    assert not {"Participant_ID", "Date"} & set(shared.columns)
    again = release.participant_code(F.lit(101), "made up for this test")
    other = release.participant_code(F.lit(101), "another secret")
    codes = tables.spark.range(1).select(again.alias("a"), other.alias("b")).first()
    assert codes["a"] in {r[0] for r in shared.select("Participant_Code").collect()} and codes["a"] != codes["b"]


def test_reconciling_ignores_later_corrections(spark, tables):
    returned = spark.createDataFrame(
        [(1, 0, "101", D1, "ER", "Positive"), (2, 0, "101", D1, "PR", "Positive"), (2, 1, "101", D2, None, "Positive"), (2, 2, "101", D3, "ER", "Positive")],
        "response_id long, row_index int, Participant_ID string, Date string, Marker string, Status string",
    )
    assert got(release.reconcile_receptor(tables, returned), "Marker", "response_id", "Stored_Status", "outcome") == [
        ("PR", 2, "Negative", "different"), (None, 2, None, "missing"),
    ]


def test_summary_shows_the_chosen_value_columns(tables):
    params = summary.SummaryParams(id_range=None, cnv_values=("Copy Number Result", "Copy Number"), mutation_values=("Protein Change",))
    row = summary.patient_summary(tables, params).where("Participant_ID = 101 AND Date = '2020-01-01'").first()
    assert (row["ERBB2_Copy_Number"], row["ERBB2_Copy_Number_Result"], row["BRCA1"], row["Subtype"]) == (2.0, None, "p5", "Triple Negative")


def test_subtype_does_not_depend_on_the_marker_columns_shown(tables):
    usual = summary.patient_summary(tables, summary.SummaryParams(id_range=None))
    for shown in (("Lab Comment", "Modified"), ("Status", "Modified")):
        rows = summary.patient_summary(tables, summary.SummaryParams(id_range=None, marker_values=shown, cnv_values=("Modified", "Gene")))
        assert got(rows.where("Subtype IS NOT NULL"), "Participant_ID", "Date", "Subtype") == got(usual.where("Subtype IS NOT NULL"), "Participant_ID", "Date", "Subtype")
        assert dict(rows.dtypes)["ER_Modified"] == "timestamp" and not [c for c in rows.columns if c.startswith("_")]
        assert rows.where("Date = '2020-01-01' AND Participant_ID = 101").first()["ERBB2_Gene"] == "ERBB2"
    with pytest.raises(ValueError):
        summary.patient_summary(tables, summary.SummaryParams(marker_values=("Participant ID",)))


def test_ids_compare_as_numbers_beside_label_filters(tables):
    filters = [("participant_id", "lt", 300), ("gene_id/display_name", "in", ["ERBB2", "CCND1"]), ("participant_id", "gte", 20)]
    rows = scan_by_label(tables, "copy_number_calls", filters)
    assert got(rows, "Gene", "Copy Number Result") == [("ERBB2", "Gain"), ("ERBB2", "Loss"), ("ERBB2", None)]
    assert scan_by_label(tables, "receptor_results", [("marker_id/display_name", "eq", "ER"), ("participant_id", "eq", 101)]).count() == 3


def test_label_filters_mix_with_stored_fields(tables):
    rows = scan_table(tables, "copy_number_calls", [("gene_id/display_name", "in", ["ERBB2", "77"]), ("reported", "eq", True)])
    assert got(rows, "row_ord") == [(1,), (2,)]
    assert rows.columns == list(SCHEMAS["copy_number_calls"].names)
    with pytest.raises(ValueError):
        scan_table(tables, "copy_number_calls", [("status/display_name", "eq", "x")])
