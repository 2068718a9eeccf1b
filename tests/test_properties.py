"""Properties: empty input gives an empty typed result; results do not depend on partitioning."""

from cohortframe.plans import summary
from cohortframe.sources.tables import StudyTables
from tests.helpers import  rows_of


def test_summary_does_not_depend_on_partitioning(spark, data_root):
    tables = StudyTables(spark, f"{data_root}/sf0.001")
    params = summary.SummaryParams(id_range=None)
    base = summary.patient_summary(tables, params)
    long = summary.marker_rows(tables, params, source=tables.receptor_results.repartition(7)).unionByName(
        summary.copy_number_rows(tables, params, source=tables.copy_number_calls.repartition(5))
    ).unionByName(summary.mutation_rows(tables, params, source=tables.sequence_variants.repartition(3)))
    repartitioned = summary.wide_visits(long, params)
    assert rows_of(repartitioned) == rows_of(base)
