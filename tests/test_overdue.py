"""The overdue list under different orders of arrival, with rows made up for the test."""

import itertools

from cohortframe.sources.schemas import SCHEMAS
from cohortframe.streaming.overdue import overdue_specimens, start_overdue_stream
from tests.helpers import ts

SPECIMENS = [(1, "B1", "101", "2020/01/01"), (2, None, "0101", "2020-01-01"), (3, "B3", "102", "2020/01/01 06:00:00"), (4, "B4", "103", "2020/01/01"),
             (5, "B5", "x", "2020/01/01"), (6, "B6", "104", "soon"), (7, "B7", "105", "2020/06/01"), (8, "B8", "106", "2020/01/01")]
# Results of 101 come a moment late, of 102 on another time of day, of 103 in time.
RESULTS = [("101", "2020/01/01", "2020-03-31T00:00:00.000001"), ("102", "2020/01/01", "2020-01-02T00:00:00"), ("103", "2020/01/01", "2020-03-31T00:00:00"),
           ("103", "2020/01/01", "2020-08-01T00:00:00"), ("?", None, "2020-08-30T00:00:00")]


def frame(spark, table, rows, names):
    schema = SCHEMAS[table]
    return spark.createDataFrame([tuple(dict(zip(names, row)).get(n) for n in schema.names) for row in rows], schema)


def test_list_does_not_depend_on_the_order_of_arrival(spark, workdir):
    for turn, order in enumerate(itertools.islice(itertools.permutations(range(3)), 0, 6, 2)):
        folder = f"{workdir}/{turn}"
        run = lambda: start_overdue_stream(spark, f"{folder}/specimens", f"{folder}/results", f"{folder}/state", f"{folder}/progress").awaitTermination()
        reported = set()
        for part in order:
            frame(spark, "specimens", SPECIMENS[part::3], ["row_ord", "bems_id", "participant_id", "collection_date"]).write.mode("append").parquet(f"{folder}/specimens")
            results = [(i, p, d, ts(m)) for i, (p, d, m) in enumerate(RESULTS)][part::3]
            frame(spark, "receptor_results", results, ["row_ord", "participant_id", "visit_date", "modified"]).write.mode("append").parquet(f"{folder}/results")
            run()
        listed = {r.row_ord for r in overdue_specimens(spark, f"{folder}/state").collect()}
        assert listed == {1, 2, 3, 8}
        reported = {r.row_ord for r in spark.read.parquet(f"{folder}/state/reports").collect()}
        assert listed <= reported  # a later answer can take a reported specimen off the list
        run()  # nothing new
        assert {r.row_ord for r in overdue_specimens(spark, f"{folder}/state").collect()} == listed
