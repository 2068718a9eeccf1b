"""Trial screening over a summary made up for the test."""

import datetime

from cohortframe.plans.recruitment import trial_screening
from tests.helpers import rows_of

D1, D2, D3 = (datetime.datetime(2020, m, 1) for m in (1, 2, 3))


def test_latest_known_values_decide(spark):
    rows = [
        (1, D1, "Positive", "Gain"), (1, D2, None, "Loss"), (1, D3, None, "Gain"),  # from two dates
        (2, D1, "Positive", "Gain"), (2, D2, "Negative", None),  # turned negative
        (3, D1, "Positive", None), (4, D2, "positive", "Gain"),
    ]
    summary = spark.createDataFrame(rows, "Participant_ID long, Date timestamp_ntz, HER2 string, ERBB2 string")
    criteria = {"B": {"HER2": ["Positive"], "ERBB2": ["Gain", "Amplification"]}, "H": {"HER2": ["Positive"]}}
    assert rows_of(trial_screening(summary, criteria)) == [
        ("B", 1, "2020-01-01T00:00:00"), ("H", 1, "2020-01-01T00:00:00"), ("H", 3, "2020-01-01T00:00:00")]
    assert trial_screening(summary.limit(0), criteria).count() == 0
