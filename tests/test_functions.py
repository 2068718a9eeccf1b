import datetime
import itertools

import pytest
from pyspark.sql import functions as F

from cohortframe.functions import (
    epoch_seconds_ntz,
    lacks_subtype_info,
    nullify_tokens,
    parse_date_text,
    parse_participant_id,
    receptor_group,
    recode_status,
    subtype,
)
from cohortframe.functions.names import display_to_name


ID_CASES = [
    ("123", 123), (" 0123", 123), ("123 ", 123), ("\t42\n", 42), ("0", 0),
    ("TBD", None), ("unknown", None), ("N/A", None), ("P-7", None), ("", None), ("  ", None),
    (None, None), ("+5", None), ("-5", None), ("1 2", None), ("12.0", None),
    ("99999999999999999999", None), ("9223372036854775807", 9223372036854775807),
]


def test_parse_participant_id(spark):
    df = spark.createDataFrame([(t,) for t, _ in ID_CASES], "t string")
    got = dict(df.select("t", parse_participant_id("t").alias("id")).collect())
    assert got == dict(ID_CASES)


DATE_CASES = [
    ("2019/01/10 00:00:00", datetime.datetime(2019, 1, 10)),
    ("2019-01-10", datetime.datetime(2019, 1, 10)),
    ("2019/01/10", datetime.datetime(2019, 1, 10)),
    ("2019/05/07 13:45:10", datetime.datetime(2019, 5, 7, 13, 45, 10)),
    ("2016/02/29 00:00:00", datetime.datetime(2016, 2, 29)),
    ("2019/02/30 00:00:00", None), ("13/05/2018", None), ("2020-00-10", None), ("pending", None),
    ("unknown", None), ("", None), (None, None), ("2019/05/07 24:00:00", None), ("2019-05/07", None),
    ("2019/05/07  10:00:00", None), ("2019/05/07 1:00:00", None), (" 2019/05/07", None), ("2019/5/7", None),
]


def test_parse_date_text(spark):
    df = spark.createDataFrame([(t,) for t, _ in DATE_CASES], "t string")
    got = dict(df.select("t", parse_date_text("t").alias("d")).collect())
    assert got == dict(DATE_CASES)


def test_epoch_seconds_is_utc_wall_clock(spark):
    df = spark.createDataFrame([("2019/05/07 13:45:10",)], "t string")
    got = df.select(epoch_seconds_ntz(parse_date_text("t")).alias("s")).first()["s"]
    want = datetime.datetime(2019, 5, 7, 13, 45, 10, tzinfo=datetime.timezone.utc).timestamp()
    assert got == pytest.approx(want)


STATUSES = ["Positive", "High Expression", "Negative", "Equivocal", "Low Expression", "Insufficient",
            "N/A", "NA", "null", "", None, "positive", "POSITIVE", "Negative ", "15%", "Indeterminate"]


def test_recode_is_exact_and_idempotent(spark):
    df = spark.createDataFrame([(s,) for s in STATUSES], "s string")
    once = df.select("s", recode_status("s").alias("r"))
    twice = once.select("s", "r", recode_status("r").alias("rr"))
    expect = {"Positive": "Positive", "High Expression": "Positive", "Negative": "Negative",
              "Equivocal": "Negative", "Low Expression": "Negative"}
    for row in twice.collect():
        assert row["r"] == expect.get(row["s"], row["s"])
        assert row["rr"] == row["r"]


def test_nullify_tokens(spark):
    df = spark.createDataFrame([(s,) for s in STATUSES], "s string")
    got = dict(df.select("s", nullify_tokens(recode_status("s")).alias("n")).collect())
    assert got["Insufficient"] is None and got["NA"] is None and got["N/A"] is None
    assert got["null"] is None and got[""] is None
    assert got["Indeterminate"] == "Indeterminate" and got["High Expression"] == "Positive"


def reference_subtype(er, pr, her2):
    hr = er == "Positive" or pr == "Positive"
    if hr and her2 == "Negative":
        return "Luminal A"
    if hr and her2 == "Positive":
        return "Luminal B"
    if er == "Negative" and pr == "Negative" and her2 == "Negative":
        return "Triple Negative"
    return "Undetermined"


def reference_group(er, pr, her2):
    if her2 == "Positive":
        return "HER2"
    if er == "Positive" or pr == "Positive":
        return "HR Positive"
    if er == "Negative" and pr == "Negative" and her2 == "Negative":
        return "Triple Negative"
    return None


def reference_flag(er, pr, her2):
    hr = er == "Positive" or pr == "Positive"
    tn = er == "Negative" and pr == "Negative" and her2 == "Negative"
    return not hr and not tn


VALUES = ["Positive", "Negative", "Equivocal", None]


def test_classifiers_all_64_combinations(spark):
    combos = list(itertools.product(VALUES, repeat=3))
    assert len(combos) == 64
    df = spark.createDataFrame(combos, "er string, pr string, her2 string")
    out = df.select(
        "er", "pr", "her2",
        subtype("er", "pr", "her2").alias("s"),
        receptor_group("er", "pr", "her2").alias("g"),
        lacks_subtype_info("er", "pr", "her2").alias("f"),
    ).collect()
    assert len(out) == 64
    for r in out:
        assert r["s"] == reference_subtype(r["er"], r["pr"], r["her2"])
        assert r["g"] == reference_group(r["er"], r["pr"], r["her2"])
        assert r["f"] == reference_flag(r["er"], r["pr"], r["her2"])


def test_receptor_group_strict_fails_on_undetermined(spark):
    df = spark.createDataFrame([("Negative", None, "Negative")], "er string, pr string, her2 string")
    with pytest.raises(Exception):
        df.select(receptor_group("er", "pr", "her2", strict=True)).collect()
    ok = spark.createDataFrame([("Positive", None, None)], "er string, pr string, her2 string")
    assert ok.select(receptor_group("er", "pr", "her2", strict=True)).first()[0] == "HR Positive"


def test_display_names():
    assert display_to_name("Ki-67") == "Ki_67"
    assert display_to_name("Protocol[Library_Type]") == "Protocol_Library_Type"
    assert display_to_name("BRCA1 Protein Variant Type") == "BRCA1_Protein_Variant_Type"
    assert display_to_name("Sample[BEMS_ID]") == "Sample_BEMS_ID"


def test_strict_parsing_fails_on_malformed_text(spark):
    bad_id = spark.createDataFrame([("TBD",)], "t string")
    with pytest.raises(Exception):
        bad_id.select(parse_participant_id("t", strict=True)).collect()
    bad_date = spark.createDataFrame([("2019/02/30 00:00:00",)], "t string")
    with pytest.raises(Exception):
        bad_date.select(parse_date_text("t", strict=True)).collect()
    fine = spark.createDataFrame([(" 0123", "2019-01-10"), (None, None)], "i string, d string")
    got = fine.select(parse_participant_id("i", strict=True), parse_date_text("d", strict=True)).collect()
    assert got[0][0] == 123 and got[1][0] is None and got[1][1] is None


def test_a_line_break_at_the_end_is_not_part_of_a_date(spark):
    df = spark.createDataFrame([("2019-01-10\n",), ("2019-01-10",)], "t string")
    assert [r.d is None for r in df.select(parse_date_text("t").alias("d")).collect()] == [True, False]
