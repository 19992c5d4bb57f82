"""Column expressions on small rows built here, odd ones included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ridegrid.functions import calendar as cal
from ridegrid.functions import parsing as P
from ridegrid.functions.text import strip_ws, title_case, to_number


def _col(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_title_case_matches_python_title(spark):
    values = ["kurnool-HYDERABAD", "Volvo AC", "IndiGo", "  FlyKestrel\t", "2a-b", "o'neil",
              "a  b", "ÉCOLE-élan", "--x--", "", None]
    got = _col(spark, values, title_case)
    want = [None if v is None else v.strip().title() for v in values]
    assert got == want


def test_strip_and_number(spark):
    assert _col(spark, [" \t12 ", "37.0", "x", "--", "n/a", "NaN", None, "-4"], to_number) == \
        [12.0, 37.0, None, None, None, None, None, -4.0]
    assert _col(spark, [" a b\t"], strip_ws) == ["a b"]


def test_duration_and_stops(spark):
    got = _col(spark, ["2h 30min", "2h", "45min", "2h 50m", "45m", None, "1H 5MIN"], P.duration_minutes)
    assert got == [150.0, 120.0, 45.0, None, 0.0, 0.0, 65.0]
    got = _col(spark, ["non-stop", "Non-Stop", "2 stops", "2+ stops", None, "1 stop"], P.stop_count)
    assert got == [0, 0, 2, 0, 0, 1]


def test_clock_parsers(spark):
    assert _col(spark, ["5:30", "05:30", "23:59", "24:00", "03:13 29 Apr", "5:3", None], P.strict_clock_minutes) == \
        [330, 330, 1439, None, None, None, None]
    assert _col(spark, ["7:01:00", "25:70", "--", "Source", None, " 6:05"], P.loose_clock_minutes) == \
        [421, 1570, None, None, None, 365]
    df = spark.createDataFrame([(1410, 75), (60, 60), (None, 5)], "d int, a int")
    assert [r[0] for r in df.select(P.journey_minutes(F.col("d"), F.col("a"))).collect()] == [105, 0, None]


def test_rail_lists(spark):
    assert _col(spark, ["a|b|c", "a", "", "  ", None], P.pipe_count) == [2, 0, 0, 0, 0]
    flags = spark.createDataFrame([("Mon,Sat",), ("Daily",), (None,), ("mon, tue, wed, thu, fri, sat, sun",)], "v string") \
        .select(*[c.alias(k) for k, c in P.running_day_flags("v").items()]).collect()
    assert (flags[0]["runs_weekday"], flags[0]["runs_weekend"], flags[0]["runs_daily"]) == (1, 1, 0)
    assert sum(flags[1].asDict().values()) == 0 and sum(flags[2].asDict().values()) == 0
    assert flags[3]["runs_daily"] == 1


def test_train_type_rules(spark):
    names = ["Rajdhani Sf Exp", "Coast Sf Exp", "Coast Sf", "Bypass Mail", "Kelmara Passenger", "Garib Rath Exp", None]
    assert _col(spark, names, P.train_type) == ["Rajdhani", "Superfast", "Express", "Local", "Local",
                                               "Garib_Rath", "Express"]


def test_calendar(spark):
    df = spark.createDataFrame([(dt.date(2024, 12, 30),), (dt.date(2024, 11, 1),), (None,)], "d date")
    rows = df.select(*[c.alias(k) for k, c in cal.calendar_columns("d").items()]).collect()
    assert (rows[0]["dow"], rows[0]["week_of_year"], rows[0]["year"]) == (0, 1, 2024)
    assert rows[1]["is_holiday"] == 1 and rows[2]["is_holiday"] is None
    assert _col(spark, ["2024-02-29", "2023-02-30", "31-12-2024", "TBD", "", None, "2024-13-01"],
                cal.parse_iso_date) == [dt.date(2024, 2, 29), None, None, None, None, None, None]


def test_first_existing_feed(spark, small, tmp_path):
    from ridegrid.sources.feeds import read_first_existing
    missing = str(tmp_path / "nowhere.parquet")
    df = read_first_existing(spark, [missing, f"{small}/carriers.parquet"], "carriers")
    assert df.count() == 10
    csv_path = str(tmp_path / "carriers.csv")
    df.write.option("header", True).csv(csv_path)
    assert read_first_existing(spark, [csv_path], "carriers").count() == 10
    import pytest
    with pytest.raises(FileNotFoundError):
        read_first_existing(spark, [missing], "carriers")


def test_strip_and_title_case_of_every_kind_of_white_space(spark):
    """Names are made up; plain ones take the short way, others the general one."""
    names = {"\u00a0kurnool-HYDERABAD\u2009": "Kurnool-Hyderabad", "a- b": "A- B", "o'neil st.jo\u00e9": "O'Neil St.Jo\u00e9",
             "\u3000 \x1c": "", "-": "-"}
    df = spark.createDataFrame([(n,) for n in names], "name string")
    assert {r[0]: r[1] for r in df.select("name", title_case("name")).collect()} == names
    plan = df.select(strip_ws("name"))._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_replace" not in plan  # stripping runs on every text field of every row


def test_clean_and_padded_values_read_the_same(spark):
    values = ["ab-cd ef", " ab-cd ef", "ab-cd ef\n", "ab-cd ef ", " AB-CD EF"]
    assert set(_col(spark, values, title_case)) == {"Ab-Cd Ef"}
    assert set(_col(spark, ["12.5", " 12.5", "12.5\n", "12.5 ", "+1.25e1"], to_number)) == {12.5}
