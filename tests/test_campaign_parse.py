"""Line classing and parsing of campaign exports, on small rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from canopy.sources import campaign as C

HEADER = "age,job,marital,education,housing,loan,duration,campaign,pdays,previous,emp.var.rate,nr.employed,subscribe"

# made up for the test: valid records, odd but valid records and broken lines
LINES = [
    (1, HEADER),
    (2, "28,machinist,0,3,0,0,660,5,999,0,1.2,5153.0,0"),
    (3, "31,driver,0,5,1,0,210,3,999,0,-2.7,4994.9,1\r"),
    (4, '43,"owner, café",0,3,1,0,174,2,999,0,-2.7,4957.2,0'),
    (5, ""),
    (6, "   "),
    (7, "28,machinist,0,3,0,0,660,5,999,0,1.2,5153.0"),
    (8, "28,machinist,0,3,0,0,660,5,999,0,1.2,5153.0,2"),
    (9, "28,machinist,x,3,0,0,660,5,999,0,1.2,5153.0,0"),
    (10, " AGE ; job;marital;education;housing;loan;duration;campaign;pdays;previous;emp.var.rate;nr.employed;SUBSCRIBE"),
    (11, "28,machinist,0,3,2,0,660,5,999,0,1.2,5153.0,0"),
    (12, "28,,0,3,0,0,660,5,999,0,.5,5153.,1"),
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(i, "file:/x/a.csv", None, i, v) for i, v in LINES]
    return spark.createDataFrame(rows, C.LINE_SCHEMA)


def test_classes_and_reasons(lines):
    got = {r["line_id"]: (r["kind"], r["reason"]) for r in C.classify_lines(lines).collect()}
    assert got[1] == ("header", None)
    assert got[10] == ("header", None)
    assert got[2] == ("record", None)
    assert got[3] == ("record", None)
    assert got[4] == ("record", None)
    assert got[12] == ("record", None)
    assert got[5][0] == "blank" and got[6][0] == "blank"
    assert got[7] == ("rejected", "field_count")
    assert got[8] == ("rejected", "bad_label")
    assert got[9] == ("rejected", "bad_value")
    assert got[11] == ("rejected", "bad_value")


@pytest.mark.parametrize(
    ("value", "reason", "n_fields"),
    [
        # made up for the test
        (",machinist,0,3,0,0,660,5,999,0,1.2,5153.0,0", "bad_value", 13),
        (",machinist,0,3,0,0,660,5,999,0,1.2,5153.0", "field_count", 12),
        ("28,machinist,0,3,0,0,660,5,999,0,1.2,5153.0,0,", "field_count", 14),
        (",,,", "field_count", 4),
        ('"",machinist,0,3,0,0,660,5,999,0,1.2,5153.0,0', "bad_value", 13),
    ],
)
def test_reason_and_field_count(spark, value, reason, n_fields):
    row = C.classify_lines(spark.createDataFrame([(1, "file:/x/a.csv", None, 1, value)], C.LINE_SCHEMA)).first()
    if value.strip(",") == "":
        assert row["kind"] != "record"
    else:
        assert (row["kind"], row["reason"]) == ("rejected", reason)
    assert row["n_fields"] == n_fields


def test_padded_header_is_still_a_header(spark):
    value = HEADER.replace(",", "," + " " * 50)
    row = C.classify_lines(spark.createDataFrame([(1, "file:/x/a.csv", None, 1, value)], C.LINE_SCHEMA)).first()
    assert row["kind"] == "header"


def test_typed_values(lines):
    rec = {r["line_id"]: r for r in C.parse_records(lines).collect()}
    assert sorted(rec) == [2, 3, 4, 12]
    assert rec[4]["job"] == "owner, café"
    assert rec[3]["subscribe"] == 1 and rec[3]["emp_var_rate"] == -2.7
    assert rec[12]["job"] == "" and rec[12]["emp_var_rate"] == 0.5 and rec[12]["nr_employed"] == 5153.0


def test_keep_and_quarantine(lines):
    kept = C.parse_keep(lines).collect()
    assert sorted(r["line_id"] for r in kept) == [2, 3, 4, 7, 8, 9, 11, 12]
    assert all((r["corrupt_record"] is None) == (r["age"] is not None) for r in kept)
    assert sorted(r["line_id"] for r in C.quarantine(lines).collect()) == [7, 8, 9, 11]


def test_strict_fails_on_rejected_line(lines):
    with pytest.raises(Exception, match="rejected campaign line"):
        C.parse_strict(lines).collect()
    clean = lines.filter(F.col("line_id").isin(1, 2, 3, 5))
    assert C.parse_strict(clean).count() == 2


def test_split_fields_keeps_trailing_empties(spark):
    df = spark.createDataFrame([(1, "f", None, 1, 'a,"b,c",,')], C.LINE_SCHEMA)
    (row,) = C.split_fields(df).collect()
    assert list(row["fields"]) == ["a", '"b', 'c"', "", ""]


def test_format_round_trip(lines):
    records = C.parse_records(lines)
    text = C.format_records(records.drop("job"))
    assert text.count() == 4
    assert all(len(r["line"].split(",")) == 12 for r in text.collect())


def test_a_folder_of_text_exports(spark, tmp_path):
    from canopy.plans.campaign import folder_records

    # made-up exports: a header, Windows line ends, a blank line and a line that is no record
    record = '41,"clerk, senior",1,2,0,1,{},2,999,0,1.1,5191.0,1'
    deep = tmp_path / "north 1+2" / "2026"
    deep.mkdir(parents=True)
    header = "age,job,marital,education,housing,loan,duration,campaign,pdays,previous,emp.var.rate,nr.employed,subscribe"
    (deep / "a b%.csv").write_bytes(f"{header}\r\n{record.format(10)}\r\n\r\n{record.format(10)}".encode())
    (tmp_path / "top.csv").write_bytes(f"{record.format(-5)}\nnot a record\n".encode())
    found = folder_records(spark, str(tmp_path)).select("file_path", "duration", "housing").collect()
    assert sorted(map(tuple, found)) == [("north 1+2/2026/a b%.csv", 10, "0")] * 2 + [("top.csv", -5, "0")]
