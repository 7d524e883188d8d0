"""Continuous ingest and scoring: results after a stop and restart equal the batch jobs."""

from __future__ import annotations

import datetime

import numpy as np
from canopy.operators.tabular import to_examples
from canopy.sources import campaign as C
from canopy.streaming import campaign as S

HEADER = "age,job,marital,education,housing,loan,duration,campaign,pdays,previous,emp.var.rate,nr.employed,subscribe"

# made up for the test: two export files with a header, records, a blank and broken lines
FILE_A = [HEADER, "28,machinist,0,3,0,0,660,5,999,0,1.2,5153.0,0", "", "31,driver,0,5,1,0,210,3,999,0,-2.7,4994.9,1",
          "28,machinist,0,3,0,0,660,5,999,0,1.2"]
FILE_B = [HEADER, "43,clerk,1,2,1,0,174,2,999,0,-2.7,4957.2,0", "43,clerk,1,2,1,0,174,2,999,0,-2.7,4957.2,0",
          "50,nurse,2,4,0,1,90,1,6,1,1.1,5191.0,9"]


def _file(spark, name, values, first_id, day):
    when = datetime.datetime(2024, 1, day)
    rows = [(first_id + i, f"file:/exports/{name}", when, i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, C.LINE_SCHEMA)


def test_ingest_after_restart_equals_batch(spark, tmp_path):
    a, b = _file(spark, "a.csv", FILE_A, 0, 1), _file(spark, "b.csv", FILE_B, 100, 2)
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    a.write.parquet(f"{landing}/a")
    S.ingest_stream(spark, f"{landing}/*", out, ckpt)
    assert S.file_counts(spark, out).count() == 1
    b.write.parquet(f"{landing}/b")
    S.ingest_stream(spark, f"{landing}/*", out, ckpt)
    # a third run with nothing new writes nothing
    S.ingest_stream(spark, f"{landing}/*", out, ckpt)
    got = {r["file_path"]: tuple(r)[1:] for r in S.file_counts(spark, out).collect()}
    assert got == {"file:/exports/a.csv": (5, 1, 1, 2, 1), "file:/exports/b.csv": (4, 1, 0, 2, 1)}
    classed = C.classify_lines(a.unionByName(b))
    expected = classed.filter("kind = 'record'").select(*C.META, *C.record_columns(with_job=False))
    assert S.clean_records(spark, out).exceptAll(expected).count() == 0
    assert expected.exceptAll(S.clean_records(spark, out)).count() == 0
    assert sorted(r["line_id"] for r in S.quarantined(spark, out).collect()) == [4, 103]
