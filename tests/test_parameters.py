"""Parameter texts read as numbers: blanks trimmed, only plain decimals and
whole numbers accepted."""

import pytest
from pyspark.sql import functions as F

from zonalytics.functions.requests import parse_decimal, parse_whole

# Made-up parameter texts, including ones a lenient parser would accept.
DECIMALS = {
    "0.5": 0.5, " 0.5": 0.5, "0.50\t": 0.5, "+1": 1.0, "-2.5": -2.5, ".5": 0.5, "5.": 5.0, "1e-1": 0.1,
    "abc": None, "": None, "   ": None, "NaN": None, "Infinity": None, "1d": None, "0x10": None, "1,5": None, "0.5.1": None,
}
WHOLES = {"5": 5, " 10 ": 10, "+3": 3, "0": 0, "-1": -1, "x": None, "5.0": None, "": None, "99999999999": None}


@pytest.mark.parametrize("parse,cases", [(parse_decimal, DECIMALS), (parse_whole, WHOLES)])
def test_number_texts(spark, parse, cases):
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["v"] for r in df.select("t", parse(F.col("t")).alias("v")).collect()}
    for text, want in cases.items():
        assert got[text] == (pytest.approx(want) if want is not None else None), text
