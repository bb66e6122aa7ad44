"""Strict parsing of comma-separated readings."""

from sluice.sources.lines import parse_lines


def test_line_rules(spark):
    lines = [" 12,5,6", "a,12\r,4", "a,5,12\r", "x,+5,007", "x,5", ",1,2", "y,1,2,extra", "z,9223372036854775808,1",
             "z,1,2147483648", "", "id,ts,vc", "W,-3,-4", "q,1,4.5", "q,1,NaN"]
    df = spark.createDataFrame(list(enumerate(lines)), "seq long, line string")
    got = {r.seq: (r.id, r.ts, r.vc, r.reason) for r in parse_lines(df).collect()}
    assert got[0] == (" 12", 5, 6, None)
    assert got[1][3] == "bad_ts"
    assert got[2][3] == "bad_vc"
    assert got[3] == ("x", 5, 7, None)
    assert got[4] == (None, None, None, "too_few_fields")
    assert got[5] == ("", 1, 2, None)
    assert got[6] == ("y", 1, 2, None)
    assert got[7][3] == "bad_ts"
    assert got[8][3] == "bad_vc"
    assert got[9][3] == "too_few_fields"
    assert got[10][3] == "bad_ts"
    assert got[11] == ("W", -3, -4, None)
    assert got[12][3] == "bad_vc" and got[13][3] == "bad_vc"
