"""Decoding of one-hot blocks, on lines made up for the test."""

from pyspark.sql import functions as F

from ctrkit.functions import logline as L
from ctrkit.operators.ingest import decode_lenient, one_hot_anomalies

GENDERS = {"0,1,0": (2, 1, True), "0,0,0": (0, 0, False), "1,0,1": (4, 2, False), "0,+1,00": (2, 1, True),
           "0,0,2": (6, 1, False), "-1,0,1": (2, 2, False), "99999999999999999999,0,0": (None, 0, False)}


def _line(gender: str) -> str:
    return ",".join(["p", "c", "s", *"1000000000000", gender, *("0" * 50 + "1"), "0", "1"])


def test_blocks_are_sums_of_their_slots(spark):
    rows = spark.createDataFrame([(g, _line(g)) for g in GENDERS], "g string, line string")
    fields = L.parsed_fields()
    found = L.with_parsed(rows).select(
        "g", L.block_sum(fields, "gender"), L.slots_set(fields, "gender"), L.is_clean_one_hot(fields, "gender"),
        L.block_sum(fields, "age", base=0), L.block_sum(fields, "geo")).collect()
    assert {row[0]: tuple(row[1:4]) for row in found} == GENDERS
    assert {tuple(row[4:]) for row in found} == {(0, 51)}


def test_lenient_sums_need_every_slot(spark):
    lines = {_line(" 1,0,0\t"): 1, _line("x,1,0"): None, "p,c,s" + ",0" * 13 + ",1": None, "": None}
    rows = spark.createDataFrame([(line,) for line in lines], "line string")
    found = L.with_parsed(rows).select("line", L.block_sum(L.parsed_fields(), "gender", lenient=True)).collect()
    assert dict(map(tuple, found)) == lines


def test_tidy_lines_skip_the_full_split(spark):
    """Lines with one plain 1 in every block are split into names and the rest; all others as before."""
    tidy, flags = _line("0,1,0"), ",0,1"
    lines = {tidy: (None, 4, 2, 1), tidy + "\r": (None, 4, 2, 1), tidy[:-1] + "1,": ("width", 73, None, None),
             tidy.removesuffix(flags) + ",1,x1": (None, 4, 2, None), tidy.removesuffix(flags) + ",1": ("width", 71, None, None),
             "é," + tidy: ("width", 73, None, None), _line("0,1 ,0"): ("slot", 72, None, None),
             _line("0,0,0"): (None, 72, 0, 1), _line("1,1,0"): (None, 72, 3, 1), "": ("width", 1, None, None)}
    rows = spark.createDataFrame([(line,) for line in lines], "line string")
    fields, ok = L.parsed_fields(), L.parsed_reason().isNull()
    found = L.with_parsed(rows).select("line", L.parsed_reason(), F.size(fields), F.when(ok, L.block_sum(fields, "gender")),
                                       F.when(ok, L.click(fields))).collect()
    assert {row[0]: tuple(row[1:]) for row in found} == lines


def test_generated_code_stays_short(spark, capsys):
    """The JVM compiles short methods only, so no decoder may have an expression for every slot."""
    lines = spark.createDataFrame([], "src_file string, line_no int, landed_at timestamp, line string")
    for decode in decode_lenient, one_hot_anomalies:
        decode(lines.where(F.length("line") > 0)).explain()
        assert capsys.readouterr().out.count("cast(") < 60
