"""The Spark CSV cell parser against the plain-Python statement of the same rule."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stationlab.functions import csv, csv_cell_count, csv_cells
from stationlab.functions.csvrule import split_cells

FIXED = [
    'a,"b,c",,"",e', '"say ""hi""",x', '"open,quote', '1,2,3', ' a , b ', '', ',', '"', 'a,"',
    '"A, B US","",x', 'x,,,', '"ab"cd,e', '""""', 'a,"b,"', ',"' + "x" * 5000 + '"',
]


def _check(spark, lines):
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "i int, line string")
    got = {r.i: (list(r.cells), r.n) for r in df.select("i", csv_cells("line").alias("cells"),
                                                         csv_cell_count("line").alias("n")).collect()}
    for i, line in enumerate(lines):
        cells = split_cells(line)
        assert got[i][1] == len(cells), line
        assert got[i][0] == (cells + [None] * 125)[:125], line


def test_fixed_lines(spark):
    _check(spark, FIXED)


def test_quoted_cells_are_searched_only_in_lines_that_end_in_an_opening_quote(spark, monkeypatch):
    """The search costs more than the parsing. A pattern that cannot be used shows where it runs."""
    monkeypatch.setattr(csv, "_CLOSED_QUOTED_CELL", "(")
    lines = ['"a, b","c"', 'a,"say ""hi"""', "1,2,", ""]
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "i int, line string")
    got = [list(r.cells) for r in df.select("i", csv_cells("line").alias("cells")).orderBy("i").collect()]
    assert got == [(split_cells(l) + [None] * 125)[:125] for l in lines]


cell = st.one_of(
    st.text(alphabet='ab ,x1.', max_size=6),
    st.text(alphabet='ab ,"x', max_size=6).map(lambda t: '"' + t.replace('"', '""') + '"'),
)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.lists(cell, min_size=1, max_size=8).map(",".join), min_size=1, max_size=20))
def test_generated_lines(spark, lines):
    _check(spark, lines)
