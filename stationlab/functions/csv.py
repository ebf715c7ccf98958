"""Parsing station CSV lines into their 125 cells.

Cells are comma-separated. A cell that starts with a double quote runs to the closing
quote; a doubled quote inside is one quote and commas inside are text; a quote left
open ends at the end of the line. Empty cells, quoted or not, are NULL; other text is
kept exactly, spaces included. Missing trailing cells are NULL and extra cells are
ignored, so every parsed line has exactly 125 cells.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationlab.schema import STATION_COLUMNS, STATION_SCHEMA

# Doubled quotes escape a quote. The parser's input buffer streams, so a small buffer
# parses long lines correctly while avoiding a 1M-character allocation per parsed line.
CSV_OPTIONS = {"escape": '"', "mode": "PERMISSIVE", "inputBufferSize": "4096"}

# A quoted cell at the start of a cell: opening quote, then any text with doubled
# quotes, up to the closing quote or the end of the line. Possessive quantifiers keep
# the match linear, so cells several kilobytes long do not exhaust the regex stack.
_QUOTED_CELL = r'(^|,)"(?:[^"]++|"")*+("|$)'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_line(line: Column | str, first_line: Column | None = None) -> Column:
    """Remove a trailing CR, and on the first line of a file a leading byte-order mark."""
    line = F.regexp_replace(_col(line), "\r$", "")
    if first_line is None:
        return line
    return F.when(first_line, F.regexp_replace(line, r"^\uFEFF", "")).otherwise(line)


# A complete quoted cell (closed by its quote), used to find a lone open quote at the end.
_CLOSED_QUOTED_CELL = r'(^|,)"(?:[^"]++|"")*+"'


def _close_lone_quote(line: Column) -> Column:
    """A line whose last cell is a lone opening quote gets a closing quote, so that cell
    reads as empty (NULL) as the rule says, instead of as a quote character."""
    lone = r'(^|,)"$'
    flat = F.regexp_replace(line, _CLOSED_QUOTED_CELL, "$1q")
    # Few lines end like that at all, so the quoted cells of the others need no search.
    # Four characters hold the comma, the quote and any line end that "$" passes over.
    return F.when(F.right(line, F.lit(4)).rlike(lone) & flat.rlike(lone), F.concat(line, F.lit('"'))).otherwise(line)


def csv_record(line: Column | str) -> Column:
    """The line's first 125 cells as a struct of the named columns."""
    return F.from_csv(_close_lone_quote(_col(line)), STATION_SCHEMA.simpleString(), CSV_OPTIONS)


def csv_cells(line: Column | str) -> Column:
    """The line's first 125 cells as ``array<string>`` in schema order."""
    parsed = csv_record(line)
    # Empty cells, quoted or not, already parse as NULL. The array is a plain projection
    # of one parsed struct, so whole-stage codegen parses each line once.
    return F.array(*[parsed[c] for c in STATION_COLUMNS])


def csv_cell_count(line: Column | str) -> Column:
    """How many cells the line holds (a line with no comma holds one)."""
    flat = F.regexp_replace(_col(line), _QUOTED_CELL, "$1q")
    return F.size(F.split(flat, ",", -1))
