"""The station CSV cell rule in plain Python, for code that already runs in a Python worker.

Same rule as :func:`stationlab.functions.csv.csv_cells`: comma-separated cells; a cell
starting with a double quote runs to the closing quote, a doubled quote inside is one
quote, commas inside are text, and a quote left open ends at the end of the line. Spaces
after a closing quote are dropped; other text after it makes the whole cell read as
written, quotes included. Empty cells, quoted or not, are None.
"""

from __future__ import annotations

from stationlab.schema import STATION_COLUMNS


def split_cells(line: str) -> list[str | None]:
    """All cells of one line (not padded or cut to 125)."""
    cells: list[str | None] = []
    i, n = 0, len(line)
    while True:
        if i < n and line[i] == '"':
            buf = []
            start = i
            i += 1
            while i < n:
                ch = line[i]
                if ch == '"':
                    if i + 1 < n and line[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                buf.append(ch)
                i += 1
            j = line.find(",", i)
            tail = line[i:] if j < 0 else line[i:j]
            cell = "".join(buf) if tail.strip(" ") == "" else line[start:(n if j < 0 else j)]
            i = n if j < 0 else j
        else:
            j = line.find(",", i)
            cell = line[i:] if j < 0 else line[i:j]
            i = n if j < 0 else j
        cells.append(cell if cell != "" else None)
        if i >= n:
            return cells
        i += 1
        if i == n:
            cells.append(None)
            return cells


def is_station_header(line: str) -> bool:
    """True when the line's cells are exactly the 125 schema names in order."""
    return split_cells(line) == STATION_COLUMNS


def body_lines(text: str) -> list[str]:
    """Lines of a file: split at LF, CR before LF removed, BOM removed from line 1,
    and text after the last LF kept only when non-empty."""
    parts = text.split("\n")
    if parts and parts[-1] == "":
        parts.pop()
    lines = [p[:-1] if p.endswith("\r") else p for p in parts]
    if lines and lines[0].startswith("\ufeff"):
        lines[0] = lines[0][1:]
    return lines
