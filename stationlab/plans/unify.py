"""The readings of every source in one store, each reading once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.operators.observations import cells_array, cells_to_columns, is_header_row
from stationlab.schema import STATION_COLUMNS
from stationlab.session import new_work_dir
from stationlab.sources import archives as ar
from stationlab.sources import station_files as sf
from stationlab.sources.tables import landed, read_table


# Between cells stands BETWEEN; a NULL is nothing at all, and what could be taken for either starts with ESCAPE.
BETWEEN, ESCAPE = "\x1f", "\x1e"


def packed_cells(cells: Column) -> Column:
    """The cells as one text that tells them apart exactly: a fifth of the array's size, as most are NULL."""
    plain = F.array_join(cells, BETWEEN, "")
    escaped = F.array_join(F.transform(cells, lambda c: F.when(c == "", ESCAPE + "e").otherwise(
        F.replace(F.replace(c, F.lit(ESCAPE), F.lit(ESCAPE + "0")), F.lit(BETWEEN), F.lit(ESCAPE + "1")))), BETWEEN, "")
    odd = F.exists(cells, lambda c: (c == "") | c.contains(ESCAPE) | c.contains(BETWEEN))
    return F.when(odd, escaped).otherwise(plain)


def unpacked_cells(packed: Column) -> Column:
    """The cells that :func:`packed_cells` joined."""
    cells = F.transform(F.split(packed, BETWEEN, -1), lambda c: F.when(c != "", c))
    unescaped = F.transform(cells, lambda c: F.when(c == ESCAPE + "e", "").otherwise(
        F.replace(F.replace(c, F.lit(ESCAPE + "1"), F.lit(BETWEEN)), F.lit(ESCAPE + "0"), F.lit(ESCAPE))))
    return F.when(packed.contains(ESCAPE), unescaped).otherwise(cells)


def unify_readings(sources: dict[str, DataFrame]) -> DataFrame:
    """Distinct `cells` of all sources, with the names of the `sources` that hold them and their `copies`.

    Two rows are one reading when all 125 cells are equal. Rows are merged before they are shuffled, and
    sources are kept as bits, so a reading with very many copies costs no more than another. Cells are
    merged and shuffled as one text, since arrays of 125 cells would fill the memory and spill.
    """
    names = sorted(sources)
    rows = None
    for place, name in enumerate(names):
        part = sources[name].where(~is_header_row(F.col("cells")[2])).select(
            packed_cells(F.col("cells")).alias("packed"), F.lit(1 << place).alias("source"))
        rows = part if rows is None else rows.union(part)
    held = F.array_compact(F.array(*[
        F.when(F.col("held").bitwiseAND(F.lit(1 << place)) != 0, F.lit(name)) for place, name in enumerate(names)]))
    return rows.groupBy("packed").agg(F.bit_or("source").alias("held"), F.count("*").alias("copies")).select(
        unpacked_cells(F.col("packed")).alias("cells"), held.alias("sources"), "copies")


def run_unify_observations(spark: SparkSession, folder: str) -> DataFrame:
    """All distinct readings of the observations, downloaded files and archives, written as one table.

    The table has the 125 named columns, which take less room than one column of all cells.
    """
    cells = F.array(*[F.when(F.col(c) != "", F.col(c)) for c in STATION_COLUMNS])  # an empty cell is NULL
    distinct = unify_readings({
        "observations": read_table(spark, folder, "observations").select(cells.alias("cells")),
        "station_files": sf.parse_csv_lines(read_table(spark, folder, "station_files")),
        "listed_files": sf.parse_packed_files(read_table(spark, folder, "listed_files")),
        "archives": ar.parse_archive_observations(read_table(spark, folder, "archives")),
    })
    stored = landed(distinct.select(*cells_to_columns("cells"), "sources", "copies"),
                    f"{new_work_dir(spark, 'all-readings')}/readings")
    return stored.select(cells_array().alias("cells"), "sources", "copies")
