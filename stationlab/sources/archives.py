"""Zip archives of station files: integrity, line scan and packing.

A zip cannot be split, so one archive is one unit of work. Python's ``zipfile`` runs
inside ``mapInPandas`` on the executors and returns one row per member; everything else
(choosing the current landing, splitting and parsing lines, sorting members into archives)
is Spark SQL. Members are never written to local disk.
"""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import ExitStack

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationlab.functions import csv_cells
from stationlab.operators.observations import is_header_row
from stationlab.schema import STATION_COLUMNS
from stationlab.session import local_path, new_work_dir, setting
from stationlab.sources.station_files import body_lines, first_line, header_matches
from stationlab.sources.tables import landed

INTEGRITY_SCHEMA = T.StructType([
    T.StructField("archive_id", T.LongType()), T.StructField("archive_name", T.StringType()),
    T.StructField("readable", T.BooleanType()), T.StructField("n_members", T.IntegerType()),
    T.StructField("n_csv_members", T.IntegerType()), T.StructField("error", T.StringType()),
])

BODY_SCHEMA = "archive_id long, archive_name string, member string, content binary"


def is_top_level_csv(name: str) -> bool:
    """A top-level member whose name ends in '.csv' (case-sensitive)."""
    return name.endswith(".csv") and "/" not in name


def open_zip(content: bytes):
    """Open and fully verify an archive. Returns (ZipFile, None) or (None, error text)."""
    try:
        z = zipfile.ZipFile(io.BytesIO(content))
        bad = z.testzip()
    except Exception as exc:
        return None, f"{type(exc).__name__}: {exc}"
    if bad is not None:
        return None, f"member {bad} fails its checksum"
    return z, None


def _integrity(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for aid, name, content in zip(pdf["archive_id"], pdf["archive_name"], pdf["content"]):
            z, err = open_zip(content)
            if z is None:
                out.append((aid, name, False, None, None, err))
                continue
            names = z.namelist()
            out.append((aid, name, True, len(names), sum(map(is_top_level_csv, names)), None))
        yield pd.DataFrame(out, columns=[f.name for f in INTEGRITY_SCHEMA.fields]).astype(
            {"n_members": "Int32", "n_csv_members": "Int32"})


MEMBER_SCHEMA = T.StructType([
    T.StructField("archive_id", T.LongType()), T.StructField("archive_name", T.StringType()),
    T.StructField("member", T.StringType()), T.StructField("crc", T.LongType()),
    T.StructField("n_bytes", T.LongType()),
])


def _member_entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for aid, name, content in zip(pdf["archive_id"], pdf["archive_name"], pdf["content"]):
            z, _ = open_zip(content)
            if z is None:
                continue
            out.extend((aid, name, i.filename, i.CRC, i.file_size)
                       for i in z.infolist() if is_top_level_csv(i.filename))
        yield pd.DataFrame(out, columns=[f.name for f in MEMBER_SCHEMA.fields])


def list_members(archives: DataFrame) -> DataFrame:
    """Top-level CSV members of readable archives, with each member's stored CRC-32 and size.

    Only the archive's directory is used for the listing (members are verified, not
    returned), so one row per member leaves the Python worker, not its lines.
    """
    return archives.select("archive_id", "archive_name", "content").mapInPandas(_member_entries, MEMBER_SCHEMA)


def current_landing_ids(archives: DataFrame) -> DataFrame:
    """``archive_id`` of each name's current landing: latest landed_at, ties to the larger id.

    The choice aggregates only (name, time, id), combined map-side, so no content moves.
    """
    return archives.groupBy("archive_name").agg(
        F.max(F.struct("landed_at", "archive_id")).alias("w")).select(F.col("w.archive_id").alias("archive_id"))


def check_archive_integrity(archives: DataFrame) -> DataFrame:
    """Per landing: does it open with every member's checksum intact, member counts, is it current."""
    checked = archives.select("archive_id", "archive_name", "content").mapInPandas(_integrity, INTEGRITY_SCHEMA)
    current = current_landing_ids(archives).withColumn("is_current", F.lit(True))
    return checked.join(current, "archive_id", "left").select(
        "archive_id", "archive_name", "readable", "n_members", "n_csv_members",
        F.coalesce("is_current", F.lit(False)).alias("is_current"), "error")


def quarantine_unreadable(integrity: DataFrame, path: str) -> None:
    """Write the landings that do not open (with the reason) to a quarantine table."""
    integrity.filter(~F.col("readable")).write.mode("overwrite").parquet(path)


def _member_bodies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for aid, name, content in zip(pdf["archive_id"], pdf["archive_name"], pdf["content"]):
            z, _ = open_zip(content)
            for member in filter(is_top_level_csv, z.namelist() if z else []):
                yield pd.DataFrame({"archive_id": [aid], "archive_name": [name], "member": [member],
                                    "content": [z.read(member)]})


def scan_lines(archives: DataFrame) -> DataFrame:
    """One row per line of each top-level CSV member of the given (readable) archives.

    ``header_ok`` tells whether the member's line 1 is exactly the schema header.
    """
    bodies = archives.select("archive_id", "archive_name", "content").mapInPandas(_member_bodies, BODY_SCHEMA)
    return bodies.select(
        "archive_id", "archive_name", "member", header_matches(first_line(F.col("content"))).alias("header_ok"),
        F.posexplode(body_lines(F.col("content"))).alias("pos", "line")).select(
        "archive_id", "archive_name", "member", (F.col("pos") + 1).cast("int").alias("line_no"), "line", "header_ok")


def current_archives(archives: DataFrame) -> DataFrame:
    """The current landing of each archive name (content included)."""
    return archives.join(current_landing_ids(archives), "archive_id", "left_semi")


def scan_archives(archives: DataFrame) -> DataFrame:
    """Lines of the top-level CSV members of current, readable landings.

    A name whose current landing does not open contributes nothing; earlier landings of
    a name are never used.
    """
    return scan_lines(current_archives(archives)).select(
        "archive_id", "archive_name", "member", "line_no", "line")


def parse_archive_observations(archives: DataFrame) -> DataFrame:
    """Observation rows of current archives: members with a bad header rejected, header rows dropped."""
    lines = scan_lines(current_archives(archives)).filter(F.col("header_ok") & (F.col("line_no") > 1))
    parsed = lines.select("archive_id", "archive_name", "member", "line_no", csv_cells("line").alias("cells"))
    return parsed.filter(~is_header_row(F.col("cells")[2]))


def archive_observation_columns(parsed: DataFrame, *keep: str) -> DataFrame:
    """Parsed archive rows as the 125 named columns, after the columns in `keep`."""
    return parsed.select(*keep, *[F.col("cells")[i].alias(c) for i, c in enumerate(STATION_COLUMNS)])


PACK_SCHEMA = "year int, member_name string, archive_name string, n_bytes long, part string"
PACK_BATCH_BYTES = 16 << 20

# Members are written with this fixed timestamp so an archive's bytes depend only on its members.
_ZIP_TIME = (1980, 1, 1, 0, 0, 0)


def archive_folder(archive_dir: str) -> tuple[pafs.FileSystem, str]:
    """The file system and path of an archive folder: a local path or a url such as ``hdfs://``."""
    path = local_path(archive_dir)
    return (pafs.LocalFileSystem(), path) if path.startswith("/") else pafs.FileSystem.from_uri(path)


def _packer(archive_dir: str):
    """Task function: append members, sorted by archive, to one zip file after another."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, folder = archive_folder(archive_dir)
        name = part = None
        with ExitStack() as opened:
            for pdf in batches:
                parts = []
                for archive, member, content in zip(pdf["archive_name"], pdf["member_name"], pdf["content"]):
                    if archive != name:
                        opened.close()
                        name, part = archive, f".{archive}.{uuid.uuid4().hex}.tmp"
                        out = opened.enter_context(fs.open_output_stream(f"{folder}/{part}"))
                        packed = opened.enter_context(zipfile.ZipFile(out, "w", compression=zipfile.ZIP_DEFLATED))
                    info = zipfile.ZipInfo(member, date_time=_ZIP_TIME)
                    info.compress_type = zipfile.ZIP_DEFLATED
                    packed.writestr(info, content)
                    parts.append(part)
                yield pd.DataFrame({
                    "year": pdf["year"].astype("int32"), "member_name": pdf["member_name"],
                    "archive_name": pdf["archive_name"], "n_bytes": pdf["content"].map(len).astype("int64"),
                    "part": parts})

    return pack


def _publisher(archive_dir: str):
    """Task function: give finished zip files their names. One that a repeated task finds moved is done."""

    def publish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, folder = archive_folder(archive_dir)
        for pdf in batches:
            for part, name in zip(pdf["part"], pdf["archive_name"]):
                if fs.get_file_info(f"{folder}/{part}").type != pafs.FileType.NotFound:
                    fs.move(f"{folder}/{part}", f"{folder}/{name}")
            yield pdf[["archive_name"]]

    return publish


def _empty_left_over(archive_dir: str, report: DataFrame) -> None:
    """Write an empty archive over each further one of a packed year that no longer holds anything."""
    fs, folder = archive_folder(archive_dir)
    names = [(f.base_name,) for f in fs.get_file_info(pafs.FileSelector(folder)) if f.base_name.endswith(".zip")]
    found = report.sparkSession.createDataFrame(names, "archive_name string")
    year = F.regexp_extract("archive_name", r"^(\d+)_\d+\.zip$", 1).try_cast("int")
    left = (found.withColumn("year", year).join(report.select("year").distinct(), "year", "left_semi")
            .join(report, "archive_name", "left_anti"))
    for row in left.collect():
        with fs.open_output_stream(f"{folder}/{row.archive_name}") as out, zipfile.ZipFile(out, "w"):
            pass


def assign_archives(members: DataFrame, target_bytes: int = 256 << 20) -> DataFrame:
    """Add ``archive_name`` to members with their ``year``, ``member_name`` and ``n_bytes``.

    A year larger than ``target_bytes`` is split by a hash of the member name. The first archive is
    always '<year>.zip' and further ones '<year>_<k>.zip', so a year that has grown replaces its
    earlier archives. The totals hold one row per year, which bounds the broadcast.
    """
    years = members.groupBy("year").agg(
        F.greatest(F.lit(1), F.ceil(F.sum("n_bytes") / F.lit(target_bytes))).cast("int").alias("n_shards"))
    shard = F.pmod(F.xxhash64("member_name"), F.col("n_shards"))
    return members.join(F.broadcast(years), "year").withColumn(
        "archive_name", F.when(shard == 0, F.format_string("%d.zip", "year"))
        .otherwise(F.format_string("%d_%d.zip", F.col("year"), shard))).drop("n_shards")


def write_archives(members: DataFrame, archive_dir: str, target_bytes: int = 256 << 20) -> DataFrame:
    """Pack (year, member_name, content) rows into zip archives and return one row per member.

    Members without an ``archive_name`` get one by :func:`assign_archives`. Spark sorts the members by
    archive, and each goes from the sorted rows straight into its zip file, so that memory does not
    grow with an archive. All archives are complete before the first is published, and the report is
    read back from a table. Of a year that has shrunk, archives without members are left empty.
    """
    spark = members.sparkSession
    fs, folder = archive_folder(archive_dir)
    fs.create_dir(folder)
    if "archive_name" not in members.columns:
        members = assign_archives(members.withColumn("n_bytes", F.octet_length("content")), target_bytes)
    rows = (members.select("year", "member_name", "archive_name", "content").repartition("archive_name")
            .sortWithinPartitions("archive_name", "member_name"))
    with setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(PACK_BATCH_BYTES)):
        report = landed(rows.mapInPandas(_packer(archive_dir), PACK_SCHEMA),
                        f"{new_work_dir(spark, 'archive-report')}/members")
    report.select("archive_name", "part").distinct().mapInPandas(_publisher(archive_dir), "archive_name string").count()
    _empty_left_over(archive_dir, report)
    return report.drop("part")
