"""Which coordinate texts belong to one station: sites that rewritten coordinates or new ids have split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlab.functions import coerce_numeric
from stationlab.operators.observations import drop_header_rows
from stationlab.sources.tables import landed

STATION, POSITION = "A", "N"  # what a link stands for; keeps station ids apart from numbers


def location_links(obs: DataFrame) -> DataFrame:
    """`latitude`, `longitude` texts with each `link` they have: a station id, or the position as numbers."""
    places = drop_header_rows(obs).select(
        F.col("LATITUDE").alias("latitude"), F.col("LONGITUDE").alias("longitude"), "STATION").distinct()
    numbers = [(coerce_numeric(c) + F.lit(0.0)).cast("string") for c in ("latitude", "longitude")]  # no -0.0
    links = F.array(F.concat(F.lit(STATION), "STATION"),
                    F.concat(F.lit(POSITION), numbers[0], F.lit(","), numbers[1]))
    return places.select("latitude", "longitude", F.explode(F.array_compact(links)).alias("link")).distinct()


def resolve_stations(obs: DataFrame, out: str) -> DataFrame:
    """Each location with the `site_id` of its site, the least station id reported anywhere in it.

    Two locations belong together when a station id was reported at both, or when their texts are the
    same numbers; so do all that a chain of such links joins. Each pass hands every location the least id
    known at its links, and then the least id known where that id itself was reported. Such jumps make
    passes grow slowly with the length of a chain. Passes are written under `out` and hold one row for
    each location, however many readings it has.
    """
    key = F.to_json(F.array("latitude", "longitude")).alias("place")
    links = landed(location_links(obs).select(key, "latitude", "longitude", "link"), f"{out}/links")
    sites = links.groupBy("place").agg(F.min(F.when(F.col("link").startswith(STATION), F.col("link"))).alias("site"))
    turn, changed = 0, True
    while changed:
        known = links.select("place", "link").join(sites, "place")
        least = known.groupBy("link").agg(F.min("site").alias("least"))
        nearer = known.join(least, "link").groupBy("place").agg(
            F.min("least").alias("site"), F.min("site").alias("before"))
        jumps = least.toDF("site", "further")
        now = landed(nearer.join(jumps, "site", "left").select(
            "place", F.coalesce("further", "site").alias("site"), "before"), f"{out}/pass_{turn}")
        changed = not now.where("not site <=> before").isEmpty()
        sites, turn = now.select("place", "site"), turn + 1
    sizes = sites.groupBy("site").agg(F.count("*").alias("n_locations"))
    return (links.select("place", "latitude", "longitude").distinct().join(sites, "place").join(sizes, "site")
            .select("latitude", "longitude", F.substr("site", F.lit(2)).alias("site_id"), "n_locations"))
