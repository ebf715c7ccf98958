"""Conversations repaired to a legal order of roles at the least cost, and rendered for training.

A legal conversation is an optional system turn, then user and assistant turns in alternation, the
last one by the assistant. A turn may be kept, merged into the turn before it, given another role, or
preceded by empty turns. Each of these has a cost, and dynamic programming over the last role finds
the cheapest repair.

A conversation of any length is cut into chunks by the position of its turns. A chunk is summed up by its least cost
between any two roles; these small tables are chained to find the roles at the chunk borders, and each
chunk is then repaired by itself. There is a result row for each turn, and the `rendered` pieces of a
conversation, in order, are its whole text.

Turns are ordered by number, then role, the start of the text and a hash of it; those without number come last. An unknown or missing
role costs little to relabel. A null text is empty. Repeated turns are merged. Turns without
conversation id form one conversation. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, islice

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlab.llm.landing import land
from stationlab.llm.ordering import PLACE_BITS, in_global_order

ROLES = ("system", "user", "assistant")
START = 3  # the state before any turn; else the state is the index of the last role
FOLLOWS = {START: (0, 1), 0: (1,), 1: (2,), 2: (1,)}
MERGE, INSERT, RELABEL, RELABEL_UNKNOWN = 1, 2, 3, 1
CHUNK_TURNS = 1024
ORDERED_CHARS = 64  # of a text; the bounds of the partitions hold this much of it
NEVER = 1 << 40
END = "<|end|>\n"


def insertions(state: int, role: int) -> tuple[int, ...] | None:
    """The fewest empty turns that lead from `state` to a turn by `role`."""
    if role in FOLLOWS[state]:
        return ()
    for between in FOLLOWS[state]:
        if role in FOLLOWS[between]:
            return (between,)
    return None


def moves(role: int) -> dict[tuple[int, int], tuple[int, str, tuple[int, ...]]]:
    """(state before, state after) -> cost, action and inserted roles for a turn by `role`."""
    found: dict = {}
    for state in (0, 1, 2, START):
        for to in (0, 1, 2):
            label = 0 if to == role else RELABEL_UNKNOWN if role < 0 else RELABEL
            options = []
            if to == state:
                options.append((MERGE + label, "merge", ()))
            empty = insertions(state, to)
            if empty is not None:
                options.append((label + INSERT * len(empty), "relabel" if label else "keep", empty))
            if options:
                found[state, to] = min(options)
    return found


MOVES = {role: moves(role) for role in (-1, 0, 1, 2)}
# Empty turns that complete a conversation which ends in a state.
ENDINGS = {START: (), 0: (1, 2), 1: (2,), 2: ()}


def best_path(steps: list[dict], entry: int, last: int | None) -> tuple[list[int], list[int]]:
    """States after each step on the cheapest path from `entry` (to `last`), and all final costs."""
    costs, back = [NEVER] * 4, []
    costs[entry] = 0
    for step in steps:
        now, came = [NEVER] * 4, [START] * 4
        for (a, b), (cost, *_) in step.items():
            if costs[a] + cost < now[b]:
                now[b], came[b] = costs[a] + cost, a
        costs = now
        back.append(came)
    if last is None:
        last = min(range(4), key=lambda s: (costs[s] + INSERT * len(ENDINGS[s]), s))
    path = []
    for came in reversed(back):
        path.append(last)
        last = came[last]
    return path[::-1], costs


def turn_text(role: int, text: str = "") -> str:
    return f"<|{ROLES[role]}|>\n{text}"


def framed(rows: Iterator[tuple], columns: list[str], size: int = 4096) -> Iterator[pd.DataFrame]:
    while held := list(islice(rows, size)):
        yield pd.DataFrame(held, columns=columns)


def grouped(batches: Iterator[pd.DataFrame], keys: int) -> Iterator[tuple[tuple, list[tuple]]]:
    """Rows of sorted batches by their first `keys` columns."""
    rows = (row for b in batches for row in b.itertuples(index=False, name=None))
    return ((key, list(found)) for key, found in groupby(rows, key=lambda r: r[:keys]))


def chunk_costs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def rows() -> Iterator[tuple]:
        for (conv, chunk), turns in grouped(batches, 2):
            steps = [MOVES[r[2]] for r in turns]
            yield conv, chunk, [c for entry in range(4) for c in best_path(steps, entry, 0)[1]]

    return framed(rows(), ["conv", "chunk", "costs"])


def chunk_borders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def rows() -> Iterator[tuple]:
        for (conv,), chunks in grouped(batches, 1):
            steps = [{(a, b): (int(costs[4 * a + b]),) for a in range(4) for b in range(4)
                      if costs[4 * a + b] < NEVER} for _, _, costs in chunks]
            path, _ = best_path(steps, START, None)
            for k, (_, chunk, _) in enumerate(chunks):
                yield conv, chunk, path[k - 1] if k else START, path[k], k == len(chunks) - 1

    return framed(rows(), ["conv", "chunk", "entry", "exit", "closes"])


def repaired(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def rows() -> Iterator[tuple]:
        for (_, _, state, last, closes), turns in grouped(batches, 5):
            path, _ = best_path([MOVES[r[5]] for r in turns], state, last)
            for k, ((*_, known, number, text), to) in enumerate(zip(turns, path)):
                _, action, empty = MOVES[known][state, to]
                if action == "merge":
                    piece = f"\n{text}"
                else:
                    piece = ("" if state == START else END) + "".join(
                        turn_text(r) + END for r in empty) + turn_text(to, text)
                after = ()
                if closes and k == len(turns) - 1:
                    after = ENDINGS[to]
                    piece += END + "".join(turn_text(r) + END for r in after)
                yield number, ROLES[to], action, len(empty) + len(after), piece
                state = to

    return framed(rows(), ["row", "new_role", "action", "n_inserted", "rendered"])


def in_chunks(keyed: DataFrame) -> DataFrame:
    """`keyed` with `row_key`, which rises along each conversation, and `chunk`, of CHUNK_TURNS turns at most."""
    ordered = in_global_order(keyed, [F.col("conv"), F.col("turn"), F.col("known"),
                                      F.substring("text", 1, ORDERED_CHARS), F.xxhash64("text")], "chats")
    part = F.shiftright("row_key", PLACE_BITS)
    of_conv = Window.partitionBy("conv")
    # One row for each partition that holds turns of a long conversation; all others are one chunk.
    stretches = (ordered.groupBy(part.alias("part"), "conv")
                 .agg(F.count("*").alias("n"), F.min("row_key").alias("from_key"))
                 .withColumn("before", F.sum("n").over(of_conv.orderBy("part")) - F.col("n"))
                 .withColumn("turns", F.sum("n").over(of_conv)).where(F.col("turns") > CHUNK_TURNS)
                 .select("part", "conv", "from_key", "before"))
    position = F.col("before") + F.col("row_key") - F.col("from_key")
    return (ordered.withColumn("part", part).join(F.broadcast(stretches), ["part", "conv"], "left")
            .withColumn("chunk", F.coalesce(F.floor(position / CHUNK_TURNS), F.lit(0)).cast("long"))
            .drop("part", "from_key", "before"))


def format_chats(turns: DataFrame) -> DataFrame:
    """For each turn its `new_role`, the `action` taken, and its piece of the rendered text."""
    known = F.array_position(F.array(*map(F.lit, ROLES)), F.lower(F.trim("role"))) - 1
    keyed = in_chunks(turns.select(
        F.coalesce("conv_id", F.lit(-(1 << 63))).alias("conv"),
        F.coalesce(known, F.lit(-1)).cast("int").alias("known"),
        # What identifies a turn passes through the repair as text, nulls included.
        F.to_json(F.struct("conv_id", "turn", "role")).alias("row"),
        F.coalesce("turn", F.lit((1 << 63) - 1)).alias("turn"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")))
    order = ["conv", "chunk", "row_key"]
    costs = (keyed.select(*order, "known").repartition("conv", "chunk").sortWithinPartitions(*order)
             .select("conv", "chunk", "known")
             .mapInPandas(chunk_costs, "conv long, chunk long, costs array<long>"))
    borders = land(costs.repartition("conv").sortWithinPartitions("conv", "chunk").mapInPandas(
        chunk_borders, "conv long, chunk long, entry int, exit int, closes boolean"), "chat-borders")
    return (keyed.join(borders, ["conv", "chunk"])
            .repartition("conv", "chunk").sortWithinPartitions(*order)
            .select("conv", "chunk", "entry", "exit", "closes", "known", "row", "text")
            .mapInPandas(repaired, "row string, new_role string, action string, n_inserted int, "
                                   "rendered string")
            .select(F.from_json("row", "conv_id long, turn long, role string").alias("of"),
                    "new_role", "action", "n_inserted", "rendered")
            .select("of.*", "new_role", "action", "n_inserted", "rendered"))
