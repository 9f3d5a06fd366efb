"""Spread documents over shards of equal row counts and keep linked ones together.

Documents with the same text are linked.  Balanced label propagation starts
from hashed shards.  In every round each group of linked documents votes for
the shard that holds most of it and has room for all of it, and moves there
whole; groups that come too late vote again, until none can move.  Unlinked
documents take up no room in this, as they can go anywhere.  Groups that fill a
good part of a shard are placed before, the largest first; one larger than a
shard, or than any room left, is split over as few shards as can be.  At last
the rows above a shard's exact size move to shards below it, unlinked first.

Only DataFrame functions are used.  Windows never cover a whole shard or group:
running totals work on parts of bounded size.

Defined results: a missing text has no bytes and is linked with other missing
texts only; repeated rows are placed one by one; an empty table stays empty;
other columns are dropped.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from touchline.llm.storage import running_total, stored

#: A group is large if it fills more than this part of a shard: one in so many.
LARGE = 64


def pack(groups: list[Row], room: list[int]) -> list[dict]:
    """Place groups, the largest first, whole where that fits and else in as few shards as can be; takes from ``room``."""
    placed = []
    for group in sorted(groups, key=lambda g: (-g.members, g.link)):
        liking = {shard: i for i, shard in enumerate(group.liked)}
        left, ends, goals = group.members, [], []
        while left and any(room):
            fits = [s for s in range(len(room)) if room[s] >= left]
            # The tightest shard that holds the rest, or the one that takes most of it.
            goal = min(fits or range(len(room)), key=lambda s: (room[s] if fits else -room[s], liking.get(s, len(room)), s))
            moved = min(left, room[goal])
            room[goal] -= moved
            left -= moved
            goals.append(goal)
            ends.append(group.members - left)
        if goals:
            placed.append({"link": group.link, "ends": ends, "goals": goals})
    return placed


def propagate(waiting: DataFrame, room: list[int], round_number: int) -> DataFrame:
    """One round: each waiting group asks for the shard that holds most of it; those that fit get a ``goal``."""
    rooms = F.array(*(F.lit(r).cast("long") for r in room))
    fits = lambda shard: F.get(rooms, shard) >= F.col("members")
    # A group that finds no room where its rows are asks for any other shard.
    own, other = F.filter("liked", fits), F.filter(F.sequence(F.lit(0), F.lit(len(room) - 1)), fits)
    drawn = F.get(other, F.pmod(F.xxhash64("link", F.lit(round_number)), F.greatest(F.size(other), F.lit(1))).cast("int"))
    asking = waiting.withColumn("asked", F.coalesce(F.get(own, F.lit(0)), drawn))
    turns = running_total(asking, ["asked"], [F.col("link")], F.col("members"), "before")
    enters = F.col("before") + F.col("members") <= F.get(rooms, F.col("asked"))
    return turns.select("link", "members", "liked", F.when(enters, F.col("asked")).alias("goal"))


def group_goals(groups: DataFrame, shards: int, capacity: int) -> DataFrame:
    """The shards of every group (link, ends, goals): its rows up to the first end go to the first goal, and so on."""
    spark, room = groups.sparkSession, [capacity] * shards
    # Few groups can be as large as this, so they fit on the driver.
    large = F.col("members") * LARGE > capacity
    packed = pack(groups.where(large).collect(), room)
    waiting, settled, round_number = groups.where(~large), [], 0
    while True:
        asked = stored(propagate(waiting, room, round_number), "group-goals")
        taken = asked.where("goal is not null").groupBy("goal").agg(F.sum("members").alias("rows")).collect()  # a row per shard
        waiting = asked.where("goal is null").drop("goal")
        if not taken:
            break
        settled.append(asked.where("goal is not null").select("link", F.array("members").alias("ends"), F.array("goal").alias("goals")))
        for r in taken:
            room[r.goal] -= r.rows
        round_number += 1
    # What waits now is larger than any room left, so there are fewer such groups than shards.
    packed += pack(waiting.collect(), room)
    schema = pa.schema({"link": pa.int64(), "ends": pa.list_(pa.int64()), "goals": pa.list_(pa.int32())})
    return reduce(DataFrame.union, settled, spark.createDataFrame(pa.Table.from_pylist(packed, schema)))


def level(placed: DataFrame, shards: int) -> DataFrame:
    """Move just enough rows that shard sizes differ by one at most."""
    # One row per shard reaches the driver: its rows, and how many of them are unlinked.
    found = {r.shard: r for r in placed.groupBy("shard").agg(F.count("*").alias("load"), F.count_if("alone").alias("loose")).collect()}
    load = [found[s].load if s in found else 0 for s in range(shards)]
    loose = [found[s].loose if s in found else 0 for s in range(shards)]
    # Shards that are already larger take the odd rows, which saves moves.
    fullest = sorted(range(shards), key=lambda s: -load[s])
    due = [0] * shards
    for rank, shard in enumerate(fullest):
        due[shard] = sum(load) // shards + (rank < sum(load) % shards)
    surplus = [max(0, a - b) for a, b in zip(load, due, strict=True)]
    free = [(shard, due[shard] - load[shard]) for shard in range(shards) if due[shard] > load[shard]]
    if not free:
        return placed
    of_shard = lambda values: F.array(*(F.lit(v).cast("long") for v in values))[F.col("shard")]

    # Rows are numbered within their shard, unlinked ones first; the first ones leave.
    places = running_total(placed, ["shard", "alone"], [F.col("doc_id"), F.col("row")], F.lit(1), "place")
    place = F.col("place") + F.when(F.col("alone"), 0).otherwise(of_shard(loose))
    # The n-th row that leaves takes the n-th free place.
    turn = of_shard([sum(surplus[:s]) for s in range(shards)]) + place
    starts = F.array(*(F.lit(sum(room for _, room in free[:i])).cast("long") for i in range(len(free))))
    to = F.array(*(F.lit(shard) for shard, _ in free))[F.size(F.filter(starts, lambda start: start <= turn)) - 1]
    return places.select(*(c for c in placed.columns if c != "shard"), F.when(place < of_shard(surplus), to).otherwise(F.col("shard")).alias("shard"))


def shard_documents(documents: DataFrame, shards: int = 40) -> DataFrame:
    """Per document: size in bytes, text checksum, shard and its gapless slot within the shard."""
    body = F.coalesce("text", F.lit("")).cast("binary")
    sized = documents.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        (F.octet_length(body) + 16).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"),
        F.xxhash64(F.md5(body), F.col("text").isNull()).alias("link"),
        F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int").alias("shard"),
    )
    sized = stored(sized, "shard-sizes")
    # Groups of one document have no links, so they neither vote nor move.
    held = sized.groupBy("link", "shard").agg(F.count("*").alias("votes"))
    vote = F.struct("votes", F.xxhash64("link", "shard").alias("tie"), "shard")
    groups = held.groupBy("link").agg(F.sum("votes").alias("members"), F.sort_array(F.collect_list(vote), asc=False)["shard"].alias("liked"))
    groups = stored(groups.where("members > 1"), "groups")
    goals = group_goals(groups, shards, sized.count() // shards)

    joined = stored(sized.join(goals, "link", "left"), "shards")
    whole = F.coalesce(F.size("goals"), F.lit(0)) < 2
    spread = running_total(joined.where(~whole), ["link"], [F.col("doc_id"), F.col("row")], F.lit(1), "turn")
    goal = F.get("goals", F.size(F.filter("ends", lambda end: end <= F.col("turn"))))
    parts = joined.where(whole).withColumn("turn", F.lit(0).cast("long")).unionByName(spread)
    placed = parts.select("row", "doc_id", "size", "text_crc32", "link", F.col("goals").isNull().alias("alone"), F.coalesce(goal, "shard").alias("shard"))
    placed = stored(level(stored(placed, "shards"), shards), "shards")
    slots = running_total(placed, ["shard"], [F.col("link"), F.col("row")], F.lit(1), "slot")
    return slots.select("row", "doc_id", "size", "text_crc32", "shard", "slot")
