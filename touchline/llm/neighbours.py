"""Approximate nearest neighbours by inner product, over a graph grown by NN-descent.

Vectors are dealt by hash to shards of about ``SHARD`` nodes, so that any task
holds a bounded part of them.  Within a shard every node starts with random
neighbours.  Each round joins the graph with itself, which gives every node the
neighbours of its neighbours, and keeps the nearest.  Where vectors form groups,
such a graph falls apart into them, so every node of the finished graph also gets
a few random links.  A query walks the graph of each shard greedily from the best
of a wide random spread of nodes, always expanding the nearest nodes not yet
expanded; the best of all shards are merged.

Equal vectors are one node, however many they are, and are told apart only in
the result.

Defined results: a vector that is missing, all zero, or holds a missing or
non-finite number takes no part, nor does one whose length is not the commonest;
ties go to the smaller id; with fewer candidates than asked for, all are
returned; repeated ids are vectors of their own; other columns are dropped.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from touchline.llm.storage import stored

SHARD = 8192
QUERIES = 4096
DEGREE = 14
ROUNDS = 5
BEAM = 160
ENTRIES = 2048
LINKS = 6


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, embedding) that can be searched, as doubles."""
    whole = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    whole = whole.where("vec_id is not null and embedding is not null").where(F.forall("embedding", number) & F.exists("embedding", lambda x: x != 0))
    commonest = whole.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").limit(1)
    size = next((r.n for r in commonest.collect()), 0)
    return whole.where(F.size("embedding") == size)


def _matrix(column: pa.ChunkedArray, kind: type = np.float32) -> np.ndarray:
    array = column.combine_chunks()
    return array.flatten().to_numpy(zero_copy_only=False).reshape(len(array), -1).astype(kind)


def _best(scores: np.ndarray, ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` best columns of each row, best first."""
    if scores.shape[1] > most:
        at = np.argpartition(-scores, most - 1, axis=1)[:, :most]
        scores, ids = np.take_along_axis(scores, at, 1), np.take_along_axis(ids, at, 1)
    order = np.argsort(-scores, axis=1, kind="stable")
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def _nearest(matrix: np.ndarray, candidates: list[np.ndarray]) -> list[np.ndarray]:
    """For each row of ``matrix`` the nearest of its candidates, itself left out."""
    found: list[np.ndarray] = []
    for first in range(0, len(matrix), 256):
        lists = candidates[first : first + 256]
        width = max(map(len, lists))
        ids = np.full((len(lists), width), -1)
        for row, c in enumerate(lists):
            ids[row, : len(c)] = c
        ids.sort(axis=1)
        bad = (ids < 0) | (ids == np.arange(first, first + len(lists))[:, None])
        bad[:, 1:] |= ids[:, 1:] == ids[:, :-1]
        scores = np.einsum("qcd,qd->qc", matrix[ids], matrix[first : first + len(lists)])
        scores[bad] = -np.inf
        best, ids = _best(scores, ids, DEGREE)
        found += [i[np.isfinite(b)] for b, i in zip(best, ids, strict=True)]
    return found


def _graph_table(table: pa.Table, place: np.ndarray, near: list[np.ndarray]) -> pa.Table:
    return pa.table({
        "shard": table["shard"], "node": table["node"], "place": pa.array(place, pa.int32()),
        "embedding": table["embedding"], "near": pa.array(near, pa.list_(pa.int32())),
    })


def _start(table: pa.Table) -> pa.Table:
    """Number the nodes of a shard and give each random neighbours."""
    table = table.sort_by("node")
    n = len(table)
    picks = np.random.default_rng(n).integers(0, n, (n, 2 * DEGREE))
    return _graph_table(table, np.arange(n), _nearest(_matrix(table["embedding"]), list(picks)))


def _refine(table: pa.Table) -> pa.Table:
    """Keep the nearest among a node's neighbours and theirs."""
    table = table.sort_by("place")
    lists = [np.concatenate([a.values.to_numpy(), b.values.to_numpy()]) for a, b in zip(table["near"], table["further"], strict=True)]
    return _graph_table(table, np.arange(len(table)), _nearest(_matrix(table["embedding"]), lists))


def both_ways(graph: DataFrame) -> DataFrame:
    """Each node's neighbours, and as many of the nodes that count it as theirs."""
    edges = graph.select("shard", "place", F.explode("near").alias("other"))
    back = edges.groupBy("shard", F.col("other").alias("place")).agg(F.slice(F.sort_array(F.collect_set(F.struct(F.xxhash64("place").alias("h"), "place"))), 1, DEGREE)["place"].alias("back"))
    joined = graph.join(back, ["shard", "place"], "left")
    return joined.select("shard", "place", "node", "embedding", "near", F.array_union("near", F.coalesce("back", F.array().cast("array<int>"))).alias("known"))


def neighbour_graph(nodes: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Grow the graph over nodes (shard, node, embedding) by joins with the neighbours of neighbours."""
    schema = "shard long, node long, place int, embedding array<float>, near array<int>"
    graph = stored(nodes.groupBy("shard").applyInArrow(_start, schema), "graph")
    for _ in range(rounds):
        known = both_ways(graph).select("shard", "place", "known")
        edges = known.select("shard", "place", F.explode("known").alias("other"))
        theirs = known.select("shard", F.col("place").alias("other"), F.col("known").alias("theirs"))
        further = edges.join(theirs, ["shard", "other"]).groupBy("shard", "place").agg(F.flatten(F.collect_list("theirs")).alias("further"))
        wider = graph.join(further, ["shard", "place"], "left").withColumn("further", F.coalesce("further", F.array().cast("array<int>")))
        graph = stored(wider.groupBy("shard").applyInArrow(_refine, schema), "graph")
    return stored(both_ways(graph), "graph")


def greedy_search(matrix: np.ndarray, known: np.ndarray, queries: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """Scores and places of the nodes that greedy walks find; ``known`` is padded with the number of nodes."""
    n, rows = len(matrix), np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), n + 1), bool)
    seen[:, n] = True
    ids = np.broadcast_to(np.random.default_rng(n).permutation(n)[:ENTRIES], (len(queries), min(n, ENTRIES)))
    seen[rows, ids] = True
    scores = queries @ matrix[ids[0]].T
    scores, ids = _best(scores, ids, beam)
    done = np.zeros(scores.shape, bool)
    while True:
        # The nearest nodes not yet expanded, a few for every query at once.
        at = np.argsort(done, axis=1, kind="stable")[:, :4]
        fresh = ~np.take_along_axis(done, at, 1)
        if not fresh.any():
            return scores, ids
        np.put_along_axis(done, at, True, 1)
        new = np.where(fresh[:, :, None], known[np.take_along_axis(ids, at, 1)], n).reshape(len(queries), -1)
        new = np.sort(np.where(seen[rows, new], n, new), axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = n
        seen[rows, new] = True
        found = np.einsum("qcd,qd->qc", matrix[np.minimum(new, n - 1)], queries)
        found[new == n] = -np.inf
        scores, places = _best(np.concatenate([scores, found], 1), np.broadcast_to(np.arange(scores.shape[1] + new.shape[1]), (len(queries), scores.shape[1] + new.shape[1])), beam)
        ids = np.take_along_axis(np.concatenate([ids, np.minimum(new, n - 1)], 1), places, 1)
        done = np.take_along_axis(np.concatenate([done, new == n], 1), places, 1)


def _search(table: pa.Table, most: int) -> pa.Table:
    asked = table.filter(pc.is_null(table["place"]))
    nodes = table.filter(pc.is_valid(table["place"])).sort_by("place")
    out: list[list[np.ndarray]] = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]]
    if len(asked) and len(nodes):
        vectors, wanted, n = _matrix(nodes["embedding"], np.float64), _matrix(asked["embedding"], np.float64), len(nodes)
        lists = [k.values.to_numpy() for k in nodes["known"]]
        known = np.full((n + 1, max(map(len, lists)) + LINKS), n)
        known[:n, -LINKS:] = np.random.default_rng(n).integers(0, n, (n, LINKS))
        for i, k in enumerate(lists):
            known[i, : len(k)] = k
        names, own = nodes["node"].to_numpy(), asked["node"].to_numpy()
        small = vectors.astype(np.float32)
        for first in range(0, len(asked), 256):
            query = wanted[first : first + 256]
            scores, ids = greedy_search(small, known, query.astype(np.float32))
            # Scores on the original vectors, in double precision.
            real = np.where(np.isfinite(scores), np.einsum("qcd,qd->qc", vectors[ids], query), -np.inf)
            real, ids = _best(real, ids, most)
            good = np.isfinite(real)
            for column, values in zip(out, (np.repeat(own[first : first + 256], good.sum(1)), names[ids[good]], real[good]), strict=True):
                column.append(values)
    return pa.table(dict(zip(("query", "node", "score"), map(np.concatenate, out), strict=True)))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, most: int = 20) -> DataFrame:
    """For the ids in ``queries`` (vec_id), the ``most`` nearest other vectors: query_id, rank, vec_id, score."""
    rows = stored(usable_vectors(vectors), "vectors")
    nodes = stored(rows.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "nodes")
    shards = max(1, -(-nodes.count() // SHARD))
    dealt = nodes.select(F.pmod(F.xxhash64("node"), F.lit(shards)).alias("shard"), "node", F.col("embedding").cast("array<float>").alias("embedding"))
    graph = neighbour_graph(dealt)

    members = stored(rows.join(nodes.withColumnRenamed("embedding", "same"), F.col("embedding") == F.col("same")).select("vec_id", "node"), "members")
    asked = stored(members.join(queries.select("vec_id").distinct(), "vec_id", "left_semi"), "queries")
    wanted = nodes.join(asked.select("node").distinct(), "node", "left_semi").select("node", F.col("embedding").cast("array<float>").alias("embedding"))
    # Every query meets every shard, in blocks of both.
    blocks = max(1, -(-wanted.count() // QUERIES))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    block = F.pmod(F.xxhash64("node"), F.lit(blocks))
    left = wanted.select(every(shards).alias("shard"), block.alias("block"), "node", F.lit(None).cast("int").alias("place"), "embedding", F.lit(None).cast("array<int>").alias("known"))
    right = graph.select("shard", every(blocks).alias("block"), "node", "place", "embedding", "known")
    search = lambda table: _search(table, most + 1)
    found = left.union(right).groupBy("shard", "block").applyInArrow(search, "query long, node long, score double")

    best = lambda *order: F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), *order))
    found = found.withColumn("place", best("node")).where(F.col("place") <= most + 1)
    # Of equal vectors only the first few ids can be among the nearest.
    first = members.withColumn("copy", F.row_number().over(Window.partitionBy("node").orderBy("vec_id"))).where(F.col("copy") <= most + 1)
    told = found.join(first, "node").select("query", "vec_id", "score").withColumn("place", best("vec_id")).where(F.col("place") <= most + 1)
    each = asked.select(F.col("vec_id").alias("query_id"), F.col("node").alias("query")).join(told, "query").where("vec_id != query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return each.withColumn("rank", rank).where(F.col("rank") <= most).select("query_id", "rank", "vec_id", "score")
