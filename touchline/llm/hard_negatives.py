"""Hard negatives for contrastive training, mined by threshold joins on an inverted index.

An anchor's positives are the nearest rows of its own label.  Its hard negatives
for a positive are the nearest rows of other labels whose score lies within a
window below the positive's: close enough to teach, but not so close that the
label may be wrong.

Anchors meet the rows in blocks, which bounds what a task holds.  In a block the
rows are in an inverted index by groups of dimensions, strongest first.  The last
groups of a row are left out of the index where their norm shows that they cannot
bring any anchor to its threshold.  Anchors gather partial scores from the index,
and a row is dropped once no anchor can reach its threshold with the norms that
remain; what is left is scored in full.  Thresholds start high and are lowered only
for anchors that have not found enough, so few rows are scored for most of them.

Vectors are whole numbers and scores exact, as long as sums of products fit 63
bits.  Defined results: rows without an id, a label or a vector, and vectors
holding a missing number, take no part, nor do vectors whose length differs from
the anchor's; of rows with equal ids the least counts; ties go to the smaller id;
scores below zero make no pairs; other columns are dropped.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from touchline.llm.storage import stored

#: Anchors and rows that one task compares at once.
ANCHORS, ROWS = 1024, 4096
#: Dimensions scored between two looks at the bounds.
GROUP = 8
#: A threshold after lowering, as a share of the one before.
LOWER = 0.7


def matches(anchors: np.ndarray, thresholds: np.ndarray, rows: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each anchor, all rows whose score reaches its threshold, and their scores."""
    strongest = np.argsort(-np.square(rows, dtype=float).sum(0), kind="stable")
    a, x = anchors[:, strongest].astype(float), rows[:, strongest].astype(float)
    starts = range(0, x.shape[1], GROUP)
    tail = lambda m: np.sqrt(np.stack([np.square(m[:, s:]).sum(1) for s in starts] + [np.zeros(len(m))], axis=1)) * (1 + 1e-9)
    a_tail, x_tail = tail(a), tail(x)
    # Index entries: the groups of a row up to where its remaining norm is too small for any anchor.
    indexed = x_tail[:, :-1] * a_tail[:, 0].max(initial=0) >= thresholds.min(initial=np.inf)
    scored, partial, alive = np.zeros(len(x), int), np.zeros((len(a), len(x))), np.ones(len(x), bool)
    for group, start in enumerate(starts):
        posting = np.flatnonzero(indexed[:, group] & alive)
        partial[:, posting] += a[:, start : start + GROUP] @ x[posting, start : start + GROUP].T
        scored[posting] = group + 1
        reachable = partial[:, posting] + a_tail[:, [group + 1]] * x_tail[posting, group + 1]
        alive[posting] = (reachable >= thresholds[:, None] - 0.5).any(0)
    exact = float if np.abs(a).max(initial=0) * np.abs(x).max(initial=0) * x.shape[1] < 2**53 else np.int64
    whole, found = rows.astype(exact), []
    for i, threshold in enumerate(thresholds):
        near = np.flatnonzero(alive & (partial[i] + a_tail[i, scored] * x_tail[np.arange(len(x)), scored] >= threshold - 0.5))
        scores = (whole[near] @ anchors[i].astype(exact)).astype(np.int64)
        found.append((near[scores >= threshold], scores[scores >= threshold]))
    return found


def lowered_until(
    enough: Callable[[int, np.ndarray, np.ndarray, float], bool], anchors: np.ndarray, floors: np.ndarray, rows: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Matches of each anchor by a threshold lowered until there are ``enough``, or down to its floor."""
    norm = lambda m: np.sqrt(np.square(m, dtype=float).sum(1))
    thresholds = np.maximum(LOWER * norm(anchors) * norm(rows).max(initial=0), floors)
    found: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(anchors)
    waiting = np.arange(len(anchors))
    while len(waiting):
        for i, match in zip(waiting, matches(anchors[waiting], thresholds[waiting], rows), strict=True):
            found[i] = match
        waiting = np.array([i for i in waiting if thresholds[i] > floors[i] and not enough(i, *found[i], thresholds[i])], int)
        lower = LOWER * thresholds[waiting]
        thresholds[waiting] = np.where(lower < np.maximum(floors[waiting], 1), floors[waiting], lower)
    return found


def _matrix(table: pa.Table) -> np.ndarray:
    column = table["vector"].combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _in_blocks(anchors: DataFrame, rows: DataFrame, compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Compare all anchors with all rows of their ``meet``, in blocks of bounded size."""
    parts = rows.groupBy("meet").agg(F.ceil(F.count("*") / ROWS).alias("row_parts")).join(
        anchors.groupBy("meet").agg(F.ceil(F.count("*") / ANCHORS).alias("anchor_parts")), "meet"
    )
    parts = stored(parts, "mining-parts")
    part = lambda name: F.pmod(F.xxhash64("vec_id"), F.col(name))
    every = lambda name: F.explode(F.sequence(F.lit(0).cast("long"), F.col(name) - 1))
    asked = anchors.join(parts, "meet").withColumn("a", part("anchor_parts")).withColumn("r", every("row_parts"))
    held = rows.join(parts, "meet").withColumn("r", part("row_parts")).withColumn("a", every("anchor_parts"))
    empty = pa.schema([pa.field(f.split()[0], pa.int64()) for f in schema.split(", ")]).empty_table()
    compared = lambda left, right: compare(left, right) if len(left) and len(right) else empty
    # Both sides may come from one table, and toDF tells their columns apart.
    asked = asked.toDF(*asked.columns)
    return asked.groupBy("meet", "a", "r").cogroup(held.groupBy("meet", "a", "r")).applyInArrow(compared, schema)


def _best(found: DataFrame, most: int, *group: str, score: str, row: str) -> DataFrame:
    place = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc(score), row))
    return found.withColumn("rank", place).where(F.col("rank") <= most)


def _first(rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids[rows], -scores))[:most]
    return rows[order], scores[order]


def nearest_positives(anchors: DataFrame, rows: DataFrame, most: int) -> DataFrame:
    """The ``most`` nearest other rows of each anchor's label: (anchor_id, positive_id, positive_score)."""

    def compare(asked: pa.Table, held: pa.Table) -> pa.Table:
        own, ids = asked["vec_id"].to_numpy(), held["vec_id"].to_numpy()
        enough = lambda i, near, scores, _: np.count_nonzero(ids[near] != own[i]) >= most
        result = []
        for i, (near, scores) in enumerate(lowered_until(enough, _matrix(asked), np.zeros(len(own)), _matrix(held))):
            other = ids[near] != own[i]
            near, scores = _first(near[other], scores[other], ids, most)
            result.append(np.stack([np.full(len(near), own[i]), ids[near], scores]))
        columns = np.concatenate(result, axis=1)
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score"), map(pa.array, columns), strict=True)))

    meet = F.struct("label", F.size("vector").alias("size"))
    found = _in_blocks(
        anchors.withColumn("meet", meet), rows.withColumn("meet", meet), compare, "anchor_id long, positive_id long, positive_score long"
    )
    return _best(found, most, "anchor_id", score="positive_score", row="positive_id").drop("rank")


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95
) -> DataFrame:
    """Hard negatives of every anchor and positive, nearest first.

    ``vectors`` has (vec_id, label, vector), ``vector`` being whole numbers.  A
    negative's score is ``least`` to ``most`` per cent of the positive's.
    """
    columns = [F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("vector").cast("array<long>").alias("vector"), is_anchor.alias("is_anchor")]
    usable = vectors.select(*columns).where("vec_id is not null and label is not null and vector is not null").where(F.forall("vector", lambda x: x.isNotNull()))
    one = usable.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row")).select("vec_id", "row.*")
    rows = stored(one, "mining-vectors")
    anchors = rows.where("is_anchor").drop("is_anchor")
    rows = rows.drop("is_anchor")
    near = stored(nearest_positives(anchors, rows, positives), "positives")
    windows = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))

    def compare(asked: pa.Table, held: pa.Table) -> pa.Table:
        own, labels = asked["vec_id"].to_numpy(), asked["label"].to_numpy()
        ids, held_labels = held["vec_id"].to_numpy(), held["label"].to_numpy()
        wanted = [[(p["positive_id"], p["positive_score"]) for p in ps] for ps in asked["positives"].to_pylist()]
        # Whole numbers: 100 * negative lies from least * positive to most * positive.
        bounds = [[(-(-least * score // 100), most * score // 100) for _, score in ps] for ps in wanted]

        def enough(i: int, near: np.ndarray, scores: np.ndarray, threshold: float) -> bool:
            scores = scores[held_labels[near] != labels[i]]
            return all(threshold <= low or np.count_nonzero(scores <= high) >= negatives for low, high in bounds[i])

        floors = np.array([min(low for low, _ in b) for b in bounds], float)
        result = [np.zeros((5, 0), np.int64)]
        for i, (near, scores) in enumerate(lowered_until(enough, _matrix(asked), floors, _matrix(held))):
            other = held_labels[near] != labels[i]
            near, scores = near[other], scores[other]
            for (positive, score), (low, high) in zip(wanted[i], bounds[i], strict=True):
                inside = (scores >= low) & (scores <= high)
                chosen, reached = _first(near[inside], scores[inside], ids, negatives)
                same = np.ones(len(chosen), np.int64)
                result.append(np.stack([own[i] * same, positive * same, ids[chosen], score * same, reached]))
        names = ("anchor_id", "positive_id", "negative_id", "positive_score", "negative_score")
        return pa.table(dict(zip(names, map(pa.array, np.concatenate(result, axis=1)), strict=True)))

    meet = F.size("vector").alias("meet")
    found = _in_blocks(
        anchors.join(windows, "vec_id").withColumn("meet", meet), rows.withColumn("meet", meet), compare,
        "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long",
    )
    best = _best(found, negatives, "anchor_id", "positive_id", score="negative_score", row="negative_id")
    return best.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
