"""Link documents whose word shingles overlap, with a token-group matrix.

A document's set holds its distinct shingles of ``WORDS`` words.  Two documents
link when the Jaccard similarity of their sets is at least 0.8.  The join is
exact and returns the classes that links form, not all pairs:

1. Equal sets are one node.
2. Sets that share a pair of minimum hashes are compared with a few of their
   number.  Those at least half alike form the groups; those that link are
   already known to be of one class.
3. The token-group matrix holds, for each group, the union of the rarest fifth
   of its members' shingles.  Two linked sets share at least one of these, and
   most share many, so counting a set's shingles in a group's union bounds the
   overlap with every member at once.
4. Only groups that reach the bound are opened, in blocks of bounded size: the
   set is compared with their members, and one link to each class is kept.  A
   group that holds several classes is opened to its own members too.

Tokens that occur in one group only, nearly all of them, are gone after the
first step of the matrix.  A passage that many documents share comes last in
the order of rareness, so it brings together only documents made of little else.

Defined results: a document with fewer than ``WORDS`` words has one shingle,
all of it; one without words or text has an empty set and links with nothing;
rows without an id are left out; rows with equal ids are one document each but
share their class if their texts do; other columns are dropped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from touchline.llm.components import components
from touchline.llm.hashing import shingle_sets
from touchline.llm.storage import small_or_shuffled, stored

WORDS = 5
#: Pairs of odd factors that turn shingle hashes into independent orders.
ORDERS = ((0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F), (0x165667B19E3779F9, 0x27D4EB2F165667C5), (0xD6E8FEB86659FD93, 0xA0761D6478BD642F))
#: A shingle found in so many different texts of one batch is counted as common.
COMMON = 2
#: Members and queries of a group that one task compares at once.
MEMBERS, QUERIES = 256, 1024
#: Sets of a first group that all others in it are compared with.
LEADERS = 12


def _set_id(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _batch(schema: str, *columns: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(columns), [part.split()[0] for part in schema.split(", ")])


def document_sets(documents: DataFrame) -> DataFrame:
    """Per document: size and 64-bit id of its set, grouping keys, and common shingles of its batch (on one row)."""
    schema = "doc_id long, size long, set_id long, keys array<long>, common array<long>, counts array<long>"

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, keys, kept = [], [], [], {}
            for s in shingle_sets(batch["text"], WORDS):
                sizes.append(len(s))
                ids.append(_set_id(s) if len(s) else None)
                lows = [[int((s * np.uint64(f)).min()) for f in pair] for pair in ORDERS] if len(s) else []
                keys.append([hash((i, *pair)) for i, pair in enumerate(lows)])
                kept[ids[-1]] = s
            # Equal sets count once, so that what many copies of one text hold is not taken for common.
            tokens = np.sort(np.concatenate(list(kept.values()))) if kept else np.zeros(0, np.uint64)
            ends = np.flatnonzero(np.append(tokens[1:] != tokens[:-1], len(tokens) > 0))
            counts = np.diff(ends, prepend=-1)
            often = counts >= COMMON
            lists = [[] for _ in sizes[1:]]
            yield _batch(
                schema, batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), pa.array(keys, pa.list_(pa.int64())),
                pa.array([tokens[ends[often]].view(np.int64), *lists][: len(sizes)], pa.list_(pa.int64())),
                pa.array([counts[often], *lists][: len(sizes)], pa.list_(pa.int64())),
            )

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    return texts.mapInArrow(sets, schema)


def common_shingles(sets: DataFrame, most: int = 500_000) -> tuple[np.ndarray, np.ndarray]:
    """The commonest shingles, sorted, with how common they are in powers of two.

    They only set the order in which shingles enter the matrix.  Any order gives
    the same links, so the bound on their number costs time at most.
    """
    pairs = sets.where(F.size("common") > 0).select(F.explode(F.arrays_zip("common", "counts")).alias("c"))
    total = pairs.groupBy(F.col("c.common").alias("token")).agg(F.sum("c.counts").alias("n")).where(F.col("n") >= 2 * COMMON)
    rows = total.orderBy(F.desc("n"), "token").limit(most).toPandas()
    tokens = rows["token"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(tokens)
    return tokens[order], np.log2(rows["n"].to_numpy(float)[order]).astype(np.int64)


def rare_shingles(documents: DataFrame, common: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Per distinct set, the rarest shingles, of which linked sets share at least one."""
    schema = "set_id long, size long, tokens array<long>"
    shared = documents.sparkSession.sparkContext.broadcast(common)

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, level = shared.value
        for batch in batches:
            found: dict[int, tuple[int, np.ndarray]] = {}
            for s in shingle_sets(batch["text"], WORDS):
                if len(s) and (name := _set_id(s)) not in found:
                    if len(known):
                        at = np.searchsorted(known, s).clip(max=len(known) - 1)
                        s = s[np.argsort(np.where(known[at] == s, level[at], 0), kind="stable")]
                    found[name] = (len(s), s[: len(s) - (4 * len(s) + 4) // 5 + 1].view(np.int64))
            sizes = [size for size, _ in found.values()]
            yield _batch(schema, pa.array(list(found), pa.int64()), pa.array(sizes, pa.int64()), pa.array([t for _, t in found.values()], pa.list_(pa.int64())))

    return documents.where("doc_id is not null").select("text").mapInArrow(rare, schema).dropDuplicates(["set_id"])


def whole_sets(documents: DataFrame, sets: DataFrame, wanted: DataFrame) -> DataFrame:
    """All shingles of the sets in ``wanted``, read again from one document each."""
    schema = "set_id long, size long, tokens array<long>"
    chosen = sets.join(small_or_shuffled(wanted.select("set_id").distinct()), "set_id", "left_semi").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s for s in shingle_sets(batch["text"], WORDS) if len(s)]
            ids = pa.array([_set_id(s) for s in found], pa.int64())
            yield _batch(schema, ids, pa.array([len(s) for s in found], pa.int64()), pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64())))

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(small_or_shuffled(chosen.select("doc_id")), "doc_id", "left_semi")
    return stored(texts.select("text").mapInArrow(read, schema).dropDuplicates(["set_id"]), "shingles")


def _links(rows: pa.Table, least: int) -> pa.Table:
    """For each query, one link to every other class in its block that is similar by ``least`` per cent."""
    members, queries = rows.filter(rows["member"]), rows.filter(pc.invert(rows["member"]))
    found: list[tuple[int, int, bool]] = []
    blocks: dict[int, list[int]] = {}
    for row, block in enumerate(members["block"].to_pylist()):
        blocks.setdefault(block, []).append(row)
    wanted: dict[int, list[int]] = {}
    for row, block in enumerate(queries["block"].to_pylist()):
        wanted.setdefault(block, []).append(row)
    names, classes, own_class = members["set_id"].to_numpy(), members["class"].to_numpy(), queries["class"].to_numpy()
    asked, held = queries["tokens"].combine_chunks(), members["tokens"].combine_chunks()
    for block, rows in blocks.items():
        sets = [held[r].values.to_numpy() for r in rows]
        sizes = np.array([len(s) for s in sets])
        tokens, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(tokens, kind="stable")
        tokens, owners = tokens[order], owners[order]
        for q in wanted.get(block, ()):
            own = asked[q].values.to_numpy()
            first, end = np.searchsorted(tokens, own), np.searchsorted(tokens, own, "right")
            spans = end - first
            places = np.repeat(first - np.concatenate([[0], np.cumsum(spans)[:-1]]), spans) + np.arange(spans.sum())
            overlap = np.bincount(owners[places], minlength=len(sets))
            union = len(own) + sizes - overlap
            similar = np.flatnonzero((100 * overlap >= least * union) & (classes[rows] != own_class[q]))
            similar = similar[np.argsort(-overlap[similar] / union[similar], kind="stable")]
            _, first = np.unique(classes[rows][similar], return_index=True)
            name = queries["set_id"][q].as_py()
            found += [(name, int(names[rows[i]]), bool(100 * overlap[i] >= 80 * union[i])) for i in similar[first]]
    columns = list(zip(*found, strict=True)) or [[], [], []]
    return pa.table({"a": pa.array(columns[0], pa.int64()), "b": pa.array(columns[1], pa.int64()), "linked": pa.array(columns[2], pa.bool_())})


def open_groups(queries: DataFrame, members: DataFrame, shingles: DataFrame, least: int = 80) -> DataFrame:
    """Compare queries with members (set_id, grp, class) of the same group: (a, b, linked) for sets alike by ``least`` per cent.

    Large groups are cut into blocks of members, and their queries into blocks
    as well, so a task holds a bounded part of any group.
    """
    parts = queries.groupBy("grp").agg(F.ceil(F.count("*") / QUERIES).alias("query_parts")).join(
        members.groupBy("grp").agg(F.ceil(F.count("*") / MEMBERS).alias("member_parts")), "grp"
    )
    parts = stored(parts, "group-parts")
    part = lambda name: F.pmod(F.xxhash64("set_id"), F.col(name))
    every = lambda name: F.explode(F.sequence(F.lit(0).cast("long"), F.col(name) - 1))
    asked = queries.join(parts, "grp").withColumn("q", part("query_parts")).withColumn("m", every("member_parts"))
    held = members.join(parts, "grp").withColumn("m", part("member_parts")).withColumn("q", every("query_parts"))
    tasks = max(1, queries.count() // 1000)
    block = F.xxhash64("grp", "q", "m")
    sides = asked.select("set_id", "class", block.alias("block"), F.lit(False).alias("member")).union(
        held.select("set_id", "class", block.alias("block"), F.lit(True).alias("member"))
    )
    whole = sides.withColumn("task", F.pmod("block", F.lit(tasks))).join(shingles.select("set_id", "tokens"), "set_id")
    return whole.groupBy("task").applyInArrow(lambda rows: _links(rows, least), "a long, b long, linked boolean")


def first_groups(documents: DataFrame, sets: DataFrame) -> DataFrame:
    """Sets at least half alike, among those that share a grouping key and a few sets with that key.

    Copies that all differ from each other may be too far from one of them, but
    hardly from each of the ``LEADERS``.
    """
    keyed = stored(sets.where("set_id is not null").select("set_id", F.explode("keys").alias("grp")).distinct(), "group-keys")
    place = F.row_number().over(Window.partitionBy("grp").orderBy("set_id"))
    leaders = keyed.withColumn("place", place).where(F.col("place") <= LEADERS)
    shared = leaders.groupBy("grp").agg(F.min("set_id").alias("leader"), F.count("*").alias("n")).where("n > 1").select("grp", "leader")
    # The same sets may meet under several keys; the first one is enough.
    asked = keyed.join(shared, "grp").groupBy("set_id", "leader").agg(F.min("grp").alias("grp")).select("set_id", "grp")
    asked = stored(asked, "first-pairs")
    members = leaders.join(asked.select("grp").distinct(), "grp", "left_semi").select("set_id", "grp")
    shingles = whole_sets(documents, sets, asked.select("set_id").union(members.select("set_id")))
    alone = F.col("set_id").alias("class")
    return open_groups(asked.select("*", alone), members.select("*", alone), shingles, least=50)


def _least_shared(size: Column, other: Column) -> Column:
    """How many rare shingles two linked sets of these sizes share at least.

    They share 4/9 of their joint size, and at most 4/5 of the larger one lies
    outside its rare shingles.
    """
    return F.greatest(F.floor((size + other) * 4 / 9 - F.greatest(size, other) * 0.8 - 1e-6), F.lit(1))


def shared_between_groups(rare: DataFrame) -> DataFrame:
    """Rows (set_id, grp, size, token) of the shingles that sets of several groups hold.

    A shingle may be in a large part of all sets, so its groups are compared by
    partial aggregates and its rows are never gathered.
    """
    spread = rare.groupBy("token").agg(F.min("grp").alias("least"), F.max("grp").alias("most")).where("least < most")
    return rare.join(small_or_shuffled(stored(spread.select("token"), "spread-shingles")), "token", "left_semi").select("set_id", "grp", "size", "token")


def further_links(documents: DataFrame, sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Links between the classes of ``groups`` (set_id, grp, class), found through the token-group matrix."""
    rare = rare_shingles(documents, common_shingles(sets)).join(groups.select("set_id", "grp"), "set_id")
    rare = stored(rare.select("set_id", "grp", "size", "tokens"), "rare-shingles")
    between = shared_between_groups(rare.select("set_id", "grp", "size", F.explode("tokens").alias("token")))
    between = stored(between, "shared-shingles")

    matrix = between.groupBy("token", "grp").agg(F.min("size").alias("least"), F.max("size").alias("most"))
    x, g = between.alias("x"), matrix.alias("g")
    met = x.join(g, F.expr("x.token = g.token and x.grp < g.grp and 5 * g.most >= 4 * x.size and 4 * g.least <= 5 * x.size"))
    bound = met.groupBy("x.set_id", "x.size", F.col("g.grp").alias("grp")).agg(
        F.count("*").alias("shared"), F.min("g.least").alias("least"), F.max("g.most").alias("most")
    )
    # The bound is lowest at one of the ends of the members' sizes.
    ends = (F.greatest("least", F.ceil(F.col("size") * 0.8 - 1e-6)), F.least("most", F.floor(F.col("size") * 1.25 + 1e-6)))
    reached = F.col("shared") >= F.least(*(_least_shared(F.col("size"), end) for end in ends))
    across = bound.where(reached).select("set_id", "grp")

    # Within a group of several classes, all but the largest class ask.
    classes = groups.groupBy("grp", "class").agg(F.count("*").alias("n")).groupBy("grp").agg(F.max_by("class", F.struct("n", "class")).alias("main"), F.count("*").alias("n"))
    within = groups.join(classes.where("n > 1"), "grp").where("class != main").select("set_id", "grp")
    asked = stored(across.union(within).join(groups.select("set_id", "class"), "set_id"), "open-groups")
    members = stored(groups.join(asked.select("grp").distinct(), "grp", "left_semi"), "open-members")
    shingles = whole_sets(documents, sets, asked.select("set_id").union(members.select("set_id")))
    return open_groups(asked, members, shingles)


def similar_documents(documents: DataFrame) -> DataFrame:
    """Per document: ``n_shingles`` and ``component_id``, the smallest id in its class of linked documents."""
    sets = stored(document_sets(documents), "document-sets")
    first = stored(first_groups(documents, sets), "first-links")
    grouped = components(first).select(F.col("node").alias("set_id"), F.col("component").alias("grp"))
    linked = components(first.where("linked")).select(F.col("node").alias("set_id"), F.col("component").alias("class"))
    distinct = sets.where("set_id is not null").select("set_id").distinct()
    groups = distinct.join(grouped, "set_id", "left").join(linked, "set_id", "left")
    groups = stored(groups.select("set_id", F.coalesce("grp", "set_id").alias("grp"), F.coalesce("class", "set_id").alias("class")), "groups")
    links = first.union(further_links(documents, sets, groups)).where("linked")
    classes = components(links).select(F.col("node").alias("set_id"), F.col("component").alias("class"))
    # An empty set is in a class of its own.
    placed = sets.join(classes, "set_id", "left").select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("class", "set_id").alias("class"))
    placed = stored(placed, "document-classes")
    least = placed.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("least"), F.count("*").alias("n")).where("n > 1")
    named = placed.join(least.select("class", "least"), "class", "left")
    return named.select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """Of every class of similar rows only the one with the smallest id stays, the first of those with equal ids.

    Rows are told apart by a stored number, as ids may be repeated or missing; missing ids come last.
    """
    numbered = stored(documents.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    classes = similar_documents(numbered.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), F.col("component_id").alias("_class"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    first = numbered.select("_row", "doc_id").join(classes, "_row").groupBy("_class").agg(F.min(order)["_row"].alias("_row"))
    extra = stored(numbered.select("_row").join(first, "_row", "left_anti"), "near-duplicates")
    return numbered.join(small_or_shuffled(extra), "_row", "left_anti").select(*documents.columns)
