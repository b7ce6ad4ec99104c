"""Groups of near-equal documents by chosen-path set similarity join.

A document is the set of its distinct runs of five words. Every set gets 64 minwise tokens:
the smallest of its members under 64 hash functions. Two sets agree on a token with a chance
equal to their similarity, so a tree that branches by tokens brings similar documents into the
same nodes. A node is branched again while it is large; a small one is compared exhaustively.

Each branching parts some similar documents, so deep nodes alone would miss links in large groups.
Nodes that are still crowded after two tokens are therefore visited again once the deep ones have
been linked: all documents outside the node's largest group meet every other document of about
their size there.
Eight independent trees bring a pair of similarity 0.85 together in such a node, or a smaller one,
but for 4 in 100,000 cases, and a pair of similarity 0.8 but for 3 in 10,000.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from kestrel.llm.components import connected_components
from kestrel.llm.storage import group_bounds, stored, whole_groups
from kestrel.llm.words import mix, shingle_hashes, slices, split_words
from kestrel.session import table_path

TREES = 8
LEVELS = 8
#: Crowded nodes of so many tokens are compared in full, whatever deeper ones have found.
FULL_LEVEL = 2
#: Nodes with more documents than this, or with more runs of words in all, are branched again.
NODE_LIMIT = 1000
NODE_SHINGLES = 2_000_000
#: So many documents of a node that stays crowded to the end are compared with all others there.
PIVOTS = 32
#: Crowds are cut by set size into ranges of so many steps, each as wide as linked sets may differ.
RANGE_STEPS = 4
#: Sets whose tokens agree this much less than asked for are still compared in full; with 64
#: tokens, this is four standard errors.
SLACK = 0.18
#: Documents that have to be compared in full are told from most others by a table of so many
#: 64-bit masks, before any text is shuffled.
MASKS = 1 << 19

# Eight bits of each token: enough to see how many agree, and much less to shuffle than whole ones.
MARKS = "transform(tokens, token -> cast((token & 255) - 128 as tinyint))"

_RNG = np.random.Generator(np.random.PCG64(3))
_FLIPS = _RNG.integers(0, 2**63, TREES * LEVELS, dtype=np.uint64)
_FACTORS = _RNG.integers(0, 2**63, TREES * LEVELS, dtype=np.uint64) | np.uint64(1)


def near_duplicates(docs: DataFrame, min_percent: int = 85) -> DataFrame:
    """The near-duplicate group of every document of ``docs`` (doc_id, text; others ignored).

    Two documents are linked if 100 * shared >= ``min_percent`` * all of their runs of five
    words, with A-Z read as a-z; a shorter text has one run, its whole sequence. Returns
    doc_id, n_shingles (size of the set), component_id (smallest doc_id reachable over links,
    itself included) and kept (doc_id = component_id).

    Null and empty texts have no runs and are linked with nothing. Rows that repeat a doc_id are
    each returned, in the group of that id. A null doc_id joins the group of an equal set but
    never names one; alone, its component_id is null and it is kept.
    """
    sets = stored(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
            _signatures, "doc_id long, n_shingles long, set_id binary, tokens array<int>"
        ),
        "sets",
    )
    # Documents with equal sets are one point of the join.
    equal = sets.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("point"))
    points = sets.where("n_shingles > 0").join(
        equal.where("point is not null"), (sets.set_id == equal.set_id) & (sets.doc_id == equal.point), "left_semi"
    ).select(F.col("doc_id").alias("point"), "n_shingles", "tokens")
    points = stored(points.dropDuplicates(["point"]), "points").withColumn("marks", F.expr(MARKS))
    nodes, crowds = _small_nodes(points)
    roots = connected_components(_links(docs, nodes, min_percent))
    if crowds is not None:
        again = _unlinked_with_all(_by_size(crowds, min_percent), roots)
        missed = _links(docs, again.join(points.select("point", "n_shingles", "marks"), "point"), min_percent)
        roots = connected_components(missed.union(roots))
    merged = equal.join(roots, equal.point == roots.id, "left").select(
        "set_id", F.coalesce("root", "point").alias("component_id")
    )
    linked = sets.where("n_shingles > 0").join(merged, "set_id").select("doc_id", "n_shingles", "component_id")
    alone = sets.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.expr("doc_id <=> component_id"))


def one_of_each_group(docs: DataFrame, min_percent: int = 85) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, all columns as they were.

    Texts are grouped, whatever their ids; the row with the smallest doc_id stays, one with a null
    doc_id only if there is no other. Rows without words all stay.
    """
    text_id = F.xxhash64(docs["text"].cast("string"))
    groups = near_duplicates(docs.select(text_id.alias("doc_id"), "text"), min_percent).where("n_shingles > 0")
    groups = groups.select(F.col("doc_id").alias("__text"), "component_id").distinct()
    keys = docs.select(docs["doc_id"].cast("long").alias("__doc"), text_id.alias("__text")).groupBy("__doc", "__text").agg(F.count("*").alias("copies"))
    members = keys.join(groups, "__text").withColumn("place", F.struct(F.col("__doc").isNull().alias("unnamed"), "__doc", "__text"))
    first = members.groupBy("component_id").agg(F.min("place").alias("first"))
    several = stored(
        members.join(first, "component_id").withColumn("stays", F.expr("place <=> first"))
        .where("not stays or copies > 1").select("__doc", "__text", "stays"),
        "several",
    )
    same_row = docs["doc_id"].cast("long").eqNullSafe(F.col("__doc")) & (text_id == F.col("__text"))
    single = docs.join(several, same_row, "left_anti")
    if several.where("stays").isEmpty():
        return single
    repeated = docs.join(several.where("stays"), same_row, "left_semi")
    values = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    first = repeated.groupBy("doc_id", "text").agg(F.min_by(values, F.to_json(values)).alias("row"))
    return single.union(first.select("row.*"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(spark.read.parquet(table_path(data_dir, "documents")))


def _document_sets(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each row of a slice."""
    words = split_words(batch.column("text"))
    shingles, first = shingle_hashes(words.hashes(), words.first)
    for begin, end in zip(first[:-1], first[1:], strict=True):
        yield np.unique(shingles[begin:end])


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (p for b in batches for p in slices(b)):
        words = split_words(part.column("text"))
        shingles, first = shingle_hashes(words.hashes(), words.first)
        sizes, ids = np.zeros(part.num_rows, np.int64), [b""] * part.num_rows
        for i, (begin, end) in enumerate(zip(first[:-1], first[1:], strict=True)):
            if end > begin:
                own = np.unique(shingles[begin:end])
                sizes[i] = len(own)
                ids[i] = np.array([own.sum(), mix(own ^ _FLIPS[0]).sum(), len(own)], np.uint64).tobytes()
        full = np.flatnonzero(np.diff(first))
        tokens = np.zeros((part.num_rows, TREES * LEVELS), np.int32)
        if len(full):
            for j in range(TREES * LEVELS):
                least = np.minimum.reduceat((shingles ^ _FLIPS[j]) * _FACTORS[j], first[full])
                tokens[full, j] = (mix(least) & np.uint64(0x7FFFFFFF)).astype(np.int32)
        lists = pa.ListArray.from_arrays(np.arange(part.num_rows + 1, dtype=np.int32) * (TREES * LEVELS), tokens.ravel())
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(sizes), pa.array(ids, pa.binary()), lists],
            ["doc_id", "n_shingles", "set_id", "tokens"],
        )


def _links(docs: DataFrame, nodes: DataFrame, min_percent: int) -> DataFrame:
    """Edges (a, b) that connect the points of each node as their links do."""
    near = stored(_by_node(nodes, _candidates(min_percent), "node long, point long"), "near")
    of_point = near.groupBy("point").agg(F.collect_set("node").alias("nodes"))
    texts = docs.select(F.col("doc_id").cast("long").alias("point"), F.col("text").cast("string"))
    full = (
        _likely_among(texts, near)
        .join(of_point, "point")
        .mapInArrow(_full_sets, "node long, point long, members binary")
    )
    return _by_node(full, _confirmed(min_percent), "a long, b long")


def _likely_among(texts: DataFrame, near: DataFrame) -> DataFrame:
    """``texts`` without most of those whose point is not in ``near``; none that is there gets lost."""
    slot, bit = F.expr(f"pmod(xxhash64(point), {MASKS})"), F.expr("shiftleft(1L, int(pmod(xxhash64(point, 1), 64)))")
    masks = near.groupBy(slot.alias("slot")).agg(F.bit_or(bit).alias("mask"))
    return texts.join(F.broadcast(masks), slot == F.col("slot")).where(F.col("mask").bitwiseAND(bit) != 0).select(*texts.columns)


def _small_nodes(points: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Each point's node in every tree: (node, point, n_shingles, marks); and the members of nodes
    that are crowded at the full level: (node, point, n_shingles), or None without such nodes.

    Only the rows of crowded nodes go on to the next level, from a table of their own. A node that
    stays crowded after all levels holds documents that agree on eight tokens. It is cut into
    blocks that share a few of its documents, which links nearly all of them; the full level finds
    the rest.
    """
    trees = points.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))))
    placed = trees.withColumn("node", F.expr("xxhash64(tree, tokens[tree])"))
    crowded = _crowded(placed)
    if crowded.isEmpty():
        return placed.select("node", "point", "n_shingles", "marks"), None
    small = placed.join(crowded, "node", "left_anti").select("node", "point", "n_shingles", "marks")
    path = F.expr(f"transform(sequence(0, {LEVELS - 1}), level -> tokens[tree + {TREES} * level])")
    placed = placed.select("node", "point", "n_shingles", path.alias("path"))
    crowds, deep = None, []
    for level in range(1, LEVELS):
        deeper = F.expr(f"xxhash64(node, path[{level}])")
        placed = stored(placed.join(crowded, "node", "left_semi").withColumn("node", deeper), "placed")
        crowded = _crowded(placed)
        if crowded.isEmpty():
            deep.append(placed.select("node", "point"))
            break
        deep.append(placed.join(crowded, "node", "left_anti").select("node", "point"))
        if level + 1 == FULL_LEVEL:
            crowds = placed.join(crowded, "node", "left_semi").select("node", "point", "n_shingles")
    else:
        deep.append(
            placed.join(crowded, "node")
            .withColumn("blocks", F.expr("int(2 * crowd) + 1"))
            .withColumn("block", F.explode(F.expr(
                f"if(pmod(xxhash64(node, point), members) < {PIVOTS}, sequence(0, blocks - 1), array(int(pmod(xxhash64(point), blocks))))"
            )))
            .select(F.expr("xxhash64(node, block)").alias("node"), "point")
        )
    below = deep[0]
    for other in deep[1:]:
        below = below.union(other)
    return small.union(below.join(points, "point").select("node", "point", "n_shingles", "marks")), crowds


def _crowd() -> Column:
    """How many times a node's limits the rows of a group are."""
    return F.greatest(F.count("*") / NODE_LIMIT, F.sum("n_shingles") / NODE_SHINGLES)


def _crowded(placed: DataFrame) -> DataFrame:
    """Nodes to branch again: (node, members, crowd)."""
    nodes = placed.groupBy("node").agg(F.count("*").alias("members"), _crowd().alias("crowd"))
    return stored(nodes.where("members > 1 and crowd > 1"), "crowded")


def _by_size(crowds: DataFrame, min_percent: int) -> DataFrame:
    """The crowds cut by set size, so that two sets that may be linked still meet in some node."""
    step = math.log(100 / min_percent) + 1e-6
    ranges = F.expr(f"if(step % {RANGE_STEPS} = {RANGE_STEPS - 1}, array(0, 1), array(0))")
    return (
        crowds.withColumn("step", F.floor(F.log("n_shingles") / step))
        .withColumn("next", F.explode(ranges))
        .withColumn("node", F.expr(f"xxhash64(node, step div {RANGE_STEPS} + next)"))
        .select("node", "point", "n_shingles")
    )


def _unlinked_with_all(crowds: DataFrame, roots: DataFrame) -> DataFrame:
    """Smaller nodes (node, point, root) in which the points of a crowded node meet.

    Its largest group, linked already, is cut into blocks, and so are the other points. Every block
    of the others meets every block of both; two blocks of the largest group needn't meet.
    """
    members = crowds.join(roots, crowds.point == roots.id, "left").select(
        "node", "point", "n_shingles", F.coalesce("root", "point").alias("root")
    )
    groups = members.groupBy("node", "root").agg(F.count("*").alias("size"), _crowd().alias("crowd"))
    sizes = groups.groupBy("node").agg(
        F.max(F.struct("size", "root", "crowd")).alias("largest"), F.sum("size").alias("size"), F.sum("crowd").alias("crowd")
    )
    split = sizes.where("size > largest.size").select(
        "node", F.col("largest.root").alias("main"), F.expr("int(2 * largest.crowd) + 1").alias("linked"),
        F.expr("int(2 * (crowd - largest.crowd)) + 1").alias("others"),
    )
    return (
        members.join(split, "node")
        .withColumn("own", F.expr("if(root = main, pmod(xxhash64(point, node), linked), linked + pmod(xxhash64(point, node), others))"))
        .withColumn("other", F.explode(F.expr("sequence(if(root = main, linked, 0), linked + others - 1)")))
        .select(F.expr("xxhash64(node, least(own, other), greatest(own, other))").alias("node"), "point", "root")
    )


def _by_node(rows: DataFrame, work, schema: str) -> DataFrame:
    """Apply ``work`` to the rows of each node, many nodes to a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "node"):
            yield from work(table.combine_chunks())

    return rows.repartition("node").sortWithinPartitions("node").mapInArrow(run, schema)


def _candidates(min_percent: int):
    """Points of a node whose tokens agree with another point's about as much as asked for.

    They are returned by groups that such pairs connect. A group is named after its points, so one
    that several trees find is compared in full only once. Where the nodes have a column ``root``, points of the same root are linked already.
    """
    least = max(0.0, min_percent / 100 - SLACK) * TREES * LEVELS

    def work(table: pa.Table) -> Iterator[pa.RecordBatch]:
        nodes, points = table["node"].to_numpy(), table["point"].to_numpy()
        sizes = table["n_shingles"].to_numpy()
        roots = table["root"].to_numpy() if "root" in table.column_names else None
        lists = table["marks"].combine_chunks()
        lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
        marks = lists.flatten().to_numpy().reshape(-1, TREES * LEVELS)
        group, bounds = np.arange(len(points)), group_bounds(nodes)
        for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
            for i in range(begin, end - 1):
                fits = 100 * np.minimum(sizes[i], sizes[i + 1 : end]) >= min_percent * np.maximum(sizes[i], sizes[i + 1 : end])
                if roots is not None:
                    fits &= roots[i + 1 : end] != roots[i]
                if fits.any():
                    found = fits & ((marks[i + 1 : end] == marks[i]).sum(1) >= least)
                    _connect(group[begin:end], i - begin, i - begin + 1 + np.flatnonzero(found))
        names = np.zeros(len(points), np.uint64)
        np.add.at(names, group, mix(points.astype(np.uint64)))
        near = np.bincount(group, minlength=len(points))[group] > 1
        yield pa.RecordBatch.from_arrays([pa.array(names[group][near].astype(np.int64)), pa.array(points[near])], ["node", "point"])

    return work


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (p for b in batches for p in slices(b)):
        nodes, points, members = [], [], []
        for own, point, at in zip(_document_sets(part), part.column("point").to_pylist(), part.column("nodes").to_pylist(), strict=True):
            nodes += at
            points += [point] * len(at)
            members += [own.tobytes()] * len(at)
        yield pa.RecordBatch.from_arrays(
            [pa.array(nodes, pa.int64()), pa.array(points, pa.int64()), pa.array(members, pa.binary())],
            ["node", "point", "members"],
        )


def _confirmed(min_percent: int):
    """Links of a node, confirmed on full sets, as one edge from each point to its root."""

    def work(table: pa.Table) -> Iterator[pa.RecordBatch]:
        nodes, points = table["node"].to_numpy(), table["point"].to_numpy()
        edges: list[tuple[int, int]] = []
        bounds = group_bounds(nodes)
        for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
            if end - begin > 1:
                sets = [np.frombuffer(x, np.uint64) for x in table["members"].slice(begin, end - begin).to_pylist()]
                edges += [(points[begin + i], points[begin + r]) for i, r in enumerate(_roots(sets, min_percent)) if i != r]
        found = np.array(edges, np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    return work


def _roots(sets: list[np.ndarray], min_percent: int) -> np.ndarray:
    """For each set, the first set that it is linked with, directly or over others."""
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    _, members = np.unique(np.concatenate(sets), return_inverse=True)
    root, seen = np.arange(len(sets)), np.zeros(members.max() + 1, np.int64)
    for i in range(len(sets) - 1):
        own = members[starts[i] : starts[i + 1]]
        seen[own] = 1
        shared = np.add.reduceat(seen[members[starts[i + 1] :]], starts[i + 1 : -1] - starts[i + 1])
        seen[own] = 0
        _connect(root, i, i + 1 + np.flatnonzero(100 * shared >= min_percent * (sizes[i] + sizes[i + 1 :] - shared)))
    return root


def _connect(root: np.ndarray, i: int, linked: np.ndarray) -> None:
    """Give ``i``, all that it is linked with and all in their groups the smallest of their roots."""
    together = np.unique(root[np.append(linked, i)])
    if len(together) > 1:
        root[np.isin(root, together)] = together[0]
