"""Groups of documents whose word shingles overlap almost completely, found exactly.

Similar documents are put into groups, and a token-group matrix says which tokens
the documents of each group hold.  From a document's row in it follows whether it
could have a partner that is not connected to it yet; only then is it compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sigflow.llm.common import hashed_words, in_chunks, mixed, saved, small_side
from sigflow.llm.components import connected

_SEED = np.uint64(0x9E3779B97F4A7C15)
_ROWS = 2048
# Sets whose copies a task knows again, 8 bytes of id each.
_REMEMBERED = 1 << 18


def shingle_sets(texts: list[str | None], width: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles of `width` words, hashed and sorted; fewer words make one shingle, none an empty set."""
    for _, chunk in in_chunks(texts):
        words, owner = hashed_words(chunk)
        shingles = words
        for k in range(1, width):
            shingles = mixed(shingles[:-1] * _SEED + words[k:]) if len(words) > k else words[:0]
        bounds = np.searchsorted(owner, np.arange(len(chunk) + 1))
        for first, end in zip(bounds, bounds[1:]):
            if 0 < end - first < width:
                whole = words[first:first + 1]
                for word in words[first + 1:end]:
                    whole = mixed(whole * _SEED + word)
                yield whole
            else:
                yield np.unique(shingles[first:max(first, end - width + 1)])


def set_id(shingles: np.ndarray) -> int:
    return int(mixed(np.array([mixed(shingles + _SEED).sum(dtype=np.uint64) + np.uint64(len(shingles))])).astype(np.int64)[0])


def size_classes(percent: int, size: int) -> tuple[int, int, int]:
    """The class of a set size, the largest size in it, and in the next one; a set's partners lie in its own or a neighbouring class."""
    number, low = 0, 1
    above = lambda b: max(b + 1, b * 100 // percent + 1)
    while above(low) <= size:
        number, low = number + 1, above(low)
    return number, above(low) - 1, above(above(low)) - 1


def block_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which any two sets of enough similarity share one.

    Sets of up to m shingles that are similar enough differ in at most d of
    them.  The shingles are dealt by hash into half as many blocks again as d, so
    at most d blocks of a set differ from those of its partner.  Of its d + 1
    fullest blocks, in an order that is the same for all sets, one is then among
    the partner's too.  Leaving out the others, most with one shingle, keeps
    apart documents that only have a short passage in common.  A set with d filled
    blocks or fewer gives a key for every block, empty ones too.  Each set is
    dealt out for its own size class and for the next larger one.
    """
    number, *largest = size_classes(percent, len(shingles))
    spread, keys = mixed(shingles ^ _SEED), []
    for size_class, most in enumerate(largest, number):
        differ = 2 * most * (100 - percent) // (100 + percent)
        if not differ:
            continue  # only equal sets are similar enough, and those have one id
        blocks = differ + differ // 2 + 4
        block = (shingles % np.uint64(blocks)).astype(np.int64)
        sums = np.zeros(blocks, np.uint64)
        np.add.at(sums, block, spread)
        key = mixed(sums + mixed((np.arange(blocks) + (size_class << 32)).astype(np.uint64)))
        size = np.bincount(block, minlength=blocks)
        keys.append(key[np.lexsort((key, -size))[:differ + 1]] if np.count_nonzero(size) > differ else key)
    return np.concatenate(keys).astype(np.int64) if keys else np.empty(0, np.int64)


def _sketches(docs: DataFrame, width: int) -> DataFrame:
    """`doc_id, n_shingles, set_id` of every document."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                part = batch.slice(at, _ROWS)
                sizes, ids = zip(*((len(s), set_id(s) if len(s) else None) for s in shingle_sets(part.column(1).to_pylist(), width)))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64())], ["doc_id", "n_shingles", "set_id"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, "doc_id long, n_shingles long, set_id long")


def _keyed_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """`id, bucket` for every key of every set; a task gives those of copies once, as long as it remembers their set."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS // 4):
                ids, found = [], []
                for shingles in shingle_sets(batch.column(0).slice(at, _ROWS // 4).to_pylist(), width):
                    number = set_id(shingles) if len(shingles) else None
                    if number is not None and number not in seen:
                        ids.append(number)
                        found.append(block_keys(shingles, percent))
                        if len(seen) < _REMEMBERED:
                            seen.add(number)
                if ids:
                    yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.array(ids, np.int64), [len(k) for k in found])), pa.array(np.concatenate(found))],
                                                     ["id", "bucket"])

    return docs.select("text").mapInArrow(keys, "id long, bucket long")


def _tokens(docs: DataFrame, width: int) -> DataFrame:
    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS // 4):
                sets = [s for s in shingle_sets(batch.column(0).slice(at, _ROWS // 4).to_pylist(), width) if len(s)]
                if sets:
                    yield pa.RecordBatch.from_arrays([pa.array([set_id(s) for s in sets], pa.int64()),
                                                      pa.array([s.astype(np.int64) for s in sets], pa.list_(pa.int64()))], ["id", "tokens"])

    return docs.select("text").mapInArrow(tokens, "id long, tokens array<long>")


def _linked_pairs(inside: DataFrame, percent: int) -> DataFrame:
    """`a, b`: the two documents of each group of two, if they are similar enough."""
    both = inside.where("size = 2").groupBy("group").agg(F.min(F.struct("id", "tokens")).alias("a"), F.max(F.struct("id", "tokens")).alias("b"))
    common = F.size(F.array_intersect("a.tokens", "b.tokens"))
    return both.where(100 * common >= percent * (F.size("a.tokens") + F.size("b.tokens") - common)).select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))


def _placed(inside: DataFrame, percent: int) -> DataFrame:
    """`group, id, apart, slack`: each document's row in the token-group matrix.

    The matrix sums up which tokens a group's documents hold; those of more than
    half of them are the group's core.  `apart` has the tokens in which a document
    differs from the core, `slack` how far it is from it for its size: two
    documents are similar enough if their slacks add up to no more than
    2 * (100 + percent) for each token that both have in `apart`.
    """
    counts = (inside.select("group", "size", F.explode("tokens").alias("token")).groupBy("group", "token")
              .agg(F.count(F.lit(1)).alias("n"), F.first("size").alias("size")))
    # Tokens that most members hold: twice as many as a member has, on average, at most.
    core = counts.where("2 * n > size").groupBy("group").agg(F.collect_list("token").alias("core"))
    core_of = F.coalesce("core", F.array().cast("array<long>"))
    apart = F.concat(F.array_except("tokens", core_of), F.array_except(core_of, "tokens"))
    return inside.join(core, "group", "left").select("group", "id", F.size("tokens").alias("tokens"), apart.alias("apart")).select(
        "group", "id", "apart", ((100 + percent) * F.size("apart") - (100 - percent) * F.col("tokens")).alias("slack"))


def _rare_cells(placed: DataFrame, nearest: DataFrame, percent: int) -> DataFrame:
    """`group, token, id, slack, far, near`: the cells by which pairs that the nearest document does not connect can meet.

    Of such a pair, the document with more slack has more than the nearest one
    could make up for.  From that follows how many tokens of `apart` the two
    share at least, and so in how many of its rarest ones each must look: `near`
    marks those of a document as the one with less slack, `far` as the other.
    """
    cells = placed.select("group", "id", "slack", F.size("apart").alias("size"), F.explode("apart").alias("token"))
    counts = cells.groupBy("group", "token").agg(F.count(F.lit(1)).alias("n"))
    least = nearest.select("group", F.col("nearest.slack").alias("least"))
    ranked = cells.join(counts, ["group", "token"]).join(least, "group").withColumn(
        "rank", F.row_number().over(Window.partitionBy("id").orderBy("n", "token")))
    within = lambda slacks: F.col("rank") <= F.col("size") + 1 - F.greatest(F.lit(1), F.ceil(slacks / (2 * (100 + percent))))
    near = within(F.col("slack") + F.greatest(F.col("slack"), 1 - F.col("least")))
    far = within(F.col("slack") + F.col("least")) & (F.col("slack") > -F.col("least"))
    return ranked.where("n > 1").select("group", "token", "id", "slack", far.alias("far"), near.alias("near")).where("far or near")


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """`doc_id, n_shingles, component_id` for every row of `docs`.

    Two documents link when their shingles in common are at least `percent` of
    those in either; a component is all that links reach, named by its smallest
    doc_id.  Texts without words link with nothing.  Rows that repeat count as
    copies.  A null doc_id names a component only if nothing else does.

    Documents with equal sets are one from the start.  Of the others, all that
    share a key (`block_keys`) come into one group.  Each is compared with the
    document nearest to its group's core.  That is enough for two similar
    documents that differ from the core in no token alike: both are then similar
    to the nearest one as well.  Any other similar pair shares some of the rarest
    tokens in which it differs from the core; such pairs are compared if they are
    not connected by then.  So copies of one text cost a comparison each, whatever
    their number, and no link is missed.
    """
    similar = lambda slack, apart, other_slack, other_apart: (
        F.col(slack) + F.col(other_slack) <= 2 * (100 + percent) * F.size(F.array_intersect(apart, other_apart)))
    sketches = saved(_sketches(docs, width), "sketches")
    worded = sketches.where("n_shingles > 0")
    bucket = Window.partitionBy("bucket")
    keyed = _keyed_sets(docs, width, percent).select("id", F.min("id").over(bucket).alias("leader"), F.max("id").over(bucket).alias("last"))
    buckets = saved(keyed.where("leader != last").select("id", "leader").distinct(), "buckets")
    firsts = worded.groupBy(F.col("set_id").alias("id")).agg(F.min("doc_id").alias("first_doc"))
    wanted = saved(buckets.select("id").distinct().join(firsts, "id").select("first_doc").distinct(), "wanted")
    texts = docs.join(small_side(wanted, 16), docs["doc_id"].eqNullSafe(wanted["first_doc"]), "leftsemi")

    met = connected(buckets.select(F.col("leader").alias("a"), F.col("id").alias("b"))).select("id", F.col("component").alias("group"))
    members = met.join(met.groupBy("group").agg(F.count(F.lit(1)).alias("size")), "group")
    tokens = _tokens(texts, width).groupBy("id").agg(F.first("tokens").alias("tokens"))
    inside = saved(tokens.join(members, "id"), "token-sets")
    pairs_of_two = _linked_pairs(inside, percent)
    placed = saved(_placed(inside.where("size > 2"), percent), "placed")
    nearest = saved(placed.groupBy("group").agg(F.min(F.struct("slack", "id", "apart")).alias("nearest")), "nearest")
    compared = saved(placed.join(nearest, "group").select(
        "group", F.col("nearest.id").alias("a"), F.col("id").alias("b"), similar("slack", "apart", "nearest.slack", "nearest.apart").alias("linked"),
        (F.col("slack") + F.col("nearest.slack") <= 2 * (100 + percent) * F.size("apart")).alias("could_link")), "compared")
    links = saved(compared.where("linked").select("a", "b").union(pairs_of_two), "near-links")
    groups = connected(links)

    # Only groups with a document that is not linked yet, but could be, are opened.
    opened = compared.where("not linked and could_link").select("group").distinct()
    cells = saved(_rare_cells(placed.join(opened, "group", "leftsemi"), nearest, percent).join(groups, "id", "left").withColumn("component", F.coalesce("component", "id")), "cells")
    far, near = cells.where("far").alias("far"), cells.where("near").alias("near")
    pairs = far.join(near, ["group", "token"]).where("near.slack <= far.slack and near.component != far.component").select(
        F.col("far.id").alias("a"), F.col("near.id").alias("b")).distinct()
    more = (pairs.join(placed.select(F.col("id").alias("a"), F.col("slack").alias("a_slack"), F.col("apart").alias("a_apart")), "a")
            .join(placed.select(F.col("id").alias("b"), F.col("slack").alias("b_slack"), F.col("apart").alias("b_apart")), "b")
            .where(similar("a_slack", "a_apart", "b_slack", "b_apart")).select("a", "b"))
    groups = connected(links.union(more))

    grouped = firsts.join(groups, "id", "left").select("id", "first_doc", F.coalesce("component", "id").alias("component"))
    names = grouped.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    named = grouped.join(names, "component").select(F.col("id").alias("set_id"), "component_id")
    return worded.join(named, "set_id").select("doc_id", "n_shingles", "component_id").union(
        sketches.where("n_shingles = 0").select("doc_id", "n_shingles", "doc_id"))
