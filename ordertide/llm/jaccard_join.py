"""Near-duplicate texts: an exact Jaccard similarity join of word-shingle sets.

Sets that are alike hold alike answers, and the join makes use of it at three levels:

* texts with one and the same set are one class, joined once;
* a class meets others only if they share one of a few rare shingles picked from the
  first of its set, in an order all sets follow: sets whose similarity reaches the
  threshold always do.  Classes joined by such shared shingles form a family, and
  only families are compared further;
* within a family, each shingle's list of sets is cut into blocks by set size, and
  blocks that hold no set of a fitting size are skipped.  The overlaps of a set with
  all others are derived from those of the set before it: only the lists of shingles
  in which the two differ are read.

Families larger than one task's share are compared block by block, every pair of
blocks in its own task.  No pairs are written: a task returns one row per set.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.llm.frames import connected_components, small_side, stored
from ordertide.llm.words import NOT_SPACE, hash_words, mix, pieces_of, ragged

_U = np.uint64
_STEP = 0x9E3779B97F4A7C15
_BLOCK = ["block", "id", "n_shingles", "one", "two", "taken", "first"]
# One task compares about this many shingles, and one block this many sets.
TASK_SHINGLES, BLOCK_SETS = 2_000_000, 4096
# Shingles that are counted together.
RANGE_SHINGLES = 500_000


def shingle_sets(column: pa.Array, size: int = 5) -> list[np.ndarray]:
    """The sorted distinct shingles of each text, as 64-bit hashes.

    A shingle is ``size`` consecutive words; a text with fewer words has one, its
    whole sequence; a text without words, or null, has none.
    """
    words, offsets = hash_words(column, NOT_SPACE)
    rows = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for j in range(size):
        rows += words[j:j + len(rows)] * _U(pow(_STEP, j, 2**64))
    rows = mix(rows + _U(size))
    sets = []
    for low, high in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if high - low >= size:
            own = np.sort(rows[low:high - size + 1])
            sets.append(own[np.append(True, own[1:] != own[:-1])])
        elif high > low:
            whole = sum((words[low + j:low + j + 1] * _U(pow(_STEP, j, 2**64)) for j in range(high - low)),
                        np.zeros(1, np.uint64))
            sets.append(mix(whole + _U(high - low)))
        else:
            sets.append(words[:0])
    return sets


def _digests(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """128 bits that stand for each set."""
    one = np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64)
    two = np.array([mix(s ^ _U(_STEP)).sum(dtype=np.uint64) for s in sets], np.uint64)
    return mix(one + _U(1)).view(np.int64), mix(two + _U(2)).view(np.int64)


def _first_of_each(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Whether a row is the first with its digest."""
    first = np.zeros(len(one), bool)
    seen: set[tuple[int, int]] = set()
    for i, key in enumerate(zip(one.tolist(), two.tolist())):
        if key not in seen:
            seen.add(key)
            first[i] = True
    return first


def _bounds(n: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """How many first shingles of a set of ``n`` are looked up, and how many of those are kept.

    Two sets that link have their first c common shingles among the first
    n - least overlap + c of each.  Of these, all but c - 1 are kept, the rarest, and
    two sets that link have a kept shingle in common.  c is a tenth of a set; a
    partner may be smaller and so have a smaller c.
    """
    least = -(-percent * n // 100)
    own, partner = 1 + n // 10, 1 + least // 10
    return n - least + own, n - least + own - partner + 1


def _blocks(documents: DataFrame, key: str, text: str, size: int, percent: int) -> DataFrame:
    """One row per batch of texts: keys, set sizes and digests, and the first shingles of each set.

    Shingles are in the order of their hashes; a copy within the batch leaves them out.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces_of(batches, 1):
            sets = shingle_sets(batch.column(1), size)
            one, two = _digests(sets)
            n = np.array([len(s) for s in sets], np.int64)
            taken = np.where(_first_of_each(one, two) & (n > 0), np.minimum(_bounds(n, percent)[0], n), 0)
            flat = np.concatenate([s[:k] for s, k in zip(sets, taken.tolist())] or [np.empty(0, np.uint64)])
            row = [[uuid.uuid4().hex], [batch.column(0).cast(pa.int64())], [n], [one], [two], [taken], [flat.view(np.int64)]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row[0]), *[pa.array(x, pa.list_(pa.int64())) for x in row[1:]]], _BLOCK)

    return documents.select(key, text).mapInArrow(
        blocks, "block string, " + ", ".join(f"{c} array<long>" for c in _BLOCK[1:]))


def _scatter(buckets: int):
    """Deal a block's distinct first shingles out by value, one row per range of values."""
    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, shingles in zip(batch.column(0), batch.column(1)):
                own = np.sort(shingles.values.to_numpy().view(np.uint64))
                first = np.flatnonzero(np.append(True, own[1:] != own[:-1])[:len(own)])
                counts, own = np.diff(np.append(first, len(own))), own[first]
                edges = np.searchsorted(own >> _U(32), np.arange(buckets + 1, dtype=np.uint64) * _U(2**32 // buckets + 1))
                filled = np.flatnonzero(np.diff(edges))
                offsets = pa.array(np.append(edges[filled], len(own)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(filled), pa.array([block.as_py()] * len(filled), pa.string()),
                     pa.ListArray.from_arrays(offsets, pa.array(own.view(np.int64))),
                     pa.ListArray.from_arrays(offsets, pa.array(counts))], ["bucket", "block", "shingles", "n"])

    return scatter


def _shared(table: pa.Table) -> pa.Table:
    """Of each block's shingles in one range, those that other texts have too, with their number of texts."""
    table = table.combine_chunks()
    lists, n = (table[c].combine_chunks() for c in ("shingles", "n"))
    lists, n = (x.chunk(0) if isinstance(x, pa.ChunkedArray) else x for x in (lists, n))
    offsets, values, counts = lists.offsets.to_numpy(), lists.values.to_numpy(), n.values.to_numpy()
    _, at = np.unique(values, return_inverse=True)
    total = np.bincount(at, counts).astype(np.int64)[at] if len(at) else at
    keep = total > 1
    ends = pa.array(np.append(0, np.cumsum(keep))[offsets].astype(np.int32))
    return pa.table({"block": table["block"], "shingles": pa.ListArray.from_arrays(ends, pa.array(values[keep])),
                     "n": pa.ListArray.from_arrays(ends, pa.array(total[keep]))})


def _kept(percent: int):
    """The kept shingles of each text: what others share of its first ones, the rarest, if enough is shared."""
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, n, taken, first, lists, counts in zip(*(batch.column(i) for i in range(6))):
                ids, n, taken = (x.values.to_numpy(zero_copy_only=False) for x in (ids, n, taken))
                first = first.values.to_numpy().view(np.uint64)
                shared, total = (x.values.flatten().to_numpy() for x in (lists, counts))
                order = np.argsort(shared.view(np.uint64))
                shared, total = shared.view(np.uint64)[order], total[order]
                at = np.minimum(np.searchsorted(shared, first), len(shared) - 1)
                found = shared[at] == first
                owner = np.repeat(np.arange(len(n)), taken)[found]
                keep = _bounds(n, percent)[1] - taken + np.bincount(owner, minlength=len(n))
                at = at[found][np.lexsort((at[found], total[at[found]], owner))]
                place = np.arange(len(owner)) - np.searchsorted(owner, np.arange(len(n)))[owner]
                good = place < keep[owner]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[owner[good]].astype(np.int64)), pa.array(shared[at[good]].view(np.int64))], ["id", "shingle"])

    return kept


def _families(blocks: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Classes that have a kept shingle in common with another, each with its family's least class."""
    total = blocks.agg(F.coalesce(F.sum(F.size("first")), F.lit(0))).first()[0]
    shared = (blocks.select("block", "first")
              .mapInArrow(_scatter(total // RANGE_SHINGLES + 8), "bucket long, block string, shingles array<long>, n array<long>")
              .groupBy("bucket").applyInArrow(_shared, "block string, shingles array<long>, n array<long>")
              .groupBy("block").agg(F.collect_list("shingles").alias("lists"), F.collect_list("n").alias("counts")))
    postings = stored(blocks.join(shared, "block").where(F.exists("lists", lambda x: F.size(x) > 0))
                      .select("id", "n_shingles", "taken", "first", "lists", "counts")
                      .mapInArrow(_kept(percent), "id long, shingle long"), "jaccard_postings")
    least = postings.groupBy("shingle").agg(F.min("id").alias("other"), F.max("id").alias("most")).where("other < most")
    # One link per posting, to the least text of its shingle, keeps a family together.
    links = postings.join(least, "shingle").where("id > other").select("id", "other").distinct()
    ends = members.select("id", "class_id")
    edges = (links.join(ends, "id").select("other", F.col("class_id").alias("a"))
             .join(ends.withColumnsRenamed({"id": "other", "class_id": "b"}), "other").select("a", "b"))
    return connected_components(edges, "jaccard_families").withColumnsRenamed({"node": "class_id", "root": "family"})


def link_family(sets: list[np.ndarray], weights: np.ndarray, block: np.ndarray, percent: int
                ) -> tuple[np.ndarray, np.ndarray]:
    """Per set: the weight of the sets it links with, and the first set it is connected to.

    Sets of different ``block`` numbers are compared, or all if there is one number.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), sizes)
    values, token = np.unique(np.concatenate(sets), return_inverse=True)
    useful = np.bincount(token, minlength=len(values))[token] > 1
    token, owner = token[useful], owner[useful]
    own = np.split(token, np.searchsorted(owner, np.arange(1, n)))
    # Blocks by size: sets that link differ by one block at most.
    band = np.floor(np.log(sizes) / -np.log(percent / 100) + 1e-9).astype(np.int64)
    band -= band.min()
    width = int(band.max()) + 3
    place = token * width + band[owner] + 1
    order = np.argsort(place, kind="stable")
    place, lists = place[order], owner[order]

    def overlaps(tokens: np.ndarray, at: int) -> np.ndarray:
        low = np.searchsorted(place, tokens * width + at, "left")
        high = np.searchsorted(place, tokens * width + at + 2, "right")
        return np.bincount(lists[ragged(low, high - low)], minlength=n)

    links, root = np.zeros(n, np.int64), np.arange(n)
    across = len(np.unique(block)) > 1
    first = np.array([s[0] for s in sets], np.uint64)
    last, shared = None, None
    for x in np.lexsort((first, band)).tolist():
        if last is not None and band[last] == band[x]:
            more = np.setdiff1d(own[x], own[last], assume_unique=True)
            less = np.setdiff1d(own[last], own[x], assume_unique=True)
        if last is None or band[last] != band[x] or len(more) + len(less) >= len(own[x]):
            shared = overlaps(own[x], int(band[x]))
        else:
            shared = shared + overlaps(more, int(band[x])) - overlaps(less, int(band[x]))
        last = x
        linked = 100 * shared >= percent * (sizes[x] + sizes - shared)
        linked[x] = False
        if across:
            linked &= block != block[x]
        if linked.any():
            links[x] = weights[linked].sum()
            linked[x] = True
            roots = np.unique(root[linked])
            if len(roots) > 1:
                root[np.isin(root, roots)] = roots[0]
    return links, root


def _compare(percent: int):
    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by([("family", "ascending"), ("pair", "ascending"), ("class_id", "ascending")])
        family, pair = table["family"].to_numpy(), table["pair"].to_numpy()
        ids, weights, block = (table[c].to_numpy() for c in ("class_id", "copies", "block"))
        shingles = table["shingles"].chunk(0) if table["shingles"].num_chunks else table["shingles"].combine_chunks()
        offsets, flat = shingles.offsets.to_numpy(), shingles.values.to_numpy().view(np.uint64)
        sets = [flat[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        cuts = np.flatnonzero((family[1:] != family[:-1]) | (pair[1:] != pair[:-1])) + 1
        links, root = np.zeros(len(ids), np.int64), ids.copy()
        for low, high in zip([0, *cuts.tolist()], [*cuts.tolist(), len(ids)]):
            if high - low > 1:
                links[low:high], at = link_family(sets[low:high], weights[low:high], block[low:high], percent)
                root[low:high] = ids[low:high][at]
        return pa.table({"class_id": ids, "root": root, "links": links})

    return compare


def jaccard_join(documents: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5,
                 percent: int = 80) -> DataFrame:
    """Components of texts whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Words lie between ASCII white space, A-Z count as a-z.  Returns per row of
    ``documents``: the key, ``n_shingles`` (set size), ``component_id`` (the least key
    reachable over links, its own included) and ``n_links`` (rows it is linked with).
    A null or empty text, or one without words, has no shingles and no links.  Keys
    are integers and should be unique; a null key keeps its row.  Repeated rows are
    copies of each other.  Other columns are not read; an empty table gives no rows.
    """
    digest = ["n_shingles", "one", "two"]
    blocks = stored(_blocks(documents, key, text, size, percent), "jaccard_blocks")
    features = blocks.select(F.inline(F.arrays_zip("id", *digest)))
    classes = (features.where("n_shingles > 0").groupBy(*digest)
               .agg(F.min("id").alias("class_id"), F.count(F.lit(1)).alias("copies")))
    members = stored(features.select("id", *digest).join(classes, digest, "left")
                     .select("id", "n_shingles", F.coalesce("class_id", "id").alias("class_id"),
                             F.coalesce("copies", F.lit(1)).alias("copies")), "jaccard_members")
    families = stored(_families(blocks, members, percent).join(
        members.where("id = class_id").dropDuplicates(["class_id"]).select("class_id", "n_shingles", "copies"),
        "class_id"), "jaccard_families")
    sums = families.groupBy("family").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / BLOCK_SETS), F.ceil(F.sum("n_shingles") / TASK_SHINGLES)).alias("blocks"))
    found = families.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_shingles"), F.lit(0))).first()
    tasks = 2 * found[1] // TASK_SHINGLES + 8
    active = families.join(sums, "family").withColumn("block", F.pmod(F.xxhash64("class_id"), F.col("blocks")))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces_of(batches, 0):
            own = shingle_sets(batch.column(0), size)
            offsets = pa.array(np.cumsum([0, *map(len, own)], dtype=np.int32))
            flat = pa.array(np.concatenate(own).view(np.int64) if own else np.empty(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.ListArray.from_arrays(offsets, flat)],
                ["class_id", "family", "copies", "block", "blocks", "shingles"])

    texts = documents.select(F.col(text).alias("text"), F.col(key).cast("long").alias("class_id"))
    rows = (texts.join(small_side(active, found[0]), "class_id")
            .select("text", "class_id", "family", "copies", "block", "blocks")
            .mapInArrow(sets, "class_id long, family long, copies long, block long, blocks long, shingles array<long>")
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .withColumn("pair", F.least("block", "other") * F.col("blocks") + F.greatest("block", "other"))
            .withColumn("task", F.pmod(F.xxhash64("family", "pair"), F.lit(tasks)))
            .select("task", "family", "pair", "class_id", "copies", "block", "shingles"))
    compared = stored(rows.groupBy("task").applyInArrow(_compare(percent), "class_id long, root long, links long"),
                      "jaccard_links")
    roots = connected_components(compared.select(F.col("class_id").alias("a"), F.col("root").alias("b")))
    linked = (compared.groupBy("class_id").agg(F.sum("links").alias("links"))
              .join(roots.withColumnRenamed("node", "class_id"), "class_id", "left"))
    return members.join(linked, "class_id", "left").select(
        F.col("id").alias(key), "n_shingles", F.coalesce("root", "class_id").alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
