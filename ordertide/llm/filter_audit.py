"""How document filters overlap: what each removes, in any order, per part of a corpus.

Every filter has posting lists: the sorted ids of the documents that fail it, per part of
the corpus and range of ids.  The sizes of the lists' unions and differences are found by
galloping merges, range by range, and added up; they tell what every order of the filters
removes at every step.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.llm.frames import stored

_SPACE = r"[\x09-\x0D\x20]+"


def text_failures(text: Column) -> dict[str, Column]:
    """Whether a text fails each filter that looks at it alone.

    A: under 50 words.  B: under 65% of the words are different.  C: over 5% of the
    characters are capitals A-Z.  D: it holds one of ``#$%&*|``.
    """
    words = F.filter(F.split(text, _SPACE), lambda word: word != "")
    count = F.size(words)
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {"A": count < 50, "B": 100 * F.size(F.array_distinct(words)) < 65 * count,
            "C": 100 * capitals > 5 * F.length(text), "D": text.rlike(r"[#$%&*|]")}


def found(ids: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which of the sorted ``ids`` the sorted list ``others`` has.

    Gallops: each id is a binary search, which passes over the stretches in between, so the
    ids should be the shorter list.
    """
    place = np.searchsorted(others, ids)
    inside = place < len(others)
    inside[inside] = others[place[inside]] == ids[inside]
    return inside


def union(ids: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The sorted ids that either of two sorted lists has; the longer is copied in whole stretches."""
    short, long = sorted((ids, others), key=len)
    new = short[~found(short, long)]
    return np.insert(long, np.searchsorted(long, new), new)


def union_sizes(postings: list[np.ndarray], marked: list[np.ndarray]) -> np.ndarray:
    """Sizes of the union of every subset of the posting lists, and of what it has of each ``marked`` list.

    Row s belongs to the subset whose lists are the bits of s.  Each union grows from one with a list less.
    """
    unions = [np.empty(0, np.int64)]
    for subset in range(1, 1 << len(postings)):
        top = subset.bit_length() - 1
        unions.append(union(unions[subset - (1 << top)], postings[top]))
    return np.array([[len(ids), *[int(found(*sorted((own, ids), key=len)).sum()) for own in marked]] for ids in unions], np.int64)


def _failing(documents: DataFrame, labels: DataFrame, filters: str, key: str, text: str, part: str) -> DataFrame:
    """Per document its ``part``, its failures as the bits of ``failed``, and whether it is labelled good or toxic.

    Whether an earlier document has the same text follows from the least id of each text, so
    no group of copies meets in one task: ids meet ids.
    """
    text = F.coalesce(text, F.lit(""))
    own = documents.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                           text.alias("text"))
    bits = sum((F.when(failure, 1 << filters.index(name)).otherwise(0) for name, failure in text_failures(F.col("text")).items()),
               F.lit(0))
    flags = stored(own.select("id", "part", bits.alias("failed"), F.sha2("text", 256).alias("digest")), "text_failures")
    firsts = flags.groupBy("digest").agg(F.min("id").alias("id")).select("id", F.lit(1).alias("first"))
    marks = labels.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col("quality") == 1, F.lit(False)).cast("int").alias("good"),
                          F.coalesce(F.col("toxic") == 1, F.lit(False)).cast("int").alias("toxic"))
    marks = marks.where("id IS NOT NULL")
    rows = (flags.where("id IS NOT NULL").drop("digest").unionByName(firsts, allowMissingColumns=True).unionByName(marks, allowMissingColumns=True)
            .groupBy("id").agg(F.collect_set("part").alias("parts"), F.bit_or("failed").alias("failed"),
                               F.max("first").alias("first"), F.max("good").alias("good"), F.max("toxic").alias("toxic")))
    repeats = F.when(F.col("first").isNull(), 1 << filters.index("E")).otherwise(0)
    return rows.select("id", F.explode("parts").alias("part"), F.col("failed").bitwiseOR(repeats).alias("failed"),
                       F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic"))


def _range_sizes(batches: Iterator[pa.RecordBatch], n_filters: int) -> Iterator[pa.RecordBatch]:
    """Union sizes of the posting lists of each part in each run of sorted rows (part, id, failed, good, toxic)."""
    for batch in batches:
        parts = batch.column(0).dictionary_encode()
        code = parts.indices.to_numpy()
        ids, failed, good, toxic = (batch.column(i).to_numpy() for i in range(1, 5))
        edges = np.flatnonzero(np.append(True, code[1:] != code[:-1])) if len(code) else code
        for low, high in zip(edges, np.append(edges[1:], len(code))):
            own, fails = ids[low:high], failed[low:high]
            sizes = union_sizes([own[fails >> i & 1 == 1] for i in range(n_filters)], [own[x[low:high] == 1] for x in (good, toxic)])
            sizes[0, 0] = len(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([parts.dictionary[int(code[low])].as_py()] * len(sizes), pa.string()), pa.array(np.arange(len(sizes))),
                 *map(pa.array, sizes.T.copy())], ["part", "subset", "documents", "good", "toxic"])


COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def _orders(table: pa.Table, filters: str) -> pa.Table:
    """Every step of every order of the filters, from one part's union sizes."""
    by_subset = table.sort_by("subset")
    size, good, toxic = (by_subset.column(x).to_numpy().copy() for x in ("documents", "good", "toxic"))
    everything, size[0] = int(size[0]), 0
    full, rows = len(size) - 1, []
    for order in permutations(range(len(filters))):
        before = 0
        for step, own in enumerate(order, 1):
            after = before | 1 << own
            removed = size[after] - size[before]
            rows.append(("".join(filters[i] for i in order), step, own, everything - size[after], removed, size[1 << own] - removed,
                         size[full] - size[full ^ 1 << own], good[after] - good[before], toxic[after] - toxic[before]))
            before = after
    name, step, own, *counts = zip(*rows)
    shapley = np.bincount(own, np.array(counts[1], float)).astype(np.int64)[list(own)]
    return pa.table([pa.array([table.column("part")[0].as_py()] * len(rows)), pa.array(name), pa.array(step, pa.int32()),
                     *[pa.array(np.array(x, np.int64)) for x in counts], pa.array(shapley)],
                    ["part", "filter_order", "step", *COUNTS])


def audit_filters(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """What five filters remove from each part of ``documents``, for all orders in which they can be applied.

    The filters are those of :func:`text_failures` and E: an earlier document (smaller
    ``key``) has the same text.  One row per ``part``, ``filter_order`` and ``step``, about the step's
    filter: documents ``kept`` after it and ``removed`` by it, those that fail it but were
    ``redundant`` (removed earlier) or fail nothing else (``unique_fails``), removed documents that
    ``labels`` calls good or toxic, and ``shapley``: what the filter removes, summed over all orders.

    A null text is empty, a null part the empty text.  Rows that share a key are one document,
    which fails what any of them fails and counts in each of their parts; rows without
    a key don't count.  No documents give no rows.  Other columns don't matter.
    """
    filters = "ABCDE"
    failing = stored(_failing(documents, labels, filters, key, text, part), "failing_documents")
    ranges = failing.repartitionByRange("part", "id").sortWithinPartitions("part", "id").select("part", "id", "failed", "good", "toxic")
    schema = "part STRING, subset BIGINT, documents BIGINT, good BIGINT, toxic BIGINT"
    sizes = (ranges.mapInArrow(lambda batches: _range_sizes(batches, len(filters)), schema)
             .groupBy("part", "subset").agg(*[F.sum(x).alias(x) for x in ("documents", "good", "toxic")]))
    return sizes.groupBy("part").applyInArrow(
        lambda table: _orders(table, filters), "part STRING, filter_order STRING, step INT, " + ", ".join(f"{x} BIGINT" for x in COUNTS))
