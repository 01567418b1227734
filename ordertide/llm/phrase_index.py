"""A positional inverted index of texts, and the search for test passages in training texts.

The index is cut into segments of consecutive texts, each with its own sorted terms
and the word positions of every term, so it is built and searched without a shuffle.
A phrase is found from its rarest terms: the positions of each term, less the term's
offset in the phrase, are intersected, shortest list first.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.llm.frames import stored
from ordertide.llm.words import ALPHANUMERIC, hash_words, pieces_of

# A segment ends after the text that fills it; passages are searched in blocks of this many characters.
SEGMENT_WORDS, BLOCK_CHARS = 1_000_000, 8_000_000
_SEGMENT = "segment string, ids array<long>, firsts array<long>, terms binary, starts binary, positions binary"


def build_index(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per segment: the texts' keys and first words, the terms (as hashes) and their positions.

    ``positions`` counts the words of the segment; those of term i lie between
    ``starts[i]`` and ``starts[i + 1]``.  These three are numpy arrays (uint64, int32,
    int32) as bytes, which Spark passes on whole and not number by number.  Texts that
    are null or empty have no words.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces_of(batches, 1):
            words, firsts = hash_words(batch.column(1), ALPHANUMERIC)
            low = 0
            while low < len(firsts) - 1:
                high = min(max(int(np.searchsorted(firsts, firsts[low] + SEGMENT_WORDS)), low + 1), len(firsts) - 1)
                own = words[firsts[low]:firsts[high]]
                order = np.argsort(own, kind="stable")
                own = own[order]
                starts = np.flatnonzero(np.append(True, own[1:] != own[:-1])[:len(own)])
                lists = [batch.column(0)[low:high].cast(pa.int64()), firsts[low:high + 1] - firsts[low]]
                numbers = [own[starts], np.append(starts, len(own)).astype(np.int32), order.astype(np.int32)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([uuid.uuid4().hex]), *[pa.array([x], pa.list_(pa.int64())) for x in lists],
                     *[pa.array([x.tobytes()], pa.binary()) for x in numbers]],
                    ["segment", "ids", "firsts", "terms", "starts", "positions"])
                low = high

    return documents.select(key, text).mapInArrow(build, _SEGMENT)


class _Segment:
    """Search in one segment; ``near`` words may stand between a phrase's terms, in any order."""

    def __init__(self, firsts: np.ndarray, terms: np.ndarray, starts: np.ndarray, positions: np.ndarray):
        self.firsts, self.terms, self.starts, self.positions = firsts, terms, starts, positions

    def ranges(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the positions of each term start, and how many there are."""
        if not len(self.terms):
            return np.zeros(len(terms), np.int64), np.zeros(len(terms), np.int64)
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return self.starts[at], np.where(self.terms[at] == terms, self.starts[at + 1] - self.starts[at], 0)

    def phrase(self, low: np.ndarray, count: np.ndarray) -> np.ndarray:
        """First positions of the places where the terms stand in a row."""
        found = None
        for i in np.argsort(count, kind="stable").tolist():
            own = self.positions[low[i]:low[i] + count[i]] - i
            if found is None:
                found = own
            else:
                at = np.minimum(np.searchsorted(own, found), len(own) - 1)
                found = found[own[at] == found]
            if not len(found):
                break
        return found

    def proximity(self, low: np.ndarray, count: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Shortest stretches of ``width`` words at most that hold every term."""
        lists = [self.positions[a:a + n] for a, n in sorted(set(zip(low.tolist(), count.tolist())), key=lambda x: x[1])]
        start = np.unique(np.concatenate([x[np.abs(
            lists[0][np.minimum(np.searchsorted(lists[0], x - width), len(lists[0]) - 1)] - x) <= width] for x in lists]))
        end = start
        for own in lists:
            at = np.searchsorted(own, start)
            good = at < len(own)
            start, end, at = start[good], end[good], at[good]
            end = np.maximum(end, own[at])
            good = end - start < width
            start, end = start[good], end[good]
        last = np.append(end[1:] != end[:-1], True)[:len(end)]
        return start[last], end[last] + 1


def search(index: DataFrame, passages: DataFrame, key: str = "item_id", text: str = "text",
           window: int = 13, near: int = 0) -> DataFrame:
    """Texts of the index that hold a window of ``window`` consecutive words of a passage.

    A passage of fewer words is one window; one without words is never found.  With
    ``near``, the words of a window may stand in any order, with up to ``near`` others
    between them.  Returns one row per text and passage found: ``segment``,
    ``text_no`` (the text's place in it), ``passage`` and ``spans``, the stretches of
    words hit, as (first, end) from the start of the text, none overlapping.
    Passages are looked up in blocks of bounded size, each against the whole index.
    """
    spark = index.sparkSession
    passages = passages.select(F.col(key).cast("long").alias("passage"), F.col(text).alias("text")).where("text <> ''")
    chars = passages.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = chars // BLOCK_CHARS + 1

    def searcher(part: DataFrame):
        rows = part.toArrow()
        words, firsts = hash_words(rows["text"], ALPHANUMERIC)
        terms, at = np.unique(words, return_inverse=True)
        sizes = np.diff(firsts)
        counts = np.where(sizes > window, sizes - window + 1, np.minimum(sizes, 1))
        owner = np.repeat(np.arange(len(sizes)), counts)
        first = firsts[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        shared = spark.sparkContext.broadcast(
            (rows["passage"].to_numpy(), terms, at, owner, first, np.minimum(sizes, window)[owner]))

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names, terms, at, owner, first, size = shared.value
            for batch in batches:
                for segment, firsts, *numbers in zip(*batch.columns):
                    part = _Segment(firsts.values.to_numpy(), *(
                        np.frombuffer(x.as_py(), kind) for x, kind in zip(numbers, (np.uint64, np.int32, np.int32))))
                    low, count = part.ranges(terms)
                    # A window can only be here if all its terms are.
                    missing = np.append(0, np.cumsum(count[at] == 0))
                    found: list[tuple[int, int, int, int]] = []
                    for w in np.flatnonzero(missing[first + size] == missing[first]).tolist():
                        own = at[first[w]:first[w] + size[w]]
                        if near:
                            start, end = part.proximity(low[own], count[own], int(size[w]) + near)
                        else:
                            start = part.phrase(low[own], count[own])
                            end = start + size[w]
                        text_no = np.searchsorted(part.firsts, start, "right") - 1
                        inside = end <= part.firsts[text_no + 1]
                        begin = part.firsts[text_no]
                        found += zip(text_no[inside].tolist(), [int(names[owner[w]])] * int(inside.sum()),
                                     (start - begin)[inside].tolist(), (end - begin)[inside].tolist())
                    rows: dict[tuple[int, int], list[dict[str, int]]] = {}
                    for text_no, name, start, end in sorted(found):
                        spans = rows.setdefault((text_no, name), [])
                        if spans and start <= spans[-1]["end"]:
                            spans[-1]["end"] = max(end, spans[-1]["end"])
                        else:
                            spans.append({"first": start, "end": end})
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([segment.as_py()] * len(rows), pa.string()), pa.array([x for x, _ in rows], pa.int32()),
                         pa.array([x for _, x in rows], pa.int64()),
                         pa.array(list(rows.values()), pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())])))],
                        ["segment", "text_no", "passage", "spans"])

        return index.select("segment", "firsts", "terms", "starts", "positions").mapInArrow(
            find, "segment string, text_no int, passage long, spans array<struct<first: long, end: long>>")

    found = None
    for block in range(blocks):
        part = searcher(passages.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block))
        found = part if found is None else found.unionByName(part)
    return found


def _covered(spans):
    """Words in the union of spans."""
    step = F.aggregate(
        F.array_sort(spans), F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n")),
        lambda done, x: F.struct(F.greatest(done["end"], x["end"]).alias("end"),
                                 (done["n"] + F.greatest(x["end"] - F.greatest(done["end"], x["first"]), F.lit(0))).alias("n")))
    return step["n"]


def contamination(documents: DataFrame, passages: DataFrame, key: str = "doc_id", text: str = "text",
                  passage_key: str = "item_id", passage_text: str = "text", window: int = 13,
                  share: int = 20) -> DataFrame:
    """How much of each text is taken from test passages, by an exact search for their word windows.

    Words are runs of letters, digits and non-ASCII characters; A-Z count as a-z.
    Returns per row of ``documents``: the key, ``n_words``, ``n_hit`` (words inside a
    found window), ``n_items`` and ``items`` (passages found, sorted as strings),
    ``items_sha256`` (of ``items`` joined by commas) and ``contaminated``: at least one
    word in ``share`` is hit.  A null or empty text has no words and is clean.
    Repeated rows are judged each for itself; other columns are not read.
    """
    index = stored(build_index(documents, key, text), "phrase_index", rows_at_once=1)
    hits = (search(index, passages, passage_key, passage_text, window).groupBy("segment", "text_no")
            .agg(F.flatten(F.collect_list("spans")).alias("spans"),
                 F.array_sort(F.transform(F.collect_set("passage"), lambda x: x.cast("string"))).alias("items")))
    texts = (index.select("segment", "firsts", F.posexplode("ids").alias("text_no", key))
             .select("segment", "text_no", key, (F.get("firsts", F.col("text_no") + 1) - F.get("firsts", F.col("text_no")))
                     .alias("n_words")))
    items = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce(_covered(F.col("spans")), F.lit(0))
    return texts.join(hits, ["segment", "text_no"], "left").select(
        key, "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        ((n_hit > 0) & (share * n_hit >= F.col("n_words"))).alias("contaminated"), items.alias("items"))
