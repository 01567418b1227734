"""Which tokens of two tokenizers cover the same bytes of a text.

Tokenizer A is a byte-level byte-pair vocabulary, B a SentencePiece model.  Both cut the
same bytes, so each gives a 0/1 matrix of tokens by bytes in compressed sparse rows.  The
product A·Bᵀ, built row by row (Gustavson's method), links every pair of tokens that
overlap and counts the bytes they share.  Where both tokenizers end a token, a group ends;
the product of the matrices of tokens by groups links all tokens of a group.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordertide.llm.frames import small_side, stored
from ordertide.llm.words import pieces_of, ragged

SPACE = "▁"
# How byte-level vocabularies cut a text before merging: contractions, letters, digits, other signs, white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Texts are aligned in runs of about this many bytes, and products built this many terms at a time.
_RUN_BYTES, _TERMS = 1_000_000, 1 << 21


class Rows(NamedTuple):
    """A 0/1 matrix in compressed sparse rows: row i has ones at ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray


def transposed(matrix: Rows, width: int) -> Rows:
    """``matrix``, which has ``width`` columns, with rows and columns swapped."""
    rows = np.repeat(np.arange(len(matrix.starts) - 1), np.diff(matrix.starts))
    sizes = np.bincount(matrix.columns, minlength=width)
    return Rows(np.append(0, np.cumsum(sizes)), rows[np.argsort(matrix.columns, kind="stable")])


def row_products(a: Rows, b: Rows, terms: int = _TERMS) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The product of ``a`` and ``b``: rows, columns and values of its entries, some rows at a time.

    Row i adds up the rows of ``b`` at which row i of ``a`` has ones.  Memory follows
    ``terms`` or the largest row, not the product.
    """
    sizes = np.diff(b.starts)
    done = np.append(0, np.cumsum(sizes[a.columns]))[a.starts]
    low, last = 0, len(a.starts) - 1
    width = int(b.columns.max(initial=0)) + 1
    while low < last:
        high = max(int(np.searchsorted(done, done[low] + terms, "right")) - 1, low + 1)
        named = a.columns[a.starts[low]:a.starts[high]]
        rows = np.repeat(np.arange(low, high), np.diff(done[low:high + 1]))
        entries = rows * width + b.columns[ragged(b.starts[named], sizes[named])]
        if np.any(entries[1:] < entries[:-1]):
            entries.sort()
        first = np.flatnonzero(np.append(True, entries[1:] != entries[:-1])) if len(entries) else entries
        yield entries[first] // width, entries[first] % width, np.diff(np.append(first, len(entries)))
        low = high


def byte_level_tokens(tokenizer_file: str) -> dict[bytes, int]:
    """Bytes and id of each ordinary token of a byte-level vocabulary file (``tokenizers`` JSON).

    Such files write a byte as the character of its code where that is visible, and
    the others, in order, as the characters from U+0100.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = json.load(file)
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}
    special = {x["content"] for x in vocabulary["added_tokens"]}
    return {bytes(map(byte_of.__getitem__, x)): i for x, i in vocabulary["model"]["vocab"].items() if x not in special}


def piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes that each piece stands for, U+2581 being a space."""
    return [bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace(SPACE, " ").encode()
            for i in range(model.get_piece_size())]


class Run(NamedTuple):
    """Tokens of some texts, one text after the other; texts without tokens have none in A and B."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    a_starts: np.ndarray  # where each text's tokens start, and the end
    b_starts: np.ndarray
    a_bytes: Rows  # tokens by bytes
    b_bytes: Rows

    def links(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Overlapping tokens (places in ``a_ids`` and ``b_ids``) and the number of bytes they share."""
        return row_products(self.a_bytes, transposed(self.b_bytes, int(self.b_bytes.starts[-1])))

    def end_links(self) -> tuple[np.ndarray, np.ndarray]:
        """The overlapping tokens whose bytes end together; each such end closes a group."""
        pairs = [(a[same], b[same]) for a, b, _ in self.links()
                 for same in [self.a_bytes.starts[a + 1] == self.b_bytes.starts[b + 1]]]
        return tuple(map(np.concatenate, zip(*pairs))) if pairs else (np.empty(0, np.int64),) * 2

    def groups(self, end_links: tuple[np.ndarray, np.ndarray]) -> tuple[Rows, Rows]:
        """The matrices of A's and B's tokens by the groups that ``end_links`` close."""
        a, b = end_links
        return tuple(Rows(np.arange(len(ids) + 1), np.searchsorted(ends, np.arange(len(ids))))
                     for ids, ends in ((self.a_ids, a), (self.b_ids, b)))

    def group_links(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Tokens of one group (places in ``a_ids`` and ``b_ids``)."""
        a, b = self.groups(self.end_links())
        return row_products(a, transposed(b, int(b.columns.max(initial=-1)) + 1))


class TokenPair:
    """Both vocabularies, read once where the job starts; each worker process builds its encoders from them."""

    def __init__(self, tokenizer_file: str, model_file: str):
        self.ranks = byte_level_tokens(tokenizer_file)
        with open(model_file, "rb") as file:
            self.model = file.read()
        self._open()

    def __getstate__(self) -> tuple:
        return self.ranks, self.model

    def __setstate__(self, state: tuple) -> None:
        self.ranks, self.model = state
        self._open()

    def _open(self) -> None:
        self.a = tiktoken.Encoding("byte_level", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        self.a_raw = [b""] * (max(self.ranks.values()) + 1)
        for raw, i in self.ranks.items():
            self.a_raw[i] = raw
        self.b_raw = piece_bytes(self.b)
        self.a_sizes, self.b_sizes = (np.array(list(map(len, x)), np.int64) for x in (self.a_raw, self.b_raw))
        numbers = list(map(str, range(max(len(self.a_raw), len(self.b_raw)))))
        self.written = [x + mark for mark in (",", "|", ";", "") for x in numbers]

    def encode(self, texts: list[str | None]) -> Run:
        """Tokens of a space and each text; none if either tokenizer's tokens don't give its bytes back."""
        a_ids, b_ids = [], []
        for text, b in zip(texts, self.b.encode([x or "" for x in texts], num_threads=1)):
            whole = f" {text}".encode() if text else b""
            a = self.a.encode_ordinary(f" {text}") if text else []
            same = b"".join(map(self.a_raw.__getitem__, a)) == whole == b"".join(map(self.b_raw.__getitem__, b))
            a_ids.append(a if same else [])
            b_ids.append(b if same else [])
        flat = [np.fromiter(chain.from_iterable(x), np.int64) for x in (a_ids, b_ids)]
        starts = [np.append(0, np.cumsum(list(map(len, x)))).astype(np.int64) for x in (a_ids, b_ids)]
        by_bytes = []
        for ids, sizes in zip(flat, (self.a_sizes, self.b_sizes)):
            ends = np.append(0, np.cumsum(sizes[ids]))
            by_bytes.append(Rows(ends, np.arange(ends[-1])))
        return Run(*flat, *starts, *by_bytes)

    def write_groups(self, run: Run, end_links: tuple[np.ndarray, np.ndarray]) -> list[str]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``: the ids of A and B, in order."""
        a, b = run.groups(end_links)
        group = np.concatenate([2 * a.columns, 2 * b.columns + 1])
        order = np.argsort(group, kind="stable")
        ids, group = np.concatenate([run.a_ids, run.b_ids])[order], group[order]
        mark = np.where(np.append(group[1:], -1) == group, 0, 1 + group % 2)
        ends = run.a_starts + run.b_starts
        mark[ends[1:][np.diff(ends) > 0] - 1] = 3
        parts = list(map(self.written.__getitem__, (mark * (len(self.written) // 4) + ids).tolist()))
        return ["".join(parts[low:high]) for low, high in zip(ends[:-1], ends[1:])]


def _per_text(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How many of the sorted ``values`` fall in each range between ``starts``."""
    return np.diff(np.searchsorted(values, starts))


_ALIGNED = T.StructType([
    *[T.StructField(name, T.LongType()) for name in ("n_a", "n_b", "n_groups", "n_links")],
    T.StructField("groups", T.StringType()),
    T.StructField("pairs", T.ArrayType(T.StructType([T.StructField("pair", T.LongType()), T.StructField("times", T.LongType())])))])


def align_texts(documents: DataFrame, tokenizer_file: str, model_file: str, text: str = "text") -> DataFrame:
    """``documents`` with both tokenizers' tokens of a space and the text, aligned, in place of the text.

    ``groups`` writes the smallest groups of tokens that cover the same bytes as
    ``a1,a2|b1;a3|b2,b3`` (ids of A and B).  Links are pairs of tokens that end together;
    ``pairs`` counts them by their ids, ``pair`` being 2**32 * (A's id) + (B's id).  A text
    that is null or empty, or that a tokenizer doesn't give back byte by byte (one with
    the space mark U+2581), has no tokens: counts of 0, empty ``groups`` and ``pairs``.
    Other columns stay, except any of these names.
    """
    rest = documents.select(text, *[x for x in documents.columns if x != text and x not in _ALIGNED.names])
    shared = documents.sparkSession.sparkContext.broadcast(TokenPair(tokenizer_file, model_file))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens: TokenPair = shared.value
        for piece in pieces_of(batches, 0, _RUN_BYTES):
            run = tokens.encode(piece.column(0).to_pylist())
            a_at, b_at = run.end_links()
            n_links = _per_text(a_at, run.a_starts)
            owner = np.repeat(np.arange(piece.num_rows), n_links)
            order = np.lexsort((run.b_ids[b_at], run.a_ids[a_at], owner))
            pair, owner = ((run.a_ids[a_at] << 32) + run.b_ids[b_at])[order], owner[order]
            new = np.append(True, (pair[1:] != pair[:-1]) | (owner[1:] != owner[:-1]))[:len(pair)]
            first = np.flatnonzero(new)
            counted = pa.StructArray.from_arrays([pa.array(pair[first]), pa.array(np.diff(np.append(first, len(pair))))],
                                                 ["pair", "times"])
            starts = np.searchsorted(owner[first], np.arange(piece.num_rows + 1)).astype(np.int32)
            columns = [np.diff(run.a_starts), np.diff(run.b_starts), n_links, n_links]
            yield pa.RecordBatch.from_arrays(
                [*piece.columns[1:], *map(pa.array, columns), pa.array(tokens.write_groups(run, (a_at, b_at)), pa.string()),
                 pa.ListArray.from_arrays(pa.array(starts), counted)],
                [*piece.schema.names[1:], *_ALIGNED.names])

    return rest.mapInArrow(align, T.StructType([*rest.schema.fields[1:], *_ALIGNED.fields]))


def token_links(documents: DataFrame, tokenizer_file: str, model_file: str, key: str = "doc_id", text: str = "text",
                by: str = "bytes") -> DataFrame:
    """One row per link between a token of A and one of B: tokens that share bytes, or with ``by="groups"`` a group.

    Has ``key``, the tokens' places in the text (``a_at``, ``b_at``, from 0), their ids (``a_id``,
    ``b_id``) and ``shared``, the number of bytes they share or 1.  Texts without tokens
    have no row.
    """
    if by not in ("bytes", "groups"):
        raise ValueError("by must be 'bytes' or 'groups'")
    rest = documents.select(key, text)
    shared = documents.sparkSession.sparkContext.broadcast(TokenPair(tokenizer_file, model_file))
    names = ["a_at", "b_at", "a_id", "b_id", "shared"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces_of(batches, 1, _RUN_BYTES):
            run = shared.value.encode(piece.column(1).to_pylist())
            for a, b, n in run.links() if by == "bytes" else run.group_links():
                owner = np.searchsorted(run.a_starts, a, "right") - 1
                columns = [a - run.a_starts[owner], b - run.b_starts[owner], run.a_ids[a], run.b_ids[b], n]
                yield pa.RecordBatch.from_arrays([piece.column(0).take(pa.array(owner)), *map(pa.array, columns)], [key, *names])

    return rest.mapInArrow(link, T.StructType([rest.schema[key], *[T.StructField(x, T.LongType()) for x in names]]))


def rate_links(aligned: DataFrame) -> DataFrame:
    """Rows of :func:`align_texts` with how usual their links are in all texts, in place of ``pairs``.

    ``count_sum`` adds up, over a row's links, how many links of all rows have the same
    ids.  ``n_best`` counts the links whose ids are linked as often as B's id is with any
    id of A.  Both are 0 without links.  The counts of all id pairs are sent to every
    task only if they are few; else the rows' distinct pairs are shuffled to them.
    """
    aligned = stored(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned_texts")
    links = aligned.select("_row", F.inline("pairs"))
    counts = stored(links.groupBy("pair").agg(F.sum("times").alias("links")), "token_pairs")
    b_id = F.col("pair").bitwiseAND(2**32 - 1)
    most = counts.groupBy(b_id.alias("b_id")).agg(F.max("links").alias("most"))
    counts = counts.withColumn("b_id", b_id).join(most, "b_id").select("pair", "links", (F.col("links") == F.col("most")).alias("best"))
    rated = (links.join(small_side(counts, counts.count()), "pair").groupBy("_row")
             .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                  F.sum(F.col("times") * F.col("links")).alias("count_sum")))
    return (aligned.drop("pairs", "n_best", "count_sum").join(rated, "_row", "left").drop("_row")
            .fillna(0, ["n_best", "count_sum"]))
