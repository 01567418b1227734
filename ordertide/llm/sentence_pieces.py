"""SentencePiece encoding and decoding of whole texts, from a suffix array of each batch's words.

The vocabulary's pieces are looked up all at once: a batch's new words are laid end to
end, their suffixes sorted, and every piece found by binary search as a range of
suffixes.  Each occurrence is an edge from its first to its last character.  The edges
are sorted by where they end and relaxed from left to right, in all words at once: of
the edges that end at a character, exactly one continues the encoding of what comes
before it, the one that byte-pair merging would leave standing.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordertide.llm.words import ragged

SPACE = "▁"
_WORD = re.compile(" *[^ ]+| +")
_NONE = np.int64(2**40)
# Characters of the texts encoded at once, of the new words looked up at once, and of the words remembered.
_GROUP_CHARS, _LOOKUP_CHARS, _KNOWN_CHARS = 500_000, 150_000, 2_000_000


def merge(text: str, scores: dict[str, float]) -> tuple[list[str], tuple[str, str] | None]:
    """Byte-pair merging as it is defined: the best-scored, leftmost pair first.  Also gives the last pair merged."""
    parts: list[str | None] = list(text)
    after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
    queue: list[tuple[float, int, int, str]] = []

    def offer(i: int, j: int) -> None:
        if i >= 0 and j < len(parts) and (whole := parts[i] + parts[j]) in scores:
            heapq.heappush(queue, (-scores[whole], i, j, whole))

    for i in range(len(parts) - 1):
        offer(i, i + 1)
    last = None
    while queue:
        _, i, j, whole = heapq.heappop(queue)
        if parts[i] is None or parts[j] is None or after[i] != j or parts[i] + parts[j] != whole:
            continue
        last, parts[i], parts[j] = (parts[i], parts[j]), whole, None
        after[i] = after[j]
        if after[i] < len(parts):
            before[after[i]] = i
        offer(before[i], i)
        offer(i, after[i])
    return [x for x in parts if x is not None], last


def suffix_array(text: np.ndarray, width: int) -> np.ndarray:
    """The places of ``text`` (16-bit codes, zeros at the end) in the order of what follows, compared over ``width`` codes.

    Sorts by four codes first; then each pair of neighbouring ranks gives the order over twice as many.
    """
    padded = np.append(text, np.zeros(2 * width, text.dtype)).astype(np.uint64)
    count = len(text) - width
    key = (padded[:-3] << np.uint64(48)) | (padded[1:-2] << np.uint64(32)) | (padded[2:-1] << np.uint64(16)) | padded[3:]
    done = 4
    while True:
        order = np.argsort(key)
        if done >= width:
            return order[order < count]
        own = key[order]
        rank = np.empty(len(key), np.uint64)
        rank[order] = np.cumsum(np.append(False, own[1:] != own[:-1])).astype(np.uint64)
        key = rank << np.uint64(32)
        key[:-done] |= rank[done:]
        done *= 2


class Vocabulary:
    """The pieces of a byte-pair SentencePiece model with byte fallback, in the order in which they are merged.

    Piece 0 stands for any character that the model lacks; single characters come
    next, then merged pieces, best score first.
    """

    def __init__(self, model_file: str):
        self.kept: Encoder | None = None
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.scores = {model.id_to_piece(i): model.get_score(i) for i in plain}
        self.id_of = {model.id_to_piece(i): i for i in plain}
        self.raw = [b""] * len(ids)
        for x, i in self.id_of.items():
            self.raw[i] = x.replace(SPACE, " ").encode()
        for b, i in enumerate(self.byte_ids.tolist()):
            self.raw[i] = bytes([b])
        if any(SPACE in x.strip(SPACE) or (x.startswith(SPACE * 2) and x.strip(SPACE)) for x in self.scores):
            raise ValueError("pieces that span several words are not supported")
        single = sorted(x for x in self.scores if len(x) == 1)
        longer = {x: merge(x, self.scores) for x in self.scores if len(x) > 1 and x.strip(SPACE)}
        merged = sorted((x for x, (parts, _) in longer.items() if parts == [x]), key=lambda x: -self.scores[x])
        order = ["\0", *single, *merged]
        place = {x: i for i, x in enumerate(order)}
        self.base, self.width = 1 + len(single), max(map(len, order))
        self.left, self.right = np.zeros((2, len(order)), np.int64)
        for x in merged:
            self.left[place[x]], self.right[place[x]] = (place[y] for y in longer[x][1])
        pairs = sorted((place[x[:k]] * len(order) + place[x[k:]], place[x]) for x in merged for k in range(1, len(x))
                       if x[:k] in place and x[k:] in place)
        self.pairs, self.whole = np.array(pairs, np.int64).reshape(-1, 2).T.copy()
        self.ids = np.array([0] + [self.id_of[x] for x in order[1:]], np.int32)
        self.sizes = np.array([len(x) for x in order])
        self.codes = np.full(0x110000, len(single) + 1, ">u2")
        self.codes[[ord(x) for x in single]] = np.arange(1, len(single) + 1)
        rows = np.zeros((len(order) - 1, self.width), ">u2")
        for row, x in zip(rows, order[1:]):
            row[:len(x)] = self.codes[[ord(c) for c in x]]
        self.low = self._keys(rows)
        self.high = self._keys(np.where(np.arange(self.width) < self.sizes[1:, None], rows, 0xFFFF).astype(">u2"))

    def encoder(self) -> Encoder:
        """This process's encoder, kept from task to task with the words it knows."""
        if self.kept is None:
            self.kept = Encoder(self)
        return self.kept

    def _keys(self, rows: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(rows).view(f"S{2 * self.width}").ravel()

    def follows(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves pieces a and b side by side: no pair across their border ever comes first."""
        good, at = np.ones(len(a), bool), np.arange(len(a))
        limit = np.full(len(a), _NONE)
        while len(at):
            key = a * len(self.ids) + b
            found = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            bad = (self.pairs[found] == key) & (self.whole[found] < limit)
            good[at[bad]] = False
            on = ~bad & ((a >= self.base) | (b >= self.base))
            a, b, at = a[on], b[on], at[on]
            later = a > b  # undo the merge that came later
            limit = np.where(later, a, b + 1)
            a, b = np.where(later, self.right[a], a), np.where(later, b, self.left[b])
        return good

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one after the other, and where each word's ids start; a word has one space mark at most."""
        words_by_size = sorted(range(len(words)), key=lambda i: -len(words[i]))
        sizes = np.array([len(words[i]) for i in words_by_size])
        points = np.frombuffer("".join(words[i] for i in words_by_size).encode("utf-32-le"), np.uint32)
        starts = np.cumsum(sizes + 1) - sizes - 1
        spots = np.arange(len(points)) + np.repeat(np.arange(len(sizes)), sizes)
        text = np.zeros(int(sizes.sum()) + len(sizes) + self.width, ">u2")
        text[spots] = self.codes[points]
        order = suffix_array(text, self.width)
        order = order[text[order] > 0]
        suffixes = self._keys(np.lib.stride_tricks.sliding_window_view(text, self.width)[order])
        low = np.searchsorted(suffixes, self.low)
        counts = np.searchsorted(suffixes, self.high, "right") - low
        unknown = spots[text[spots] == self.base]
        start = np.concatenate([unknown, order[ragged(low, counts)]])
        piece = np.concatenate([np.zeros(len(unknown), np.int64), np.repeat(np.arange(1, len(self.sizes)), counts)])
        end = start + self.sizes[piece]
        by_end = np.argsort(end * 64 + 63 - self.sizes[piece])
        piece, end = piece[by_end], end[by_end]
        first = np.append(0, np.cumsum(np.bincount(end, minlength=len(text) + 1)))
        last = np.zeros(len(text) + 1, np.int64)
        for step in range(1, int(sizes[0]) + 1):
            count = int(np.searchsorted(-sizes, -step, "right"))
            here, origin = starts[:count] + step, starts[:count]
            edge = first[here]
            while len(here):
                own = piece[edge]
                back = here - self.sizes[own]
                good = back == origin
                rest = np.flatnonzero(~good)
                good[rest] = self.follows(last[back[rest]], own[rest])
                last[here[good]] = own[good]
                here, origin, edge = here[~good], origin[~good], edge[~good] + 1
        # Walk back from the end of each word.
        found, owner, at = [], np.arange(len(sizes)), starts + sizes
        while len(owner):
            own = last[at]
            at = at - self.sizes[own]
            found.append((owner, at, own))
            on = at > starts[owner]
            owner, at = owner[on], at[on]
        owner, at, own = (np.concatenate(x) for x in zip(*found))
        by_place = np.lexsort((at, np.array(words_by_size)[owner]))
        owner, at, own = np.array(words_by_size)[owner[by_place]], at[by_place], own[by_place]
        bytes_of = {}
        counts = np.ones(len(own), np.int64)
        for i in np.flatnonzero(own == 0).tolist():
            bytes_of[i] = chr(points[np.searchsorted(spots, at[i])]).encode()
            counts[i] = len(bytes_of[i])
        ids, ends = np.repeat(self.ids[own], counts), np.cumsum(counts)
        for i, raw in bytes_of.items():
            ids[ends[i] - len(raw):ends[i]] = self.byte_ids[list(raw)]
        return ids, np.append(0, ends)[np.searchsorted(owner, np.arange(len(words) + 1))]


class Encoder:
    """Encodes texts, remembering the words it has met.

    Most words of a text are common ones, and most different words are rare.  When too
    many are remembered, those that no later text had are forgotten.  Words are kept
    with plain spaces: with the space mark, every character would take two bytes.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.known: dict[str, int] = {}
        self.known_chars = 0
        self.ids, self.starts, self.counts = (np.empty(0, x) for x in (np.int32, np.int64, np.int64))
        self.met_again = np.empty(0, bool)

    def _forget(self) -> None:
        """Keep the words met again since the last time."""
        kept = list(compress(self.known, self.met_again.tolist()))
        self.known = dict(zip(kept, range(len(kept))))
        self.known_chars = sum(map(len, kept))
        counts = self.counts[self.met_again]
        self.ids = self.ids[ragged(self.starts[self.met_again], counts)]
        self.starts, self.counts = np.cumsum(counts) - counts, counts
        self.met_again = np.zeros(len(kept), bool)

    def _learn(self, words: list[str]) -> None:
        spaced = [x for x in words if x.startswith("  ")]
        plain = [x for x in words if not x.startswith("  ")]
        ids, starts = self.vocabulary.encode_words([x.replace(" ", SPACE) for x in plain]) if plain else (self.ids[:0], np.zeros(1, np.int64))
        lists = [[i for part in merge(x.replace(" ", SPACE), self.vocabulary.scores)[0] for i in (
            [self.vocabulary.id_of[part]] if part in self.vocabulary.id_of else self.vocabulary.byte_ids[list(part.encode())])]
            for x in spaced]
        counts = np.append(np.diff(starts), [len(x) for x in lists]).astype(np.int64)
        self.known.update(zip(plain + spaced, range(len(self.known), len(self.known) + len(words))))
        self.known_chars += sum(map(len, words))
        self.starts = np.append(self.starts, len(self.ids) + np.cumsum(counts) - counts)
        self.ids = np.concatenate([self.ids, ids, *[np.array(x, np.int32) for x in lists]])
        self.counts = np.append(self.counts, counts)
        self.met_again = np.append(self.met_again, np.zeros(len(words), bool))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and where each text's ids start."""
        words = [_WORD.findall(" " + x.replace(SPACE, " ")) if x else [] for x in texts]
        if self.known_chars > _KNOWN_CHARS:
            self._forget()
        before = len(self.known)
        new = list({x: 0 for own in words for x in own if x not in self.known})
        ends = np.cumsum([len(x) for x in new])
        low = 0
        while low < len(new):
            high = max(int(np.searchsorted(ends, (ends[low - 1] if low else 0) + _LOOKUP_CHARS, "right")), low + 1)
            self._learn(new[low:high])
            low = high
        at = np.array(list(map(self.known.__getitem__, chain.from_iterable(words))), np.int64)
        self.met_again[at[at < before]] = True
        counts = self.counts[at]
        ends = np.append(0, np.cumsum(counts))
        return self.ids[ragged(self.starts[at], counts)], ends[np.cumsum([0, *map(len, words)])]


def decode(ids: list[int], raw: list[bytes]) -> str:
    """The text of a list of ids; ``raw`` has each piece's bytes.  Bytes that aren't UTF-8 become U+FFFD."""
    return b"".join(map(raw.__getitem__, ids)).decode("utf-8", "replace")[1:]


def encode_texts(documents: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """``documents`` with ``token_ids``, ``n_tokens`` and ``round_trip``: whether decoding gives the text back.

    ``model_file`` names a byte-pair SentencePiece model, read once where the job
    starts.  A null text gives null ids, no tokens and a null ``round_trip``; an empty
    one no tokens.  Only a text with the space mark U+2581 itself doesn't come back:
    it is read as a space.  Other columns stay, except any of these names.
    """
    rest = documents.drop("token_ids", "n_tokens", "round_trip")
    at = rest.columns.index(text)
    shared = documents.sparkSession.sparkContext.broadcast(Vocabulary(model_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value.encoder()
        for batch in batches:
            low = size = 0
            texts = batch.column(at)
            for high in range(1, batch.num_rows + 1):
                size += len(texts[high - 1].as_py() or "")
                if size >= _GROUP_CHARS or high == batch.num_rows:
                    own = texts[low:high].to_pylist()
                    ids, starts = encoder.encode([x or "" for x in own])
                    back = [None if x is None else decode(ids[a:b].tolist(), shared.value.raw) == x
                            for x, a, b in zip(own, starts[:-1], starts[1:])]
                    missing = pa.array([x is None for x in own] + [False])
                    lists = pa.ListArray.from_arrays(
                        pa.array(starts.astype(np.int32), mask=missing.to_numpy(zero_copy_only=False)), pa.array(ids))
                    yield pa.RecordBatch.from_arrays(
                        [*batch.slice(low, high - low).columns, lists, pa.array(np.diff(starts)), pa.array(back, pa.bool_())],
                        [*batch.schema.names, "token_ids", "n_tokens", "round_trip"])
                    low, size = high, 0

    more = [T.StructField("token_ids", T.ArrayType(T.IntegerType())), T.StructField("n_tokens", T.LongType()),
            T.StructField("round_trip", T.BooleanType())]
    return rest.mapInArrow(encode, T.StructType([*rest.schema.fields, *more]))


def decode_texts(encoded: DataFrame, model_file: str, ids: str = "token_ids", text: str = "text") -> DataFrame:
    """``encoded`` with the text of its ``ids``; null ids give a null text."""
    raw = encoded.sparkSession.sparkContext.broadcast(Vocabulary(model_file).raw)
    back = F.udf(lambda x: None if x is None else decode(x, raw.value), "string", useArrow=True)
    return encoded.withColumn(text, back(ids))
