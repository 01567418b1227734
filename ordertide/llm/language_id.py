"""Language identification in two steps: the language family first, then the language within it.

Every decision is between two labels, by a linear support vector machine over the
shares of three-byte sequences in a text.  Families are told apart by pairs of
families; inside a family, pairs of its languages differ in what matters there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordertide.llm.frames import stored
from ordertide.llm.words import pieces_of, text_bytes

# Language codes by family; a code that isn't listed is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af lb fy yi",
    "romance": "fr es it pt ro ca gl oc",
    "slavic": "ru uk be pl cs sk sl hr sr bs mk bg",
    "uralic": "fi et hu",
    "turkic": "tr az kk uz tk ky",
    "indic": "hi bn ur mr gu pa ne",
    "semitic": "ar he mt am",
}
UNKNOWN = "und"
# Texts per language that a model learns from, at most: those with the least hashes of their keys.
SAMPLE = 1000
_SIZE = 1 << 12
# Bytes of the texts judged at once; it takes about 50 times as much memory.
_TEXT_BYTES = 500_000
_SCALE = 30.0

_LOWER = np.full(256, 0x20, np.uint32)
_LOWER[0x80:] = np.arange(0x80, 0x100)
_LOWER[ord("a"):ord("z") + 1] = _LOWER[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def family_of(language: str) -> str:
    return next((name for name, codes in FAMILIES.items() if language in codes.split()), language)


def sequences(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed three-byte sequences around every letter of all texts, and each text's first one.

    A-Z count as a-z, and ASCII characters that aren't letters as spaces.
    """
    data, offsets = text_bytes(column)
    codes = np.full(len(data) + 2, 0x20, np.uint32)
    codes[1:-1] = _LOWER[data]
    kept = codes[1:-1] != 0x20
    before, after = codes[:-2].copy(), codes[2:].copy()
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    before[inner], after[inner - 1] = 0x20, 0x20  # texts don't see each other
    mixed = ((before << np.uint32(16)) | (codes[1:-1] << np.uint32(8)) | after) * np.uint32(2654435761)
    return (mixed >> np.uint32(20))[kept].astype(np.int32), np.append(0, np.cumsum(kept))[offsets]


def train_svm(rows: np.ndarray, sides: np.ndarray, strength: float = 1e-4, steps: int = 300) -> np.ndarray:
    """Weights (the last is the offset) of a linear SVM with squared hinge loss, by accelerated gradient steps.

    ``sides`` are 1 and -1; both count the same in total, whatever their numbers.
    """
    rows = np.hstack([rows, np.ones((len(rows), 1), rows.dtype)])
    share = np.where(sides > 0, 0.5 / max((sides > 0).sum(), 1), 0.5 / max((sides < 0).sum(), 1)).astype(rows.dtype)
    squares = np.array([(row ** 2).sum() for row in rows])  # row by row: no second copy of the table
    rate = 1 / (2 * (share * squares).sum() + strength)
    weights = ahead = np.zeros(rows.shape[1], rows.dtype)
    for step in range(steps):
        gap = np.maximum(0, 1 - sides * (rows @ ahead))
        moved = ahead - rate * (strength * ahead - 2 * (share * gap * sides) @ rows)
        ahead, weights = moved + step / (step + 3) * (moved - weights), moved
    return weights


def train(labelled: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang",
          sample: int = SAMPLE) -> dict[tuple[str, str], np.ndarray]:
    """A model for each pair of families and each pair of languages of one family.

    Learns from ``sample`` texts of each language at most.  Each pair is trained in a
    task of its own.  Rows without a language or letters are left out.
    """
    first = Window.partitionBy(language).orderBy(F.xxhash64(key), key)
    chosen = (labelled.where(F.col(language).isNotNull()).select(key, language)
              .withColumn("place", F.row_number().over(first)).where(F.col("place") <= sample).select(key).distinct())

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces_of(batches, 0, _TEXT_BYTES):
            found, offsets = sequences(batch.column(0))
            for row in range(batch.num_rows):
                own = found[offsets[row]:offsets[row + 1]]
                if len(own):
                    counts = (_SCALE / len(own) * np.bincount(own, minlength=_SIZE)).astype(np.float32)
                    yield pa.RecordBatch.from_arrays([batch.column(1)[row:row + 1], pa.array([counts.tobytes()])], ["lang", "row"])

    # At most ``sample`` keys a language: small enough to send to all executors.
    rows = stored(labelled.where(F.col(language).isNotNull()).join(F.broadcast(chosen), key)
                  .select(text, F.col(language).alias("lang")).mapInArrow(shares, "lang string, row binary"), "language_rows")
    languages = sorted(r[0] for r in rows.select("lang").distinct().toLocalIterator())
    families = sorted({family_of(x) for x in languages})
    pairs = [(a, b, [[x for x in languages if family_of(x) == f] for f in (a, b)]) for a, b in combinations(families, 2)]
    pairs += [(a, b, [[a], [b]]) for a, b in combinations(languages, 2) if family_of(a) == family_of(b)]
    models = {(x, x): np.zeros(0, np.float32) for x in languages}  # names the languages
    if not pairs:
        return models
    sides = [(f"{a}\n{b}", x, side) for a, b, both in pairs for own, side in zip(both, (1, -1)) for x in own]

    def fit(table: pa.Table) -> pa.Table:
        values = np.concatenate([np.frombuffer(x.as_buffer(), np.float32) for x in table["row"]]).reshape(-1, _SIZE)
        weights = train_svm(values, table["side"].to_numpy().astype(np.float32))
        return pa.table({"pair": table["pair"][:1], "weights": pa.array([weights.astype(np.float32).tobytes()])})

    table = rows.sparkSession.createDataFrame(sides, "pair string, lang string, side int")
    fitted = rows.join(F.broadcast(table), "lang").groupBy("pair").applyInArrow(fit, "pair string, weights binary")
    return models | {tuple(r["pair"].split("\n")): np.frombuffer(r["weights"], np.float32) for r in fitted.toLocalIterator()}


def _decide(labels: list[str], models: dict, sums: dict, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The label that wins most of its pairs (then by margin) for each text, and its least margin."""
    wins, least = np.zeros((len(labels), len(total))), np.full((len(labels), len(total)), 10.0)
    for (i, a), (j, b) in combinations(enumerate(labels), 2):
        margin = _SCALE * sums[a, b] / total + models[a, b][-1]
        for k, own in ((i, margin), (j, -margin)):
            wins[k] += (own > 0) + 0.01 * np.tanh(own)
            least[k] = np.minimum(least[k], own)
    best = wins.argmax(0)
    return best, least[best, np.arange(len(total))]


def label_batches(batches: Iterator[pa.RecordBatch], at: int, models: dict[tuple[str, str], np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The batches with the language and score of each text in column ``at``."""
    languages = sorted(a for a, b in models if a == b)
    families = sorted({family_of(x) for x in languages})
    for batch in pieces_of(batches, at, _TEXT_BYTES):
        found, offsets = sequences(batch.column(at))
        total = np.maximum(np.diff(offsets), 1)
        sums = {}
        for pair, weights in ((p, w) for p, w in models.items() if len(w)):
            running = np.append(0, np.cumsum(weights[found], dtype=np.float64))
            sums[pair] = running[offsets[1:]] - running[offsets[:-1]]
        label, score = np.full(batch.num_rows, UNKNOWN, object), np.zeros(batch.num_rows)
        if languages:
            family, sure = _decide(families, models, sums, total)
            for i, name in enumerate(families):
                own = [x for x in languages if family_of(x) == name]
                best, margin = _decide(own, models, sums, total)
                here = family == i
                label[here] = np.array(own, object)[best[here]]
                score[here] = 1 / (1 + np.exp(-3 * np.minimum(sure, margin)[here]))
        # Only these can lack letters: they have no ASCII letter.
        ascii_letter = np.append(0, np.cumsum(_ascii_letters(batch.column(at))))
        for row in np.flatnonzero(np.diff(ascii_letter[text_bytes(batch.column(at))[1]]) == 0).tolist():
            if not any(map(str.isalpha, batch.column(at)[row].as_py() or "")):
                label[row], score[row] = UNKNOWN, 0.0
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(label, pa.string()), pa.array(score)],
                                         [*batch.schema.names, "lang_pred", "score"])


def identify(documents: DataFrame, models: dict[tuple[str, str], np.ndarray], text: str = "text") -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score`` (0 to 1), read from whole texts; all columns stay.

    A null text, or one without letters, is ``und`` with score 0, as is every text if
    no language was learned.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(models)
    rest = documents.drop("lang_pred", "score")
    at = rest.columns.index(text)

    schema = T.StructType([*rest.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return rest.mapInArrow(lambda batches: label_batches(batches, at, shared.value), schema)


def _ascii_letters(column: pa.Array) -> np.ndarray:
    codes = _LOWER[text_bytes(column)[0]]
    return (codes >= ord("a")) & (codes <= ord("z"))


def held_out(key: str):
    """A third of all rows, by their key, that no model learns from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1


def identify_languages(documents: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang") -> DataFrame:
    """Learn from the labelled two thirds of ``documents`` and predict the language of all of them.

    Returns the key, ``held_out`` (not learned from), ``lang_pred`` and ``score``.
    """
    models = train(documents.where(~F.coalesce(held_out(key), F.lit(True))), key, text, language)
    return identify(documents.select(key, text), models, text).select(
        key, F.coalesce(held_out(key), F.lit(True)).alias("held_out"), "lang_pred", "score")
