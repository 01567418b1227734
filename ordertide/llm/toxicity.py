"""How toxic a text is: boosted trees over a few dense features of the whole text, with calibrated scores.

The features are how dense words of a learned lexicon are, how close they stand to words
that address the reader, and the shares of capitals, punctuation and disguised words.
Scores are calibrated by isotonic regression on texts that the trees haven't seen.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordertide.llm.frames import stored
from ordertide.llm.language_id import held_out
from ordertide.llm.words import pieces_of

# Texts that are learned from, at most, of each label; entries of the lexicon, at most.
SAMPLE, LEXICON = 10_000, 50_000
# Words that address the reader, in English, German, French and Spanish.
ADDRESS = frozenset("you your yours yourself u ur du dich dir dein deine deiner euch euer eure tu te toi ton ta tes vous votre vos "
                    "tú ti tuyo usted ustedes vosotros vuestro vuestra".split())
# Letters written as similar signs, to disguise a word from filters.
DISGUISE = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i", "*": None, "_": None})
_WORD = re.compile(r"\w(?:[\w@$!*]*\w)?")
_NEAR, _STRONG = 5, 4.0
_PREFIXES = (5, 6, 7)
FEATURES = ["weight_per_word", "hits_per_word", "strong_hits_per_word", "hits", "different_hits", "top_weight", "near_address_per_word",
            "near_address_share", "address_per_word", "capitals", "exclamations", "punctuation", "disguised_per_word", "disguised_hits",
            "words"]


def plain_words(text: str) -> tuple[list[str], list[int]]:
    """The lower-case words of a text, disguised ones spelled out, and the places of those."""
    words, disguised = _WORD.findall(text.lower()), []
    for i, word in enumerate(words):
        if not word.isalpha():
            plain = word.translate(DISGUISE)
            if plain.isalpha() and any(map(str.isalpha, word)):
                words[i] = plain
                disguised.append(i)
    return words, disguised


def terms_of(word: str) -> list[str]:
    """What the lexicon may know of a word: itself and, marked with a dash, how it starts."""
    return [word, *[word[:n] + "-" for n in _PREFIXES if len(word) > n]]


def text_features(text: str, weights: dict[str, float]) -> list[float]:
    """The values of ``FEATURES`` for one text."""
    words, disguised = plain_words(text)
    known = {word: max([weights.get(x, 0.0) for x in terms_of(word)]) for word in set(words)}
    known = {word: weight for word, weight in known.items() if weight}
    hits = [i for i, word in enumerate(words) if word in known] if known else []
    address = np.array([i for i, word in enumerate(words) if word in ADDRESS])
    near = 0
    if hits and len(address):
        at = np.array(hits)
        place = np.searchsorted(address, at)
        gap = np.minimum(np.abs(address[np.minimum(place, len(address) - 1)] - at), np.abs(address[np.maximum(place - 1, 0)] - at))
        near = int((gap <= _NEAR).sum())
    found = [known[words[i]] for i in hits]
    count, size = max(len(words), 1), max(len(text), 1)
    letters = sum(map(str.isupper, text))
    signs = sum(map(text.count, ",.;:?#%&/|\"'()-"))
    return [sum(found) / count, len(hits) / count, sum(x >= _STRONG for x in found) / count, math.log1p(len(hits)),
            math.log1p(len(known)), max(found, default=0.0), near / count, near / max(len(hits), 1), len(address) / count,
            letters / size, text.count("!") / size, signs / size, len(disguised) / count,
            float(sum(words[i] in known for i in disguised)), math.log1p(len(words))]


def _sample(labels: DataFrame, key: str, label: str, sample: int) -> DataFrame:
    """``key`` and ``label`` of up to ``sample`` rows of each label, chosen by hash."""
    order = [F.xxhash64(key), F.col(key)]
    parts = [labels.where(F.col(label) == value).select(key, label).distinct().orderBy(*order).limit(sample) for value in (0, 1)]
    return parts[0].unionByName(parts[1])


def _term_counts(texts: DataFrame) -> DataFrame:
    """In how many texts (text, label, fold) of each label and fold a term occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def rows() -> pa.RecordBatch:
            terms, labels, folds = zip(*seen)
            return pa.RecordBatch.from_arrays([pa.array(terms), pa.array(labels, pa.int32()), pa.array(folds, pa.int32()),
                                               pa.array(list(seen.values()), pa.int64())], ["term", "label", "fold", "texts"])

        for batch in batches:
            for text, label, fold in zip(*[batch.column(i).to_pylist() for i in range(3)]):
                seen.update((term, label, fold) for term in {x for word in set(plain_words(text)[0]) for x in terms_of(word)})
                if len(seen) > 300_000:
                    yield rows()
                    seen.clear()
        if seen:
            yield rows()

    return (texts.select("text", F.col("label").cast("int"), "fold").mapInArrow(count, "term string, label int, fold int, texts long")
            .groupBy("term").agg(*[F.sum(F.when((F.col("label") == label) & (F.col("fold") == fold), F.col("texts")).otherwise(0))
                                   .alias(f"n{label}{fold}") for label in (0, 1) for fold in (0, 1)]))


def learn_lexicon(texts: DataFrame, size: int = LEXICON) -> list[dict[str, float]]:
    """Terms that mark toxic texts, with their weights: from all ``texts``, without fold 0, and without fold 1.

    A weight is the logarithm of how much likelier a toxic text has the term.
    """
    totals = {(r["label"], r["fold"]): r["count"] for r in texts.groupBy("label", "fold").count().toLocalIterator()}
    counts = stored(_term_counts(texts).where("n10 + n11 >= 3"), "toxic_terms")
    lexicons = []
    for folds in ((0, 1), (1,), (0,)):
        other, toxic = (sum((F.col(f"n{label}{fold}") for fold in folds), F.lit(0)) for label in (0, 1))
        n_other, n_toxic = (sum(totals.get((label, fold), 0) for fold in folds) for label in (0, 1))
        weight = F.log((toxic + 1) / (n_toxic + 2) * (n_other + 2) / (other + 2))
        best = (counts.where(toxic >= 3).select("term", weight.alias("weight")).where("weight >= 2")
                .orderBy(F.desc("weight"), "term").limit(size))
        lexicons.append({r["term"]: r["weight"] for r in best.toLocalIterator()})
    return lexicons


def with_features(texts: DataFrame, lexicons: list[dict[str, float]], text: str = "text", lexicon: Column | None = None) -> DataFrame:
    """``texts`` with the vector ``features`` in place of the text, by the first lexicon or the one that ``lexicon`` numbers."""
    shared = texts.sparkSession.sparkContext.broadcast(lexicons)
    rest = texts.select(F.col(text), (F.lit(0) if lexicon is None else lexicon).alias("_lexicon"), *[x for x in texts.columns if x != text])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces_of(batches, 0):
            rows = [text_features(x or "", shared.value[i]) for x, i in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[2:], pa.array(rows, pa.list_(pa.float64()))], [*batch.schema.names[2:], "_values"])

    schema = T.StructType([*rest.schema.fields[2:], T.StructField("_values", T.ArrayType(T.DoubleType()))])
    return rest.mapInArrow(measure, schema).withColumn("features", array_to_vector("_values")).drop("_values")


class ToxicityModel:
    """A lexicon, boosted trees and a calibration, learned from at most ``sample`` texts of each label.

    Half the texts get their features from a lexicon of the other half, so the trees see
    lexicon words as they are in new texts.  A fourth of the texts is kept for the calibration.
    """

    def __init__(self, documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
                 sample: int = SAMPLE):
        # At most 2 * sample keys: small enough to send to all executors, so that texts stay where they are.
        chosen = F.broadcast(_sample(labels, key, label, sample))
        texts = stored(documents.select(key, F.col(text).alias("text")).where("text IS NOT NULL").join(chosen, key)
                       .select("text", F.col(label).cast("double").alias("label"), (F.crc32(F.concat(F.lit("fold"), F.col(key).cast("string"))
                                                                                            .cast("binary")) % 8).cast("int").alias("part"))
                       .withColumn("fold", F.col("part") % 2), "toxicity_texts")
        counts = {r["label"]: r["count"] for r in texts.groupBy("label").count().toLocalIterator()}
        self.share = counts.get(1.0, 0) / max(sum(counts.values()), 1)
        self.trees = None
        if len(counts) < 2:
            return
        self.lexicons = learn_lexicon(texts)
        rows = stored(with_features(texts, self.lexicons, lexicon=F.col("fold") + 1), "toxicity_features")
        learned = rows.where("part < 6")
        if learned.select("label").distinct().count() < 2:
            return
        self.trees = GBTClassifier(maxIter=30, maxDepth=4, stepSize=0.2, subsamplingRate=0.8, minInstancesPerNode=5, seed=7).fit(learned)
        self.calibration = IsotonicRegression(featuresCol="raw").fit(self._raw(rows.where("part >= 6")))

    def _raw(self, rows: DataFrame) -> DataFrame:
        return self.trees.transform(rows).withColumn("raw", vector_to_array("probability")[1]).drop("rawPrediction", "probability", "prediction")

    def score(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """``documents`` without the text and with ``score``, from 0 to 1."""
        if self.trees is None:
            return documents.drop(text, "score").withColumn("score", F.lit(self.share))
        rows = self._raw(with_features(documents.drop("score"), self.lexicons[:1], text))
        return self.calibration.transform(rows).withColumnRenamed("prediction", "score").drop("raw", "features")


def score_toxicity(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
                   threshold: float = 0.7) -> DataFrame:
    """Learn from two thirds of the labelled documents and score all of them.

    Returns the key, ``held_out`` (not learned from), ``score`` (0 to 1) and ``predicted``: 1 for
    scores of ``threshold`` or more.  A null text counts as empty.  If the labels name only
    toxic texts, or none, every score is their share.
    """
    known = labels.where(F.col(label).isin(0, 1) & ~F.coalesce(held_out(key), F.lit(True))).select(key, label).dropDuplicates([key])
    model = ToxicityModel(documents, known, key, text, label)
    return model.score(documents.select(key, text), text).select(
        key, F.coalesce(held_out(key), F.lit(True)).alias("held_out"), "score",
        F.when(F.col("score") >= threshold, 1).otherwise(0).alias("predicted"))
