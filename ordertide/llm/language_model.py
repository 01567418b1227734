"""Text quality from a modified Kneser-Ney language model of trusted text.

Texts are cut into the tokens of a byte-level vocabulary, so no word is unknown.  The
model predicts each token from the one before it, with three discounts for each order:
for what was seen once, twice and more often.  Spark counts the tokens and token pairs of
all trusted texts.  Each gets a weight such that the log probability of a text is the sum
of the weights of its own.  The commonest weights are sent to all tasks; the rest, if
any, are joined with the texts' other pairs by hash.  A text's perplexity is compared
with a quantile of the trusted texts in its language.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.llm.frames import small_side, stored
from ordertide.llm.token_alignment import SPLIT, byte_level_tokens
from ordertide.llm.words import pieces_of

# The commonest tokens and pairs, whose weights all tasks get (17 MB).
COMMON = 1_000_000
# A gram is one long: the language's hash, the token before (or none) and the token.
_BITS = 18
_MASK = (1 << _BITS) - 1
_NONE, _EDGE = _MASK, _MASK - 1  # the edge stands before the first token and after the last


class Tokens:
    """Numbers the tokens and token pairs of texts; each worker process builds its encoder anew."""

    def __init__(self, tokenizer_file: str):
        self.ranks = byte_level_tokens(tokenizer_file)
        if max(self.ranks.values()) >= _EDGE:
            raise ValueError(f"{tokenizer_file}: token ids must be below {_EDGE}")
        self._open()

    def __getstate__(self) -> dict[bytes, int]:
        return self.ranks

    def __setstate__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self._open()

    def _open(self) -> None:
        self.encoding = tiktoken.Encoding("byte_level", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={})

    def grams(self, texts: pa.Array, languages: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each token and each pair of neighbours, and the text they are in; a text's end is a token too."""
        ids = [np.array([*self.encoding.encode_ordinary(x.as_py()), _EDGE], np.int64) for x in texts]
        sizes = list(map(len, ids))
        row, word = np.repeat(np.arange(len(ids)), sizes), np.concatenate(ids)
        seeds = {x: language_code(x) << 2 * _BITS for x in set(languages)}
        seed = np.array([seeds[x] for x in languages], np.int64)[row]
        return seed | _NONE << _BITS | word, seed | np.append(_EDGE, word[:-1]) << _BITS | word, row


def language_code(language: str) -> int:
    return int.from_bytes(hashlib.blake2b(language.encode(), digest_size=4).digest(), "little") >> 5


def _counted(gram: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct grams, how often each occurs and in how many texts; ``row`` ascends."""
    order = np.argsort(gram, kind="stable")
    gram, row = gram[order], row[order]
    new = np.append(True, gram[1:] != gram[:-1])
    at = np.flatnonzero(new)
    new[1:] |= row[1:] != row[:-1]
    return gram[at], np.diff(np.append(at, len(gram))), np.add.reduceat(new.astype(np.int64), at)


def _discounts(count: str, order: str) -> list[Column]:
    """What is taken off counts of one, two, and three or more; half of each where too few counts say how much."""
    seen = [F.count_if(F.col(count) == k) for k in (1, 2, 3, 4)]
    share = F.try_divide(seen[0], seen[0] + 2 * seen[1])
    found = [k - (k + 1) * share * F.try_divide(seen[k], seen[k - 1]) for k in (1, 2, 3)]
    return [F.when((x > 0) & (x < k), x).otherwise(k / 2).alias(f"{order}{k}") for k, x in zip((1, 2, 3), found)]


def _discount(count: str, order: str) -> str:
    return f"CASE {count} WHEN 1 THEN {order}1 WHEN 2 THEN {order}2 ELSE {order}3 END"


def train(trusted: DataFrame, tokens: Tokens) -> tuple[DataFrame, dict[str, float]]:
    """The weights of all tokens and pairs of the trusted texts (``text``, ``lang``), and an unseen token's by language.

    Returns per token and pair: ``gram``, ``weight`` (for a token, what it has over an
    unseen one), ``n`` (occurrences) and ``alone`` (a pair that only one text has).
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces_of(batches, 0):
            _, pairs, row = tokens.grams(batch.column(0), batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays(list(map(pa.array, _counted(pairs, row))), ["gram", "n", "texts"])

    pairs = stored(trusted.select("text", "lang").mapInArrow(count, "gram long, n long, texts long").groupBy("gram").agg(
        F.sum("n").alias("n"), F.sum("texts").alias("texts")).select(
        "*", F.expr(f"gram >> {2 * _BITS}").alias("code"), F.expr(f"gram >> {_BITS} & {_MASK}").alias("before"),
        F.expr(f"gram & {_MASK}").alias("word")), "pair_counts")
    # How many different tokens a token follows, and what follows it.
    kinds = pairs.groupBy("code", "word").agg(F.count(F.lit(1)).alias("kinds"), F.sum("n").alias("n"))
    upper = pairs.groupBy("code").agg(*_discounts("n", "d"))
    lower = kinds.groupBy("code").agg(*_discounts("kinds", "e"), F.sum("kinds").alias("pairs"))
    rates = stored(upper.join(lower, "code"), "discounts")
    spread = kinds.join(F.broadcast(rates), "code").groupBy("code").agg(
        (F.sum(F.expr(_discount("kinds", "e"))) / F.first("pairs") / (len(tokens.ranks) + 1)).alias("unseen"))
    rates = stored(rates.join(spread, "code"), "language_rates")
    after = pairs.join(F.broadcast(rates), "code").groupBy("code", F.col("before").alias("word")).agg(
        F.sum("n").alias("followed"), (F.sum(F.expr(_discount("n", "d"))) / F.sum("n")).alias("left"))
    single = stored(kinds.join(after, ["code", "word"]).join(F.broadcast(rates), "code").withColumn(
        "p", F.expr(f"(kinds - {_discount('kinds', 'e')}) / pairs + unseen")), "token_weights")
    double = (pairs.join(single.select("code", "word", "p"), ["code", "word"])
              .join(single.select("code", F.col("word").alias("before"), "followed", "left", "d1", "d2", "d3"), ["code", "before"])
              .select("gram", F.expr(f"log1p((n - {_discount('n', 'd')}) / followed / (left * p))").alias("weight"), "n",
                      (F.col("texts") == 1).alias("alone")))
    weights = single.select(F.expr(f"code << {2 * _BITS} | {_NONE << _BITS} | word").alias("gram"),
                            F.expr("ln(p * left / unseen)").alias("weight"), "n", F.lit(False).alias("alone")).unionByName(double)
    names = {language_code(r["lang"]): r["lang"] for r in trusted.select("lang").distinct().collect()}
    return stored(weights, "weights"), {
        names[r["code"]]: float(np.log(r["unseen"])) for r in rates.collect()}


def perplexity(documents: DataFrame, tokens: Tokens, weights: DataFrame, unseen: dict[str, float]) -> DataFrame:
    """``row`` and ``perplexity`` of all documents (``row``, ``text``, ``lang``, ``trusted``) in languages of the model.

    A pair that only one trusted text has doesn't count in trusted texts, so that these
    are judged like texts that the model has not seen.
    """
    top = weights.orderBy(F.desc("n"), "gram").limit(COMMON).drop("n").toArrow().sort_by("gram")
    known = np.append(top["gram"].to_numpy(), np.iinfo(np.int64).max)
    values, alone = np.append(top["weight"].to_numpy(), 0.0), np.append(top["alone"].to_numpy(), False)
    shared = documents.sparkSession.sparkContext.broadcast((known, values, alone))
    complete = weights.count() == top.num_rows
    names = ["row", "gram", "n", "trusted", "total", "length"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, values, alone = shared.value
        for batch in pieces_of(batches, 0):
            languages, own = batch.column(1).to_pylist(), batch.column(2)
            trusted = batch.column(3).to_numpy(zero_copy_only=False)
            words, pairs, row = tokens.grams(batch.column(0), languages)
            length = np.bincount(row, minlength=batch.num_rows)
            total = length * np.array([unseen[x] for x in languages])
            for gram in (words, pairs):
                spot = np.searchsorted(known, gram)
                common = known[spot] == gram
                total += np.bincount(row, np.where(common & ~(alone[spot] & trusted[row]), values[spot], 0), batch.num_rows)
                if complete or common.all():
                    continue
                gram, of = gram[~common], row[~common]
                order = np.lexsort((gram, of))
                gram, of = gram[order], of[order]
                at = np.flatnonzero(np.append(True, (gram[1:] != gram[:-1]) | (of[1:] != of[:-1])))
                none = pa.nulls(len(at), pa.float64())
                yield pa.RecordBatch.from_arrays(
                    [own.take(pa.array(of[at])), pa.array(gram[at]), pa.array(np.diff(np.append(at, len(gram)))),
                     pa.array(trusted[of[at]]), none, none.cast(pa.int64())], names)
            # Sums have negative grams of their own, which meet no weight and spread over all tasks.
            place = pa.array(own.to_numpy() | np.iinfo(np.int64).min)
            yield pa.RecordBatch.from_arrays(
                [own, place, pa.nulls(len(own), pa.int64()), batch.column(3), pa.array(total), pa.array(length)], names)

    found = documents.where(F.col("lang").isin(list(unseen))).select("text", "lang", "row", "trusted").mapInArrow(
        count, "row long, gram long, n long, trusted boolean, total double, length long")
    if not complete:
        found = found.join(weights.select("gram", "weight", "alone"), "gram", "left").where("gram < 0 or weight is not null").select(
            "row", "length", F.expr("coalesce(total, if(alone and trusted, 0, n * weight))").alias("total"))
    return found.groupBy("row").agg(F.round(F.exp(-F.sum("total") / F.sum("length")), 6).alias("perplexity"))


def judge_quality(documents: DataFrame, trusted: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text",
                  language: str = "lang", quantile: float = 0.99) -> DataFrame:
    """Each text's ``perplexity``, its language's ``threshold`` and whether it's ``good``.

    ``trusted`` holds the keys of the texts to learn from, ``tokenizer_file`` a byte-level
    vocabulary (``tokenizers`` JSON); the threshold is the given
    quantile of their perplexities.  A text is good up to the threshold.  A null or
    blank text has no perplexity and isn't good; one in a language without trusted
    texts has none either, but passes, since nothing speaks against it.
    """
    keys = trusted.select(key).distinct()
    keys = small_side(keys, keys.count()).withColumn("trusted", F.lit(True))
    # Rows with the same key, language and text share a number, and so a perplexity.
    texts = (documents.select(key, F.col(language).alias("lang"), F.col(text).alias("text")).join(keys, key, "left")
             .withColumn("trusted", F.coalesce("trusted", F.lit(False))).withColumn("row", F.xxhash64(key, "lang", "text"))
             .withColumn("empty", ~F.coalesce(F.col("text").rlike(r"\S"), F.lit(False))))
    filled = texts.where(~F.col("empty")).withColumn("lang", F.coalesce("lang", F.lit("")))
    tokens = Tokens(tokenizer_file)
    scores = perplexity(filled, tokens, *train(filled.where("trusted"), tokens))
    judged = stored(texts.drop("text").join(scores, "row", "left"), "perplexities")
    limits = (judged.where("trusted").groupBy(F.col("lang").alias("of"))
              .agg(F.percentile_approx("perplexity", quantile, 10_000).alias("threshold")))
    return judged.join(F.broadcast(limits), F.col("lang").eqNullSafe(F.col("of")), "left").select(
        key, "lang", "perplexity", "threshold",
        (~F.col("empty") & F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True))).alias("good"))
