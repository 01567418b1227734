"""Secrets in whole texts: patterns of keys and assignments, and values that are hard to guess.

A value that stands after a credential word is judged by what it would cost to guess:
the cheapest way to cut it into common words, dates, repeats, keyboard walks and
characters tried one by one.  "password: welcome1" is cheap; a random string isn't.
Common words are those of the texts themselves, ranked by how many texts have them, so
that "the secret is keeping calm" gives nothing away.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "guess")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
# A value after a credential word, up to the next white space, quote or angle bracket.
CONTEXT = re.compile(r"""(?:pass(?:word|wd|phrase|code)|\bpwd|secret|token|api[_ -]?key|credentials?|\blogin)["']?"""
                     r"""(?:\x20*[:=]\x20*|\x20+is:?\x20+)["'`]?([^\s"'`<>]+)""", re.I | re.A)
# Lower-case text that any match of ASSIGN or CONTEXT holds.
_HINTS = ("pass", "pwd", "secret", "token", "api", "credential", "login")

# Words that people put into passwords, the commonest first.
COMMON_WORDS = (
    "password welcome admin letmein login monkey dragon master hello freedom shadow sunshine princess football "
    "baseball superman batman trustno secret summer winter spring autumn love iloveyou michael jordan hunter charlie "
    "thomas robert daniel andrew joshua jessica michelle ashley nicole george soccer hockey killer pepper ginger "
    "cookie cheese orange purple silver golden flower tigger buster maggie test user root guest default changeme "
    "access token server system office company internet computer the and you for with this that example none null "
    "true false your value string").split()
KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
_DATE = re.compile(r"(?:19|20)\d\d(?:([-/._]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01]))?|(?:0[1-9]|[12]\d|3[01])([-/._]?)(?:0[1-9]|1[0-2])\2(?:19|20)\d\d")
_REPEAT = re.compile(r"(.{1,8}?)\1+", re.S)
_RANKS = {word: math.log10(rank + 1) for rank, word in enumerate(COMMON_WORDS, 1)}
# Words of the texts: the commonest ones, this many at most (about 10 MB).
WORDS, _LONGEST = 100_000, 24
_WORD = re.compile(rf"\b[^\W\d_]{{3,{_LONGEST}}}\b")
_UNLEET = str.maketrans("@4310$57!", "aaeiosstl")
_NEXT = {pair: step for row in KEY_ROWS for step in (1, -1) for pair in zip(row[::step], row[::step][1:])}


def _brute(char: str) -> float:
    """Decimal digits of the guesses that one more character takes."""
    return 1.0 if char.isdigit() else math.log10(26) if char.isalpha() else math.log10(33)


def word_costs(documents: DataFrame, text: str = "text", words: int = WORDS) -> dict[str, float]:
    """Decimal digits of the guesses that each common word takes, by its rank among the words of all texts.

    A word counts once a text, and only where it isn't the value after a credential
    word.  Words of a single text are left out: they may be secrets themselves.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[str] = Counter()
            for value in batch.column(0):
                lower = (value.as_py() or "").lower()
                if any(hint in lower for hint in _HINTS):
                    lower = CONTEXT.sub(" ", lower)
                found.update(set(_WORD.findall(lower)))
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    ranked = (documents.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
              .where("n > 1").orderBy(F.desc("n"), "word").limit(words).select("word").toArrow()["word"].to_pylist())
    costs = {word: math.log10(rank + 1) for rank, word in enumerate(ranked, 1)}
    return costs | {word: min(cost, costs.get(word, cost)) for word, cost in _RANKS.items()}


def guess_cost(value: str, words: dict[str, float] = _RANKS) -> float:
    """Decimal digits of the guesses a value takes: the cheapest cut into guessable parts.

    Every part costs its own guesses and half a digit for where it starts, except
    that characters tried one by one form one part.  Linear in the value's length.
    """
    lower = value.lower() if len(value.lower()) == len(value) else value
    plain = lower.translate(_UNLEET)
    n = len(value)
    best = [0.0] + [math.inf] * n

    def offer(end: int, cost: float) -> None:
        best[end] = min(best[end], cost)

    repeated = 0
    for i in range(n):
        start = best[i] + 0.5
        offer(i + 1, best[i] + _brute(value[i]))
        for j in range(i + 3, min(n, i + _LONGEST) + 1):
            rank = words.get(lower[i:j])
            if rank is None and (rank := words.get(plain[i:j])) is not None:
                rank += 0.3  # a letter written as a digit or sign
            if rank is not None:
                offer(j, start + rank + 0.3 * (value[i:j] != lower[i:j]))
        if value[i].isdigit() and (date := _DATE.match(value, i)):
            offer(date.end(), start + (2.0 if date.end() - i == 4 else 4.5))
        if i >= repeated and (repeat := _REPEAT.match(value, i)) and repeat.end() - i > 2:
            unit = sum(map(_brute, repeat[1]))
            offer(repeat.end(), start + unit + math.log10((repeat.end() - i) / len(repeat[1])))
            repeated = repeat.end()  # what starts inside a repeat is cheaper as part of it
        j, step = i + 1, _NEXT.get((lower[i], lower[i + 1])) if i + 1 < n else None
        if step and not (i and _NEXT.get((lower[i - 1], lower[i])) == step):
            while j < n and _NEXT.get((lower[j - 1], lower[j])) == step:
                j += 1
                if j - i > 2:
                    offer(j, start + 1.5 + math.log10(j - i))
    return best[n]


def find_secrets(text: str, least_cost: float = 8.0, words: dict[str, float] = _RANKS) -> list[tuple[int, int, str]]:
    """(start, kind's place in KINDS, end) of every secret, in that order; code points, end exclusive.

    Base kinds are pattern matches.  ``guess`` marks a value after a credential word
    that takes 10 ** ``least_cost`` guesses or more.
    """
    found = [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)] if "AKIA" in text else []
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    lower = text.lower()
    if any(hint in lower for hint in _HINTS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
        found += [(m.start(1), 3, m.end(1)) for m in CONTEXT.finditer(text) if guess_cost(m[1], words) >= least_cost]
    return sorted(found)


def scan_secrets(documents: DataFrame, key: str = "doc_id", text: str = "text", least_cost: float = 8.0) -> DataFrame:
    """All secrets of each text.

    Returns per row of ``documents``: the key, ``n_assign``, ``n_access``, ``n_hex`` and
    ``n_guess`` (matches by kind), ``base_sha256`` (of the first three kinds'
    ``kind:start:end``, ordered by start and kind, comma-joined) and ``spans`` (those
    of all kinds, joined likewise).  A null text counts as empty, which has none.
    Repeated rows are scanned each; other columns are not read.
    """
    words = documents.sparkSession.sparkContext.broadcast(word_costs(documents, text))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: list[list[int]] = [[], [], [], []]
            digests, spans = [], []
            for value in batch.column(1):
                found = find_secrets(value.as_py() or "", least_cost, words.value)
                for kind in range(4):
                    counts[kind].append(sum(x[1] == kind for x in found))
                named = [f"{KINDS[kind]}:{start}:{end}" for start, kind, end in found]
                base = ",".join(name for name, x in zip(named, found) if x[1] < 3)
                digests.append(hashlib.sha256(base.encode()).hexdigest())
                spans.append(",".join(named))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, pa.int64()) for c in counts], pa.array(digests, pa.string()), pa.array(spans, pa.string())],
                [key, "n_assign", "n_access", "n_hex", "n_guess", "base_sha256", "spans"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, text).mapInArrow(
        scan, f"`{key}` {kind}, n_assign long, n_access long, n_hex long, n_guess long, base_sha256 string, spans string")


def redact_secrets(documents: DataFrame, text: str = "text", least_cost: float = 8.0, mark: str = "[SECRET]") -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``mark``; null stays null, all columns stay.

    Secrets that overlap or touch give one mark.
    """
    at = documents.columns.index(text)
    words = documents.sparkSession.sparkContext.broadcast(word_costs(documents, text))

    def clean(value: str | None) -> str | None:
        parts, done = [], 0
        for start, _, end in find_secrets(value or "", least_cost, words.value):
            if start > done or not parts:
                parts += [value[done:start], mark]
            done = max(done, end)
        return value if not parts else "".join(parts) + value[done:]

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = pa.array([clean(value.as_py()) for value in batch.column(at)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:at], column, *batch.columns[at + 1:]], batch.schema.names)

    return documents.mapInArrow(redact, documents.schema)
