"""Filter audit, token alignment and toxicity against plain versions.  All texts and insults are made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from ordertide.llm import filter_audit, queries, token_alignment, toxicity

ODD = [None, "", " \n\t", "one", "One  two", "é ß 梦 😀 👩‍💻", "...", "a▁b", "tabs\tand\r\nlines", "<|endoftext|> <s> </s>", "x" * 3000]


# -- filter audit ---------------------------------------------------------------------------

def _fails(rows):
    """Failing documents per filter, by the definitions of the filters."""
    failing = {name: set() for name in "ABCDE"}
    for key, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": any(other < key and (own or "") == text for other, own, _ in rows)}
        for name, fails in tests.items():
            if fails:
                failing[name].add(key)
    return failing


def test_audit_equals_applying_every_order(spark):
    pick = random.Random(5)
    words = ["word", "Word", "AB", "a#b", "é", "x|y", *(f"w{i}" for i in range(80))]
    rows = [(i, t, None) for i, t in enumerate(ODD)]
    while len(rows) < 150:
        text = pick.choice(rows)[1] if pick.random() < 0.3 else " ".join(pick.choices(words[pick.randrange(30):], k=pick.randrange(1, 120)))
        rows.append((7 * len(rows) * pick.choice([1, -1]), text, pick.choice([None, "", "a", "a", "a", "ü b"])))
    labels = [(key, pick.choice([0, 1, None]), pick.choice([0, 1, None])) for key, _, _ in rows if pick.random() < 0.7]
    documents = spark.createDataFrame([(*row, 1, "x") for row in rows], "doc_id long, text string, source string, id int, part string")
    got = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in filter_audit.audit_filters(
        documents, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()}
    failing, expected = _fails(rows), {}
    good, toxic = ({x[0] for x in labels if x[i] == 1} for i in (1, 2))
    for part in {source or "" for _, _, source in rows}:
        everything = {key for key, _, source in rows if (source or "") == part}
        own = {name: x & everything for name, x in failing.items()}
        sums = Counter()
        for order in map("".join, permutations("ABCDE")):
            kept = set(everything)
            for step, name in enumerate(order, 1):
                removed = kept & own[name]
                kept -= removed
                sums[name] += len(removed)
                alone = own[name] - set().union(*(x for other, x in own.items() if other != name))
                expected[part, order, step] = [len(kept), len(removed), len(own[name]) - len(removed), len(alone),
                                               len(removed & good), len(removed & toxic)]
        for order in map("".join, permutations("ABCDE")):
            for step, name in enumerate(order, 1):
                expected[part, order, step].append(sums[name])
    assert got == {k: tuple(v) for k, v in expected.items()}
    assert len(got) == 600 * 3


def test_audit_of_nothing_and_of_repeated_rows(spark):
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    columns = "doc_id long, text string, source string"
    assert filter_audit.audit_filters(spark.createDataFrame([], columns), labels).isEmpty()
    rows = filter_audit.audit_filters(spark.createDataFrame([(1, "a", "s")] * 3 + [(None, "b", "s")], columns), labels.limit(0)).collect()
    assert {(r["part"], r["kept"] + r["removed"]) for r in rows if r["step"] == 1} == {("s", 1)}


def test_merges_of_sorted_lists():
    pick = np.random.default_rng(2)
    for _ in range(200):
        a, b = (np.unique(pick.integers(-9, 30, pick.integers(0, 25))) for _ in range(2))
        assert filter_audit.found(a, b).tolist() == np.isin(a, b).tolist()
        assert filter_audit.union(a, b).tolist() == sorted({*a.tolist(), *b.tolist()})


# -- token alignment ------------------------------------------------------------------------

@pytest.fixture(scope="module")
def tokenizers():
    plain = Tokenizer.from_file(queries.byte_tokenizer())
    plain.encode_special_tokens = True
    return plain, sentencepiece.SentencePieceProcessor(model_file=queries.piece_model())


def _spans(text, tokenizers):
    """(id, first byte, end) of each token, both tokenizers; None if one doesn't give the bytes back."""
    plain, pieces = tokenizers
    whole, found = f" {text}".encode(), []
    raw_of = {i: raw for raw, i in token_alignment.byte_level_tokens(queries.byte_tokenizer()).items()}
    for ids, raw in ((plain.encode(f" {text}", add_special_tokens=False).ids, raw_of.__getitem__),
                     (pieces.encode(text), token_alignment.piece_bytes(pieces).__getitem__)):
        at, spans = 0, []
        for i in ids:
            spans.append((i, at, at + len(raw(i))))
            at = spans[-1][2]
        if b"".join(map(raw, ids)) != whole:
            return None
        found.append(spans)
    return found


def _mixed_texts():
    pick = random.Random(9)
    parts = ["the", " ", "  ", "\n", "Haus", "réseau", "don't", "12345", "!?", "梦想", "😀", "antidisestablishment", "zq", " ", "_x"]
    return [*ODD, *("".join(pick.choices(parts, k=pick.randrange(1, 60))) for _ in range(60))]


def test_alignment_equals_comparing_all_tokens(spark, tokenizers):
    texts = _mixed_texts()
    spans = [_spans(x, tokenizers) if x else None for x in texts]
    links = [[(a, b) for a, _, end in both[0] for b, _, other in both[1] if end == other] if both else [] for both in spans]
    total = Counter(pair for own in links for pair in own)
    most = {b: max(n for (_, other), n in total.items() if other == b) for _, b in total}
    documents = spark.createDataFrame([(i, x, "p", 1) for i, x in enumerate(texts)], "doc_id long, text string, pairs string, n_best int")
    aligned = token_alignment.align_texts(documents, queries.byte_tokenizer(), queries.piece_model())
    got = {r["doc_id"]: r for r in token_alignment.rate_links(aligned).collect()}
    assert len(got) == len(texts) and spans[texts.index("a▁b")] is None
    for i, (both, own) in enumerate(zip(spans, links)):
        groups = []
        if both:
            low = 0
            for end in sorted({x[2] for x in both[0]} & {x[2] for x in both[1]}):
                groups.append("|".join(",".join(str(t) for t, _, e in side if low < e <= end) for side in both))
                low = end
        row = got[i]
        assert (row["n_a"], row["n_b"]) == (tuple(map(len, both)) if both else (0, 0))
        assert (row["groups"], row["n_groups"], row["n_links"]) == (";".join(groups), len(groups), len(own))
        assert (row["n_best"], row["count_sum"]) == (sum(total[p] == most[p[1]] for p in own), sum(total[p] for p in own))


def test_token_links_by_bytes_and_by_groups(spark, tokenizers):
    texts = _mixed_texts()[:40]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    by_bytes, by_groups = set(), set()
    for i, text in enumerate(texts):
        a, b = (text and _spans(text, tokenizers)) or ([], [])
        cuts = sorted({x[2] for x in a} & {x[2] for x in b})
        group = {end: sum(cut < end for cut in cuts) for _, _, end in a + b}
        for (x, (own, low, high)), (y, (other, start, end)) in ((p, q) for p in enumerate(a) for q in enumerate(b)):
            if (shared := min(high, end) - max(low, start)) > 0:
                by_bytes.add((i, x, y, own, other, shared))
            if group[high] == group[end]:
                by_groups.add((i, x, y, own, other, 1))
    for by, expected in (("bytes", by_bytes), ("groups", by_groups)):
        rows = token_alignment.token_links(documents, queries.byte_tokenizer(), queries.piece_model(), by=by).collect()
        assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected


def test_row_products_equal_dense_ones_in_any_steps():
    pick = np.random.default_rng(4)
    for terms in (1, 7, 1000):
        a, b = pick.random((13, 9)) < 0.3, pick.random((9, 11)) < 0.4
        rows = [token_alignment.Rows(np.append(0, np.cumsum(x.sum(1))), np.nonzero(x)[1]) for x in (a, b)]
        dense = np.zeros((13, 11), int)
        for i, j, n in token_alignment.row_products(*rows, terms):
            dense[i, j] = n
        assert (dense == a.astype(int) @ b.astype(int)).all()


def test_alignment_of_nothing_and_of_repeated_rows(spark):
    files = queries.byte_tokenizer(), queries.piece_model()
    columns = "doc_id long, text string"
    assert token_alignment.rate_links(token_alignment.align_texts(spark.createDataFrame([], columns), *files)).isEmpty()
    rows = token_alignment.rate_links(token_alignment.align_texts(
        spark.createDataFrame([(1, "same text"), (1, "same text"), (None, None)], columns), *files)).collect()
    assert sorted((r["doc_id"] or 0, r["n_links"], r["count_sum"]) for r in rows) == [(0, 0, 0), (1, 2, 4), (1, 2, 4)]


# -- toxicity -------------------------------------------------------------------------------

def test_features_of_a_disguised_insult_near_an_address():
    names = toxicity.FEATURES
    found = dict(zip(names, toxicity.text_features("You are a gr0mple, truly! GROMPLEX", {"gromple": 5.0, "gromp-": 3.0})))
    assert found["disguised_hits"] == 1 and found["top_weight"] == 5.0 and found["near_address_share"] == 1
    assert found["hits_per_word"] == pytest.approx(2 / 6) and found["strong_hits_per_word"] == pytest.approx(1 / 6)
    assert toxicity.text_features("", {}) == [0.0] * len(names)


def test_toxic_texts_are_told_from_others(spark):
    pick = random.Random(3)
    words = ["".join(pick.choices("abdeimnorst", k=pick.randrange(2, 9))) for _ in range(400)]
    rows, labels = [(-1, None), (-2, ""), (-3, "y" * 50_000)], []
    for i in range(1500):
        own = pick.choices(words, k=pick.randrange(20, 80))
        if bad := i % 5 == 0:
            for _ in range(3):
                own[pick.randrange(len(own))] = pick.choice(["gromple", "snarfwit", "bleckhead"])
        rows.append((i, " ".join(own)))
        labels.append((i, int(bad)))
    documents = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, score double")
    known = spark.createDataFrame(labels, "doc_id long, toxic int")
    scored = {r["doc_id"]: r for r in toxicity.score_toxicity(documents, known).collect()}
    assert len(scored) == len(rows) and all(0 <= r["score"] <= 1 for r in scored.values())
    assert [scored[i]["predicted"] for i in (-1, -2, -3)] == [0, 0, 0]
    right = [r["predicted"] == dict(labels)[i] for i, r in scored.items() if i >= 0 and r["held_out"]]
    assert np.mean(right) > 0.97
    # Without labels there is nothing to learn, and nobody is called toxic.
    assert {r["score"] for r in toxicity.score_toxicity(documents, known.limit(0)).collect()} == {0.0}
    assert toxicity.score_toxicity(documents.limit(0), known).isEmpty()
