"""Similar texts against all pairs, on texts made up here."""

import random
import re

import pytest

from hydrodam.llm import ngram_join


def by_all_pairs(texts, words, percent):
    sets = {}
    for doc, text in texts.items():
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({65 + i: 97 + i for i in range(26)}))
        sets[doc] = {tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()
    group = {doc: doc for doc in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {doc: low if g == high else g for doc, g in group.items()}
    return {doc: (len(sets[doc]), group[doc]) for doc in texts}


@pytest.mark.parametrize("words, similarity, block", [(3, 0.9, 512), (5, 0.8, 7)])
def test_same_groups_as_all_pairs(spark, monkeypatch, words, similarity, block):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    rng = random.Random(words)
    texts = {}
    for _ in range(25):
        base = [f"W{rng.randrange(500)}" for _ in range(rng.choice([2, 4, 12, 30, 80, 250]))]
        for _ in range(rng.randrange(1, 14)):  # copies with a few words changed
            copy = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, len(base) // 30])):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(9)}"
            texts[len(texts)] = rng.choice([" ", "\n", "  "]).join(copy)
    texts |= {9000: None, 9001: "", 9002: " \n", 9003: "É é", 9004: "é é", 9005: "a b", 9006: "A  b", 9007: "word " * 5000}
    rows = [(doc, text, 1, "x") for doc, text in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int, family string")
    got = ngram_join.similar_texts(docs, words=words, similarity=similarity)
    assert {r.doc: (r.n, r.component) for r in got.collect()} == by_all_pairs(texts, words, round(100 * similarity))


@pytest.mark.parametrize("similarity", [0.8, 0.9])
def test_only_similar_sets_share_signatures(spark, similarity):
    rng, rows = random.Random(7), []
    for pair in range(600):  # random numbers in place of hashed n-grams
        size = rng.randrange(1, 120)
        both = [rng.getrandbits(64) for _ in range(size)]
        extra = [rng.getrandbits(64) for _ in range(int(size / similarity + 1e-9) - size)]
        cut = rng.randrange(len(extra) + 1)
        for grams in (both + extra[:cut], both + extra[cut:]):
            rows.append((pair, [g - (g >> 63 << 64) for g in sorted(grams)]))
    sets = spark.createDataFrame(rows, "pair int, grams array<long>")
    signs = {}
    for row in sets.select("pair", ngram_join.signer(similarity)("grams").alias("signs")).collect():
        for sign in set(row.signs):
            signs.setdefault(sign, []).append(row.pair)
    shared = [pairs for pairs in signs.values() if len(pairs) > 1]
    assert {pairs[0] for pairs in shared} == set(range(600))
    assert all(len(set(pairs)) == 1 for pairs in shared)


def test_empty_table(spark):
    assert ngram_join.similar_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_signatures_are_made_and_dealt_out_once(spark):
    docs = spark.createDataFrame([(3, "a b c d"), (5, "A b  c d"), (7, "e f g h"), (8, None)], "key long, text string")
    shared = ngram_join.shared_signatures(docs, 2, 0.8)
    assert {(r.doc, r.hub) for r in shared.collect()} == {(3, 3), (5, 3), (7, 7)}
    plan = shared._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and plan.count("Window ") == 1 and "Join" not in plan
