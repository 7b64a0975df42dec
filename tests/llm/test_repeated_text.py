"""Removed bytes against a dictionary of all strings, on texts made up here."""

import random

import numpy as np
import pandas as pd

from hydrodam.llm import repeated_text


def by_dictionary(texts):
    first, out = {}, {}
    for doc in sorted(texts):
        data = (texts[doc] or "").encode()
        gone = set()
        for i in range(len(data) - 49):
            if first.setdefault(data[i:i + 50], doc) < doc:
                gone |= set(range(i, i + 50))
        spans = sum(i - 1 not in gone for i in gone)
        out[doc] = (len(data), spans, bytes(b for i, b in enumerate(data) if i not in gone))
    return out


def test_same_bytes_as_a_dictionary(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "LOT", 3000)
    rng = random.Random(6)
    sentence = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    shared = [sentence(rng.choice([30, 49, 50, 51, 90, 400])) for _ in range(12)]
    texts = {i: "".join(rng.choice([sentence(rng.randrange(60)), rng.choice(shared)]) for _ in range(rng.randrange(9)))
             for i in range(150)}
    texts |= {200: None, 201: "", 202: "a" * 700, 203: "a" * 60, 204: texts[7], 205: texts[7], 206: "é" * 200, 207: "x\0" * 80}
    docs = spark.createDataFrame([(d, t, 1) for d, t in texts.items()], "doc_id long, text string, anchor int")
    got = {r.doc: (r.n_bytes, len(r.spans), bytes(r.kept)) for r in repeated_text.drop_repeated_text(docs).collect()}
    assert got == by_dictionary(texts)
    assert repeated_text.drop_repeated_text(docs.limit(0)).count() == 0


def test_unlike_stretches_around_one_anchor():
    rng = random.Random(4)
    lot = pd.DataFrame({"doc": range(5), "anchor": 7, "same": range(5), "stretch": [rng.randbytes(80).replace(b"\xff", b"a") for _ in range(5)]})
    assert sum(map(len, repeated_text.merge_lots(iter([lot])))) == 0
    assert sum(map(len, repeated_text.merge_lots(iter([lot.assign(stretch=lot.stretch[0])])))) == 4


def test_only_stretches_that_may_share_a_string_are_fetched(spark):
    rng = random.Random(8)
    anchor, half = b"sixteen letters!", rng.randbytes(17)
    beside = lambda: rng.randbytes(34)
    stretches = [beside() + anchor + beside(), beside() + anchor + beside(),  # only the anchor in common
                 beside()[:17] + half + anchor + beside(), beside()[:17] + half + anchor + beside()]
    data, size = np.frombuffer(b"".join(stretches), np.uint8), np.full(4, 84)
    begin = np.arange(4) * 84
    hashes = repeated_text.running_hashes(data)
    hashed = repeated_text.grams_of(*hashes)[begin + 34]
    sides = repeated_text.sides_of(*hashes, begin, size, hashed).tolist()
    rows = spark.createDataFrame([(i, 7, x, False) for i, x in enumerate(sides)], "doc int, anchor int, sides long, any_side boolean")
    assert {r.doc for r in repeated_text.that_may_share(rows).collect()} == {2, 3}
    twice = np.frombuffer(anchor + beside()[:18] + anchor, np.uint8)
    assert repeated_text.sides_of(*repeated_text.running_hashes(twice), np.array([0]), np.array([50]), hashed[:1]).tolist() == [repeated_text.ANY_SIDE]
