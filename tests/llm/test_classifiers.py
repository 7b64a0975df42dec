"""Held-out accuracy of the language and toxicity models, on texts made up here."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

from hydrodam.llm import language_id, sampling, toxicity


def made_up(rng, letters, words):
    return " ".join("".join(rng.choices(letters, k=rng.randrange(2, 8))) for _ in range(words))


def test_languages(spark):
    rng = random.Random(1)
    kinds = {"aa": "abcdeio", "bb": "klmnuoe", "cc": "éàstrux"}
    rows = [(i, made_up(rng, kinds[k], 30), k) for i, k in enumerate(rng.choices(sorted(kinds), k=600))]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "123 !", "aa"), (902, "", None), (903, "abc", None)],
                                 "doc_id long, text string, lang string")
    identify = language_id.identifier(language_id.fit(language_id.training_rows(docs)))
    got = docs.select("doc_id", "lang", language_id.held_out(F.col("doc_id")).alias("new"), identify(F.col("text")).alias("f")).collect()
    new = [r.lang == r.f["lang_pred"] for r in got if r.new and r.doc_id < 900]
    assert sum(new) > 0.95 * len(new)
    assert [r.f["lang_pred"] for r in got if 900 <= r.doc_id < 903] == ["und"] * 3
    assert all(0 <= r.f["score"] <= 1 for r in got)
    nothing = language_id.identifier(language_id.fit(docs.limit(0)))
    assert docs.select(nothing(F.col("text"))["lang_pred"]).distinct().count() == 1


def test_toxicity_ignores_group_names(spark):
    rng = random.Random(2)
    rows = []
    for i in range(800):  # the insult is invented, and one group is named with it more often than not
        bad = rng.random() < 0.3
        named = rng.random() < (0.7 if bad else 0.1)
        text = made_up(rng, "abcdefgh", 15) + (" grompish" if bad else "") + (" women" if named else "")
        rows.append((i, text, int(bad)))
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", 0)], "doc_id long, text string, toxic int")
    model = toxicity.fit(docs)
    right = [(model.score(t) >= 0.5) == bool(y) for _, t, y in rows]
    assert sum(right) > 0.98 * len(right)
    assert abs(model.score("abc women") - model.score("abc men")) < 0.05 and model.score("women") < 0.5
    assert 0 <= model.score(None) == model.score("") < 0.5
    assert 0 <= toxicity.fit(docs.limit(0)).score("x") <= 1


def test_a_name_that_goes_with_the_label_tells_nothing(spark):
    rng = random.Random(3)
    rows = []
    for i in range(900):  # made-up texts in which nothing but a group's name goes with the label
        bad = rng.random() < 0.3
        named = rng.random() < (0.8 if bad else 0.05)
        rows.append((i, made_up(rng, "abcdefgh", 12) + (" muslims" if named else ""), int(bad)))
    model = toxicity.fit(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    assert model.score("the muslims") < 0.5
    assert abs(model.score("the muslims") - model.score("the christians")) < 0.1


def test_samples_are_bounded_and_repeatable(spark):
    rows = spark.range(20_000).withColumnRenamed("id", "key").repartition(40)
    first = {r.key for r in sampling.sample(rows, 500, 20_000).collect()}
    assert len(first) == 500 and first == {r.key for r in sampling.sample(rows.coalesce(2), 500, 20_000).collect()}
    assert rows.where(sampling.in_share(F.col("key"), F.lit(0.03))).count() < 1000
    assert sampling.sample(rows, 30_000, 20_000).count() == 20_000


def test_word_lists_come_in_small_parts(spark):
    texts = [None, "", *(f"Some words {'abcdefg'[:i % 8]}" for i in range(1000))]
    parts = list(toxicity.word_lists(iter([pa.array(texts[:700]), pa.array(texts[700:])])))
    wanted = [sorted(toxicity.features(t)) for t in texts]
    assert max(map(len, parts)) <= toxicity.AT_ONCE and [x for p in parts for x in p.to_pylist()] == wanted
    docs = spark.createDataFrame([*enumerate(texts)], "id int, text string").coalesce(1)
    assert [r.words for r in docs.select("id", toxicity.features_of("text").alias("words")).orderBy("id").collect()] == wanted
