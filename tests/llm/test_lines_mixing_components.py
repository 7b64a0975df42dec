"""Line removal, mixing and grouping against brute force on rows made up here."""

import random
from collections import defaultdict

import pyarrow as pa

from hydrodam.llm import line_dedup, mixing
from hydrodam.llm.components import components


def removed_by_brute_force(texts):
    seen, out = {}, {}
    for doc in sorted(texts):
        lines, gone = (texts[doc] or "").split("\n"), set()
        for i in range(len(lines) - 2):
            window = tuple(lines[i:i + 3])
            if not "".join(window).strip(" "):
                continue
            first = seen.setdefault(window, (doc, i))
            if first[0] != doc or i >= first[1] + 3:
                gone |= {i, i + 1, i + 2}
        out[doc] = None if texts[doc] is None else "\n".join(x for i, x in enumerate(lines) if i not in gone)
    return out


def test_lines(spark):
    rng = random.Random(1)
    texts = {i: "\n".join(rng.choices("abc ", k=rng.randrange(30))) for i in range(200)}
    texts |= {300: None, 301: "", 302: "x\n" * 500, 303: "one\ntwo", 304: "one\ntwo"}
    docs = spark.createDataFrame([(k, v, 1, 2) for k, v in texts.items()], "doc_id long, text string, doc int, line int")
    got = line_dedup.drop_repeated_lines(docs)
    assert got.columns == ["doc_id", "doc", "line", "text", "n_lines_removed"]
    assert {r.doc_id: r.text for r in got.collect()} == removed_by_brute_force(texts)
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_apportion_gives_each_block_to_the_highest_quotient():
    rng = random.Random(2)
    for _ in range(300):
        weights = [rng.randrange(1, 60) for _ in range(rng.randrange(1, 8))]
        most = [rng.choice([3, 99]) for _ in weights]
        blocks, won = rng.randrange(60), [0] * len(weights)
        for _ in range(min(blocks, sum(most))):
            free = [i for i in range(len(won)) if won[i] < most[i]]
            won[max(free, key=lambda i: (weights[i] / (2 * won[i] + 1), -i))] += 1
        assert mixing.apportion(blocks, weights, most) == won


def test_plans_of_a_mix_need_no_python_worker(spark):
    rows = [("a", 1), (None, 2)]
    plan = mixing.small_table(spark, rows, name=pa.string(), quota=pa.int64())
    assert plan.collect() == rows and plan.dtypes == [("name", "string"), ("quota", "bigint")]
    assert "PythonRDD" not in plan._jdf.queryExecution().toRdd().toDebugString()
    assert mixing.small_table(spark, [], name=pa.string()).collect() == []


def test_targets_share_the_excess():
    assert mixing.targets([10, 1000, 1000], [5, 2, 1], 3) == [30, 1980 * 2 / 3, 660]


def test_mix(spark):
    rng = random.Random(3)
    rows = [(i, "w " * rng.choice([0, 3, 70, 700]), rng.choice("aaaaaab") if i % 50 else None, 0) for i in range(900)]
    rows += [(1000, None, "c", 0), (1001, "word " * 9000, "b", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    got = mixing.mix(docs, shard_words=20_000).collect()
    assert sorted(got) == sorted(mixing.mix(docs.repartition(5), shard_words=20_000).collect())
    assert len(got) == len(rows) and all(0 <= r.taken <= 3 * r["size"] for r in got)
    by_source = defaultdict(list)
    for r in got:
        by_source[r.source].append(r)
    for name, own in by_source.items():
        size = sum(r["size"] for r in own)
        assert {r.source_size for r in own} == {size}
        assert abs(sum(r.taken for r in own) - own[0].target) <= 64 + 32 * (size // 20_000 + 1)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_components(spark):
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(0, 300)] + [(500, i) for i in range(600, 900)] + [(7, 7), (None, 3), (3, None)]
    links += [(rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(150)]
    parent = {x: x for e in links for x in e if x is not None}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and b is not None:
            a, b = sorted((find(a), find(b)))
            parent[b] = a
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    linked = {x for a, b in links if a is not None and b is not None and a != b for x in (a, b)}
    assert got == {x: find(x) for x in linked}
