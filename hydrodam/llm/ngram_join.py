"""Near-duplicate texts by the Jaccard similarity of their word n-grams.

Candidates are found by signatures that no sufficiently similar pair can miss:

1. All possible n-grams are halved by their hashes, and the halves again.  When
   a pair of similar sets is halved, at least one half is as similar as the
   whole, so some chain of halves stays similar until the pair has only a few
   n-grams left there: so few that at most one of them differs.  Every set signs
   for each part in which it may be at the end of such a chain.
2. A part is cut in three, and each choice of two thirds gives a signature: a
   differing n-gram leaves one of them the same in both sets.  Where two thirds
   hold next to nothing, unrelated sets would share them; there the whole part
   signs instead, once as it is and once without each n-gram of the last third.

Texts that share a signature form a family.  Within a family, sets are compared
exactly, block by block, and each pair of blocks returns the links that hold
it together rather than all pairs.  Texts with the same set count as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydrodam.llm.components import components
from hydrodam.llm.text_hashes import ODD, lists, mix, short_batches, word_runs
from hydrodam.workspace import checkpoint_root

BLOCK = 512  # sets compared with as many others in one task
SIGNED = 1 << 17  # n-grams whose signatures are worked out at a time; larger sets go alone
COVERED = 2  # n-grams that two thirds of a part must hold to sign


def shingler(words: int):
    """A column function: the hashes of a text's distinct runs of ``words`` words, in
    ascending order.  Texts with fewer words have one run of all their words, and
    null texts or texts without words none.  Only A to Z are lower-cased."""
    @F.arrow_udf("array<bigint>")
    def grams(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in short_batches(batches):
            yield lists(list(word_runs(texts, words)))

    return grams


def with_shingles(docs: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """``doc``, ``grams`` (see ``shingler``) and their number ``n``."""
    # Nondeterministic, so that Spark hashes every text once and not in each place that reads it.
    return (docs.select(F.col(f"`{key}`").alias("doc"), shingler(words).asNondeterministic()(F.col(f"`{text}`")).alias("grams"))
            .withColumn("n", F.size("grams").cast("long")))


def shared_signatures(docs: DataFrame, words: int, similarity: float) -> DataFrame:
    """(doc, hub) for each signature of each text in ``docs`` (key, text): the smallest
    document that has it too.  There are about as many signatures as words, so they are
    worked out in the process that hashes the text, and dealt out once."""
    sign = set_signer(similarity)

    @F.arrow_udf("array<bigint>")
    def signatures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in short_batches(batches):
            yield sign(lists(list(word_runs(texts, words))))

    signs = signatures.asNondeterministic()("text")
    return (docs.select(F.col("key").alias("doc"), F.explode(signs).alias("sign"))
            .select("doc", F.min("doc").over(Window.partitionBy("sign")).alias("hub")))


def signer(similarity: float):
    """A column function: the signatures of a set, given in ascending order."""
    return F.arrow_udf(set_signer(similarity), "array<bigint>")


def set_signer(similarity: float):
    """A function from a column of sets, each in ascending order, to one of their signatures."""
    percent = round(similarity * 100)
    least = -(-100 // (100 - percent))       # similar sets with fewer n-grams are equal
    most = -(-200 // (100 - percent)) - 2    # similar sets up to this size differ in one n-gram at most
    split = -(-percent * (most + 1) // 100)  # from this size on, a similar set can be larger than that

    def signatures(items: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The signatures of consecutive sets, and how many each has."""
        owner = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
        found, left, depth = [], np.arange(len(items)), 0
        while len(left):
            path = items[left] >> np.uint64(64 - depth) if depth else np.zeros(len(left), np.uint64)
            starts = np.flatnonzero(np.append(True, (path[1:] != path[:-1]) | (np.diff(owner[left]) != 0)))
            sizes = np.diff(np.append(starts, len(left)))
            small = sizes <= most
            if small.any():
                place = mix(path[starts[small]] + np.uint64((depth + 1) * ODD % 2**64))
                who, signs = part_signatures(items[left[np.repeat(small, sizes)]], sizes[small], place, least)
                found.append((owner[left[starts[small]]][who], signs))
            left, depth = left[np.repeat(sizes >= split, sizes)], depth + 1
        who, signs = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.uint64))
        return signs[np.argsort(who, kind="stable")], np.bincount(who, minlength=len(ends) - 1)

    def sign(grams: pa.Array) -> pa.Array:
        ends = grams.offsets.to_numpy().astype(np.int64)
        items, ends = grams.values.to_numpy()[ends[0]:ends[-1]].view(np.uint64), ends - ends[0]
        signs, counts, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
        while at < len(grams):  # in pieces of bounded size, whatever the batch holds
            stop = max(at + 1, int(np.searchsorted(ends, ends[at] + SIGNED, "right")) - 1)
            for kept, new in zip((signs, counts), signatures(items[ends[at]:ends[stop]], ends[at:stop + 1] - ends[at])):
                kept.append(new)
            at = stop
        stops = np.append(0, np.cumsum(np.concatenate(counts))).astype(np.int32)
        return pa.ListArray.from_arrays(stops, np.concatenate(signs).view(np.int64))

    return sign


def part_signatures(items: np.ndarray, sizes: np.ndarray, place: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of parts that differ in one n-gram at most, and the part of each."""
    part, hashes = np.repeat(np.arange(len(sizes)), sizes), mix(items)
    third = 3 * part + (items % np.uint64(3)).astype(np.int64)
    sums = np.zeros(3 * len(sizes), np.uint64)
    np.add.at(sums, third, hashes)
    whole = sums.reshape(-1, 3).sum(axis=1) + place
    rest = np.repeat(whole, 3) - sums
    differs = np.repeat(sizes >= least - 1, 3)
    enough = np.repeat(sizes, 3) - np.bincount(third, minlength=len(sums)) >= COVERED
    thirds = np.flatnonzero(differs & enough)
    alone = np.flatnonzero((~(differs & enough)).reshape(-1, 3).any(axis=1))
    without = np.flatnonzero((differs & ~enough)[third])
    return (np.concatenate([thirds // 3, alone, part[without]]),
            np.concatenate([mix(rest[thirds] ^ mix((thirds % 3 + 1).astype(np.uint64))), mix(whole[alone]),
                            mix(whole[part[without]] - hashes[without])]))


def linker(similarity: float):
    """A function for applyInArrow: the links between two blocks of a family that
    join its sets as all similar pairs would."""
    percent = round(similarity * 100)

    def link(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("n", "ascending"), ("doc", "ascending")])
        docs, sizes, group = rows["doc"].to_numpy(), rows["n"].to_numpy(), np.arange(len(rows))
        items, places = np.unique(rows["grams"].combine_chunks().flatten().to_numpy(), return_inverse=True)
        owner, starts = np.repeat(np.arange(len(rows)), sizes), np.append(0, np.cumsum(sizes))
        order = np.argsort(places, kind="stable")
        first = np.searchsorted(places[order], np.arange(len(items) + 1))
        holders, links = owner[order], []
        for i in range(1, len(rows)):
            mine = places[starts[i]:starts[i + 1]]
            near = np.concatenate([holders[first[p]:first[p + 1]] for p in mine])
            shared = np.bincount(near[near < i], minlength=i)
            similar = np.flatnonzero(100 * shared >= percent * (sizes[:i] + sizes[i] - shared))
            for g in np.unique(group[similar]):
                links.append((docs[i], docs[similar[np.argmax(group[similar] == g)]]))
                group[group == g] = i
        return pa.table([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], names=["a", "b"])

    return link


def similar_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5,
                  similarity: float = 0.8) -> DataFrame:
    """One row per document: ``doc``, ``n`` (the size of its set of n-grams) and
    ``component``, the smallest document reachable by pairs with at least this
    Jaccard similarity, itself included.  Texts without words link with nothing.
    ``key`` must be a unique number."""
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))  # other columns could clash
    sets = with_shingles(docs, "key", "text", words)
    same = ["n", "one", "two"]
    found = sets.select("doc", "n", F.xxhash64("grams").alias("one"), F.hash("grams").alias("two")).checkpoint()
    firsts = found.where("n > 0").groupBy(same).agg(F.min("doc").alias("first"))

    families = components(shared_signatures(docs, words, similarity), "doc", "hub")

    # One document for each set, in families with more than one set.
    members = families.join(firsts, F.col("id") == F.col("first")).select("first", F.col("component").alias("family"))
    sizes = members.groupBy("family").agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    members = (members.join(sizes, "family").withColumn("blocks", blocks)
               .withColumn("own", F.pmod(F.hash("first"), "blocks")).checkpoint())
    texts = docs.join(members, F.col("key") == F.col("first"), "left_semi")
    paired = (with_shingles(texts, "key", "text", words).join(members, F.col("doc") == F.col("first"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("family", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                      "doc", "n", "grams"))
    links = paired.groupBy("family", "low", "high").applyInArrow(linker(similarity), "a long, b long")
    joined = components(links, "a", "b")
    classes = (firsts.join(joined, F.col("first") == F.col("id"), "left")
               .select(*same, F.coalesce("component", "first").alias("component")))
    return (found.join(classes, same, "left")
            .select("doc", "n", F.coalesce("component", "doc").alias("component")))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word runs."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return (similar_texts(docs, words=3, similarity=0.9)
            .select(F.col("doc").alias("doc_id"), F.col("n").alias("n_shingles"), F.col("component").alias("component_id")))
