"""Removing text that an earlier document already has, to the byte.

A byte goes if it is covered by a string of 50 bytes that also starts in a
document with a smaller id.  Every such string is found:

1. Of equal texts only the first is looked at; the others go as a whole.
2. Each string of 50 bytes is filed under its anchor, the 16 bytes in it with
   the lowest hash.  Equal strings have equal anchors, and neighbouring strings
   mostly share one, so a document has few anchors for its length.
3. Only anchors that more than one document has are looked at again.  Of equal
   stretches of text around an anchor the first document keeps its own.  Different
   ones can share a string only if they agree on half of what it has besides the
   anchor, before or behind it.  Only the bytes of such stretches are fetched.
4. Each lot of such stretches is dealt into two shards.  A shard's suffixes are
   sorted and give its Burrows-Wheeler transform.  The transforms are merged
   by refining their interleaving one byte at a time: after 50 rounds, suffixes
   that agree on 50 bytes stand in one interval, without a joint sort.  The
   smallest document of each interval keeps its string.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydrodam.llm.text_hashes import lists, mix, pieces, running_hashes

LENGTH = 50
ANCHOR = 16
SIDE = (LENGTH - ANCHOR) // 2  # bytes that a string has before its anchor or behind it, at least
SEED = 40       # stretches without so many bytes in common are not merged
LOT = 1 << 17   # bytes of stretches merged at a time, more only for a single anchor
ANY_SIDE = -1
SPAN = "struct<start:bigint,stop:bigint>"
# What the column functions below return.
ANCHORS = "array<bigint>"
STRETCHES = "array<struct<anchor:bigint,same:bigint,start:bigint,size:bigint,sides:bigint>>"
CUTS = "array<binary>"
REST = f"struct<kept:binary,spans:array<{SPAN}>>"


def grams_of(sums: np.ndarray, back: np.ndarray) -> np.ndarray:
    """Hashes of all strings of ANCHOR bytes."""
    return mix((sums[ANCHOR:] - sums[:-ANCHOR]) * back[:len(sums) - ANCHOR])


def anchors_of(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """The runs of strings with one anchor, over texts that end at ``ends``: text,
    first start in the text, number of starts, and the anchor's hash."""
    count = max(len(data) - LENGTH + 1, 0)
    sums, back = running_hashes(data)
    grams = grams_of(sums, back) if count else np.zeros(0, np.uint64)
    # The least hash among the 35 grams of each string, by windows of 1, 2, 4 ... 32 grams.
    least, width, span = grams, 1, LENGTH - ANCHOR + 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[:count], least[span - width:span - width + count])
    text = np.searchsorted(ends, np.arange(count), "right") - 1
    fits = np.arange(count) + LENGTH <= ends[text + 1]
    new = np.ones(count, bool)
    new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1])
    begins = np.flatnonzero(new & fits)
    after = np.flatnonzero(np.append(new[1:] | ~fits[1:], True) & fits)
    return text[begins], begins - ends[text[begins]], after - begins + 1, least[begins]


def short(anchors: np.ndarray) -> np.ndarray:
    """40 bits of an anchor's hash, which shuffle in less space.  Two that happen to be equal only cost time."""
    return anchors >> np.uint64(24)


def find_anchors(texts: pa.Array) -> pa.Array:
    """The distinct anchors of each text, in short."""
    found = []
    for data, ends in pieces(texts):
        text, _, _, anchor = anchors_of(data, ends)
        found += map(np.unique, np.split(short(anchor), np.searchsorted(text, np.arange(1, len(ends) - 1))))
    return lists(found)


def suffix_order(data: np.ndarray) -> np.ndarray:
    """Suffixes of symbols sorted by their first 64, equal ones by place.  Symbol 0
    ends a string; nothing behind it counts."""
    ends = np.flatnonzero(data == 0)
    stop = ends[np.searchsorted(ends, np.arange(len(data)))]
    rank, step = np.zeros(len(data), np.int64), 4
    for i in range(step):  # by four symbols at once to begin with
        place = np.arange(len(data)) + i
        rank = rank << 8 | np.where(place < stop, data[np.minimum(place, len(data) - 1)], 0)
    rank = np.unique(rank, return_inverse=True)[1]
    while True:
        ahead = np.arange(len(data)) + step
        behind = np.where(ahead <= stop, rank[np.minimum(ahead, len(data) - 1)] + 1, 0)
        key = rank * (len(data) + 2) + behind
        order = np.argsort(key, kind="stable")
        step *= 2
        if step >= 64:
            return order
        rank = np.empty(len(data), np.int64)
        rank[order] = np.cumsum(np.append(0, key[order][1:] != key[order][:-1]))


def repeated_intervals(shards: list[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Merges the shards' transforms.  Gives the suffixes of all shards, numbered on
    from shard to shard, in merged order, and for each the interval of suffixes
    that agree with it on ``depth`` symbols."""
    orders = [suffix_order(s) for s in shards]
    before = [np.where(o > 0, s[o - 1], 0) for s, o in zip(shards, orders)]  # the transforms
    whose = np.repeat(np.arange(len(shards), dtype=np.uint8), [len(s) for s in shards])
    strings = np.concatenate([np.full((s == 0).sum(), i, np.uint8) for i, s in enumerate(shards)])
    interval = np.zeros(len(whose), np.int32)
    merged = np.empty(len(whose), np.uint8)
    for _ in range(depth):
        for i, symbols in enumerate(before):
            merged[whose == i] = symbols
        order = np.argsort(merged, kind="stable")
        symbol, old = merged[order], interval[order]
        new = np.ones(len(whose), bool)
        new[1:] = (symbol[1:] != symbol[:-1]) | (old[1:] != old[:-1])
        new[:len(strings)] = True  # ends of strings all differ, and keep the shards' order
        whose = whose[order]
        whose[:len(strings)] = strings
        interval = np.cumsum(new, dtype=np.int32)
    merged_order = np.empty(len(whose), np.int64)
    for i, order in enumerate(orders):
        merged_order[whose == i] = order + sum(map(len, shards[:i]))
    return merged_order, interval


def later_strings(docs: np.ndarray, stretches: list[bytes]) -> Iterator[np.ndarray]:
    """For each stretch, the places whose next 50 bytes are in a stretch of a smaller document."""
    half = (len(docs) + 1) // 2
    # UTF-8 has no byte over 0xF4, so there is room for an end of 0.
    symbols = [np.append(np.frombuffer(s, np.uint8) + np.uint8(1), np.uint8(0)) for s in stretches]
    order, interval = repeated_intervals([np.concatenate(x) for x in (symbols[:half], symbols[half:]) if x], LENGTH)
    sizes = np.array([*map(len, symbols)])
    owner = np.repeat(docs, sizes)[order]
    first = np.full(interval[-1] + 1, np.iinfo(np.int64).max)
    np.minimum.at(first, interval, owner)
    later = np.zeros(len(order), bool)
    later[order] = first[interval] < owner
    at = 0
    for size in sizes:
        yield np.flatnonzero(later[at:at + size])
        at += size


def alike(stretches: list[bytes]) -> np.ndarray:
    """Whether each stretch has SEED bytes in common with another one."""
    data = np.frombuffer(b"".join(stretches), np.uint8)
    sizes = np.array([*map(len, stretches)])
    owner = np.repeat(np.arange(len(sizes)), sizes - SEED + 1)
    begins = np.arange(len(owner)) + owner * (SEED - 1)
    sums, back = running_hashes(data)
    seeds = (sums[begins + SEED] - sums[begins]) * back[begins]
    order = np.argsort(seeds)
    seeds, owner = seeds[order], owner[order]
    new = np.append(True, seeds[1:] != seeds[:-1])
    begins, run = np.flatnonzero(new), np.cumsum(new) - 1
    several = np.minimum.reduceat(owner, begins) < np.maximum.reduceat(owner, begins)
    found = np.zeros(len(sizes), bool)
    found[owner[several[run]]] = True
    return found


def merge_lots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For mapInPandas over different stretches sorted by anchor: for those with
    strings of older documents, the spans that such strings cover."""
    def merged(lot: pd.DataFrame) -> pd.DataFrame:
        lot = lot[alike(lot.stretch.tolist())]
        places = later_strings(lot.doc.to_numpy(), lot.stretch.tolist()) if len(lot) else []
        later = pd.Series([covered(x) for x in places], lot.index, object)  # also without any stretch
        return lot[["anchor", "same"]].assign(later=later)[later.map(len) > 0]

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += int(batch.stretch.str.len().sum())
        if size > LOT:  # all but the last anchor, which may go on
            lot = pd.concat(held, ignore_index=True)
            last = int(np.searchsorted(lot.anchor, lot.anchor.iloc[-1]))
            yield from map(merged, lots_of(lot[:last]))
            held = [lot[last:]]
            size = int(held[0].stretch.str.len().sum())
    if held:
        yield from map(merged, lots_of(pd.concat(held, ignore_index=True)))


def covered(places: np.ndarray) -> list[dict[str, int]]:
    """The spans that strings starting at these places cover."""
    runs = np.split(places, np.flatnonzero(np.diff(places) > LENGTH) + 1) if len(places) else []
    return [{"start": int(run[0]), "stop": int(run[-1]) + LENGTH} for run in runs]


def lots_of(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Parts of about LOT bytes that keep each anchor's rows together."""
    sizes, anchors, at = np.cumsum(rows.stretch.str.len()).to_numpy(), rows.anchor.to_numpy(), 0
    while at < len(rows):
        full = np.searchsorted(sizes, LOT + (sizes[at - 1] if at else 0))
        stop = int(np.searchsorted(anchors, anchors[min(full, len(rows) - 1)], "right"))
        yield rows[at:stop]
        at = stop


def sides_of(sums: np.ndarray, back: np.ndarray, begin: np.ndarray, size: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """For stretches around one anchor each, hashes of the SIDE bytes before and behind
    it in the upper and lower half of a number, 0 for a side that is shorter.
    ANY_SIDE if the stretch has its anchor more than once."""
    grams = grams_of(sums, back)
    span = LENGTH - ANCHOR + 1  # grams in a string
    place, times = begin.copy(), np.zeros(len(begin), np.int64)
    for k in range(2 * span - 1):
        hit = (grams[np.minimum(begin + k, len(grams) - 1)] == anchor) & (k <= size - ANCHOR)
        place += k * hit
        times += hit
    once_only = (times == 1) & (size <= LENGTH + span - 1)

    def half(start: np.ndarray) -> np.ndarray:
        fits = once_only & (start >= begin) & (start + SIDE <= begin + size)
        start = np.where(fits, start, 0)
        return np.where(fits, mix((sums[start + SIDE * fits] - sums[start]) * back[start]) >> np.uint64(32) | np.uint64(1), np.uint64(0))

    sides = half(place - SIDE) << np.uint64(32) | half(place + ANCHOR)
    return np.where(once_only, sides.view(np.int64), ANY_SIDE)


def find_stretches(texts: pa.Array, anchors: pa.Array) -> pa.Array:
    """The runs of strings whose anchor is listed for the text: anchor, a hash of
    the bytes that the run covers, where they are, and what is beside the anchor."""
    at, counts, columns = 0, [np.zeros(0, int)], []
    by_text = lambda hashes, text: mix(hashes + mix(text.astype(np.uint64)))
    for data, ends in pieces(texts):
        text, start, starts, anchor = anchors_of(data, ends)
        own = anchors[at:at + len(ends) - 1]
        listed = by_text(own.flatten().to_numpy().view(np.uint64), np.repeat(np.arange(len(own)), np.diff(own.offsets.to_numpy())))
        keep = np.isin(by_text(short(anchor), text), listed)
        text, start, size = text[keep], start[keep], starts[keep] + np.int64(LENGTH - 1)
        begin = ends[text] + start
        sums, back = running_hashes(data)
        same = mix((sums[begin + size] - sums[begin]) * back[begin] + size.astype(np.uint64))
        columns.append(np.stack([anchor[keep].view(np.int64), same.view(np.int64), start, size, sides_of(sums, back, begin, size, anchor[keep])]))
        counts.append(np.bincount(text, minlength=len(own)))
        at += len(own)
    found = np.concatenate([np.zeros((5, 0), np.int64), *columns], axis=1)
    ends = np.append(0, np.cumsum(np.concatenate(counts))).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([*map(pa.array, found)], ["anchor", "same", "start", "size", "sides"]))


def spans_of(lists: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Both numbers of every span, list by list; null as no span."""
    first, second = (lists.values.field(i).to_numpy() for i in (0, 1))
    ends = lists.offsets.to_numpy()
    for i, known in enumerate(lists.is_valid().to_pylist()):
        own = slice(ends[i], ends[i + 1] if known else ends[i])
        yield first[own], second[own]


def cut_stretches(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The bytes of each listed span of a text."""
    out = []
    for text, (starts, stops) in zip(texts, spans_of(spans)):
        data = text.as_py().encode()
        out.append([data[a:b] for a, b in zip(starts.tolist(), stops.tolist())])
    return pa.array(out, pa.list_(pa.binary()))


def without_repeats(texts: pa.Array, found: pa.Array) -> pa.Array:
    """What is left of a text, and the removed spans of bytes, merged."""
    out = []
    for text, (starts, stops) in zip(texts, spans_of(found)):
        data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
        edge = np.bincount(starts, minlength=len(data) + 1) - np.bincount(stops, minlength=len(data) + 1)
        gone = np.cumsum(edge)[:-1] > 0
        turns = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
        out.append({"kept": data[~gone].tobytes(), "spans": [{"start": a, "stop": b} for a, b in turns.reshape(-1, 2).tolist()]})
    return pa.array(out, pa.struct([("kept", pa.binary()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))]))


def once(function: Callable[..., pa.Array], kind: str):
    """A column function that Spark does not run again in each place that reads its result."""
    return F.arrow_udf(function, kind).asNondeterministic()


def that_may_share(stretches: DataFrame) -> DataFrame:
    """Those of different stretches that agree with another one on a side of their
    anchor, and all around an anchor that some stretch has more than once (``any_side``)."""
    halves = {"before": F.shiftrightunsigned("sides", 32), "behind": F.col("sides").bitwiseAND(0xFFFFFFFF)}
    agrees = lambda side: (F.col(side) != 0) & (F.count("*").over(Window.partitionBy("anchor", side)) > 1)
    return (stretches.withColumns(halves).withColumn("one", agrees("before")).withColumn("other", agrees("behind"))
            .where("any_side or one or other"))


def drop_repeated_text(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc``, ``n_bytes``, ``kept`` (the bytes left, joined) and ``spans`` (those
    removed) for every document.  Null texts are empty; texts under 50 bytes stay
    whole.  ``key`` must be a unique number.  What is removed can end within a
    character, so ``kept`` is binary."""
    # Read in several places below, but shuffled once: all want the same rows in the same order.
    whole = docs.select(F.col(f"`{key}`").alias("doc"), F.col(f"`{text}`").alias("text")).where("doc is not null")
    span = lambda start, stop: F.struct(start.cast("bigint").alias("start"), stop.cast("bigint").alias("stop"))

    # Equal texts: all but the first go.
    digests = (whole.select("doc", F.sha2("text", 256).alias("digest"), F.octet_length("text").alias("size"))
               .where(F.col("size") >= LENGTH))
    firsts = digests.groupBy("digest").agg(F.min("doc").alias("first"))
    copies = digests.join(firsts, "digest").where("doc > first").select("doc", span(F.lit(0), F.col("size")).alias("span"))

    by_anchor = Window.partitionBy("anchor")
    shared = (whole.join(copies, "doc", "left").where("span is null").select("doc", F.explode(once(find_anchors, ANCHORS)("text")).alias("anchor"))
              .withColumns({"least": F.min("doc").over(by_anchor), "most": F.max("doc").over(by_anchor)}).where("least < most")
              .groupBy("doc").agg(F.collect_list("anchor").alias("anchors")))
    stretches = (whole.join(shared, "doc").select("doc", F.explode(once(find_stretches, STRETCHES)("text", "anchors")).alias("at"))
                 .select("doc", *[F.coalesce(f"at.{c}", F.lit(0)).alias(c) for c in ("anchor", "same", "start", "size", "sides")])
                 .repartition("anchor")  # once for all that reads them below
                 .withColumns({"several": F.min("same").over(by_anchor) < F.max("same").over(by_anchor),
                               "any_side": F.max(F.col("sides") == ANY_SIDE).over(by_anchor)})
                 # With ``sides`` in it, all that read ``first`` need the same columns and share one shuffle.
                 .withColumn("first", F.min(F.struct("doc", "start", "sides")).over(Window.partitionBy("anchor", "same"))))

    # Equal stretches: all but the first document's go.  Different ones around an anchor are merged.
    again = stretches.where("doc > first.doc").select("doc", span(F.col("start"), F.col("start") + F.col("size")).alias("span"))
    own = that_may_share(stretches.where("several and doc = first.doc"))
    wanted = (own.where("start = first.start").groupBy("doc")
              .agg(F.collect_list(F.struct("start", (F.col("start") + F.col("size")).alias("stop"), "anchor", "same")).alias("wanted")))
    cut = once(cut_stretches, CUTS)("text", "wanted")
    merged = (whole.join(wanted, "doc").select("doc", F.explode(F.arrays_zip("wanted", cut.alias("stretch"))).alias("at"))
              .select("doc", "at.wanted.anchor", "at.wanted.same", "at.stretch")
              .repartition("anchor").sortWithinPartitions("anchor")
              .mapInPandas(merge_lots, f"anchor long, same long, later array<{SPAN}>"))
    # Reading ``size`` here too lets Spark use one shuffle of the stretches for all three.
    partly = (own.join(merged, ["anchor", "same"]).select("doc", "start", "size", F.explode("later").alias("at"))
              .select("doc", span(F.col("start") + F.col("at.start"), F.col("start") + F.least("at.stop", "size")).alias("span")))
    spans = copies.unionByName(again).unionByName(partly).groupBy("doc").agg(F.collect_list("span").alias("found"))
    left = once(without_repeats, REST)("text", "found")
    return (whole.join(spans, "doc", "left")
            .select("doc", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), left.alias("left"))
            .select("doc", "n_bytes", "left.*"))


def repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document earlier ones have, and a digest of the rest."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return (drop_repeated_text(docs)
            .select(F.col("doc").alias("doc_id"), "n_bytes",
                    (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
                    F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")))
