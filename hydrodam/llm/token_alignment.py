"""Aligning two tokenizers: where their tokens of a text end together.

Both encode a text, and every byte at which a token of each ends cuts the tokens
into groups that cover the same bytes.  The two tokens that end there are linked.
How often an id of one is linked with an id of the other, over a whole corpus,
tells which tokens mean the same.

The ends are found by merging in lockstep.  The bytes of a batch of documents are
dealt into many short lanes.  One vector holds each lane's places in both lists of
ends.  A step compares all lanes at once, gives a link and a cut where the ends are
equal and moves the place that lies behind on, and lanes that are through are
dropped.  A long document has many lanes, so it takes no more steps than short ones.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydrodam.llm.bpe import byte_letters, each_array
from hydrodam.workspace import new_workdir

LANE = 1024      # bytes that a lane covers
PIECE = 1 << 19  # characters of texts aligned at a time; longer texts go alone
# How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLANK = re.compile(r"\s{1000}")  # tiktoken runs out of stack on very long ones


class Vocabulary:
    """The bytes of every token, one after the other."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.array([*map(len, tokens)])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.letters = np.frombuffer(b"".join(tokens), np.uint8)

    def spell(self, ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The bytes of these tokens, given where each ends."""
        sizes = self.sizes[ids]
        return self.letters[np.repeat(self.starts[ids] - ends + sizes, sizes) + np.arange(sizes.sum())]


class Pair:
    """A byte-level BPE tokenizer (A) and a sentencepiece model (B)."""

    def __init__(self, definition: str, model: bytes):
        self.a = tokenizers.Tokenizer.from_str(definition)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True  # spelled out in a text, they are plain text
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        letters, spec = byte_letters(), json.loads(definition)
        spelled = lambda token: bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        # Where ids are the ranks of merges, tiktoken gives the same ids several times as fast.
        made = [spec["model"]["vocab"]["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in spec["model"]["merges"]]
        special = {t["content"] for t in spec["added_tokens"]}
        ranks = {spelled(token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.fast = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}) if made == sorted(made) else None
        self.words_a = Vocabulary([spelled(self.a.id_to_token(i) or "") for i in range(self.a.get_vocab_size())])
        single = re.compile(r"<0x([0-9A-F]{2})>")
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.words_b = Vocabulary([bytes([int(m[1], 16)]) if (m := single.fullmatch(p)) else p.replace("▁", " ").encode() for p in pieces])

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of a space and each text; B puts the space there itself."""
        def encode(text: str) -> list[int]:
            if self.fast and not BLANK.search(text):
                return self.fast.encode_ordinary(text)
            return self.a.encode(text, add_special_tokens=False).ids

        return ([np.array(encode(" " + t), np.int32) for t in texts],
                [np.array(self.b.encode(t), np.int32) for t in texts])


@lru_cache(maxsize=1)
def pair_of(definition: str, model: bytes) -> Pair:
    """One for each worker process, which serves many tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Pair(definition, model)


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places in two rising lists of ends at which both have the same one."""
    edges = np.arange(0, max(a[-1:].sum(), b[-1:].sum()) + LANE, LANE)
    at = np.stack([np.searchsorted(ends, edges[:-1], "right") for ends in (a, b)])
    stop = np.stack([np.searchsorted(ends, edges[1:], "right") for ends in (a, b)])
    found = [np.zeros((2, 0), np.int64)]
    while True:
        open_ = (at < stop).all(0)
        if not open_.all():
            at, stop = at[:, open_], stop[:, open_]
        if not at.shape[1]:
            break
        x, y = a[at[0]], b[at[1]]
        found.append(at[:, x == y])
        at = at + np.stack([x <= y, y <= x])
    links = np.concatenate(found, axis=1)
    return tuple(links[:, np.argsort(links[0], kind="stable")])


@dataclass
class Aligned:
    """Tokens of one text, and how many tokens of each side every cut has before it."""
    a: np.ndarray
    b: np.ndarray
    cuts_a: np.ndarray
    cuts_b: np.ndarray


def align(pair: Pair, texts: pa.Array) -> Iterator[tuple[int, list[Aligned]]]:
    """Aligns texts in pieces of bounded size, each with the place of its first text.
    Null and empty texts, and those that a tokenizer doesn't keep byte for byte,
    have no tokens."""
    ends = np.cumsum(pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(texts):
        stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + PIECE, "right")))
        yield at, list(align_piece(pair, [t or "" for t in texts[at:stop].to_pylist()]))
        at = stop


def align_piece(pair: Pair, texts: list[str]) -> Iterator[Aligned]:
    whole = [(" " + t).encode() for t in texts]
    tokens = []
    for ids, words in zip(pair.encode(texts), (pair.words_a, pair.words_b)):
        kept = []
        for text, own, given in zip(whole, ids, texts):
            ends = np.cumsum(words.sizes[own])
            same = given and len(own) and ends[-1] == len(text) and words.spell(own, ends).tobytes() == text
            kept.append(own if same else None)
        tokens.append(kept)
    good = [a is not None and b is not None for a, b in zip(*tokens)]
    sides = [[own if fine else np.zeros(0, np.int32) for own, fine in zip(kept, good)] for kept in tokens]
    ends = [np.cumsum(words.sizes[np.concatenate(side)]) for side, words in zip(sides, (pair.words_a, pair.words_b))]
    links = common_ends(*ends)
    begins = [np.cumsum([0, *map(len, side)]) for side in sides]
    first = np.searchsorted(links[0], begins[0])  # a text's last tokens end together, so links never cross texts
    for i, (a, b) in enumerate(zip(*sides)):
        own = slice(first[i], first[i + 1])
        yield Aligned(a, b, links[0][own] + 1 - begins[0][i], links[1][own] + 1 - begins[1][i])


def lists(arrays: list[np.ndarray], kind: type) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, kind), *arrays]).astype(kind))


def map_aligned(docs: DataFrame, tokenizer: str, model: str, key: str, text: str,
                columns: Callable[[list[Aligned]], dict[str, pa.Array]], schema: str) -> DataFrame:
    """``doc`` and the columns made from the alignments of one piece after the other,
    so that no task holds the tokens of many documents at once."""
    with open(tokenizer, encoding="utf-8") as a, open(model, "rb") as b:
        shared = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))  # vocabularies, 1-3 MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, found in align(pair_of(*shared.value), batch["text"]):
                yield pa.RecordBatch.from_pydict({"doc": batch["doc"][at:at + len(found)]} | columns(found))

    given = docs.select(F.col(f"`{key}`").alias("doc"), F.col(f"`{text}`").alias("text"))
    return given.mapInArrow(run, f"doc {given.schema['doc'].dataType.simpleString()}, {schema}")


def align_documents(docs: DataFrame, tokenizer: str, model: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For every document ``doc`` the ids of both tokenizers (``a``, ``b``) and their
    common ends, as the number of tokens before each (``cuts_a``, ``cuts_b``), given
    the paths of a byte-level BPE definition and a sentencepiece model."""
    names = ("a", "b", "cuts_a", "cuts_b")
    return map_aligned(docs, tokenizer, model, key, text, lambda found: {n: lists([getattr(x, n) for x in found], np.int32) for n in names},
                       ", ".join(f"{n} array<int>" for n in names))


def group_text(found: Aligned) -> str:
    """Groups as text: ids joined by commas, A and B by ``|``, groups by ``;``."""
    # Each group has A's tokens first, so a token moves on by those of the other side before it.
    count = len(found.a) + len(found.b)
    ids, marks = np.empty(count, np.int32), np.full(count, ",")
    for own, cuts, others, mark in ((found.a, found.cuts_a, np.append(0, found.cuts_b)[:-1], "|"), (found.b, found.cuts_b, found.cuts_a, ";")):
        ids[np.arange(len(own)) + np.repeat(others, np.diff(cuts, prepend=0))] = own
        marks[cuts - 1 + others] = mark
    parts = [""] * (2 * count)
    parts[::2], parts[1::2] = map(str, ids.tolist()), marks.tolist()
    return "".join(parts[:-1])


def links_of(found: Aligned) -> np.ndarray:
    """The linked ids, each pair in one number: A's in the upper half."""
    return found.a[found.cuts_a - 1].astype(np.int64) << 32 | found.b[found.cuts_b - 1]


def summary(found: list[Aligned]) -> dict[str, pa.Array]:
    """Numbers of tokens and groups, a digest of the groups, and the links."""
    digest = lambda x: hashlib.sha256(group_text(x).encode()).hexdigest() if len(x.a) else ""
    count = lambda part: pa.array([len(getattr(x, part)) for x in found], pa.int64())
    return {"n_a": count("a"), "n_b": count("b"), "n_groups": count("cuts_a"), "groups_sha256": pa.array(map(digest, found), pa.string()),
            "links": lists([links_of(x) for x in found], np.int64)}


def link_counts(links: DataFrame) -> DataFrame:
    """``link``, how often the column ``links`` holds it (``count``), and whether no
    other A id is linked with its B id more often (``best``).

    Linked tokens end together, so one is an ending of the other: there are at most
    as many pairs as both vocabularies have letters, however large the corpus is."""
    by_b = Window.partitionBy(F.col("link").bitwiseAND(2 ** 32 - 1))
    return (links.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("count"))
            .withColumn("best", F.col("count") == F.max("count").over(by_b)))


def token_alignment(spark: SparkSession, root: str, tokenizer: str | None = None, model: str | None = None) -> DataFrame:
    """Per document: its tokens by both tokenizers, groups and links, a digest of the
    groups, and how common its links are in all documents."""
    folder = os.environ.get("TOKENIZER_DIR", "")
    written = f"{new_workdir(spark, 'token-alignment')}/links"
    map_aligned(spark.read.parquet(f"{root}/documents.parquet"), tokenizer or f"{folder}/byte_bpe_50k.json", model or f"{folder}/piece_bpe_32k.model",
                "doc_id", "text", summary, "n_a long, n_b long, n_groups long, groups_sha256 string, links array<long>").write.parquet(written)
    docs = spark.read.parquet(written)
    counts = link_counts(docs).orderBy("link").toArrow()  # bounded by the vocabularies
    shared = spark.sparkContext.broadcast([c.to_numpy() for c in counts.columns])

    @F.arrow_udf("struct<n_best:long,count_sum:long>")
    def weigh(lists: pa.Array) -> pa.Array:
        known, count, best = shared.value
        at = [np.searchsorted(known, own) for own in each_array(lists)]
        return pa.StructArray.from_arrays([pa.array([int(values[i].sum()) for i in at], pa.int64()) for values in (best, count)],
                                          ["n_best", "count_sum"])

    return (docs.withColumn("common", weigh.asNondeterministic()("links"))
            .select(F.col("doc").alias("doc_id"), "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
                    "common.n_best", "common.count_sum", "groups_sha256"))
