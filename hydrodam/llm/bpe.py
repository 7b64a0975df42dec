"""Byte-level BPE: texts to exact token ids, and ids back to texts.

The last token of the encoding of every prefix of a word is unique, so an
encoding is found by dynamic programming instead of by repeated merging:

1. an automaton over all tokens lists, at every byte, the tokens ending there;
2. a token may follow the last token of the prefix before it only if merging
   the two tokens' bytes together would leave exactly these two;
3. the one token that passes is stored for the prefix, and following these
   back from the end of the word gives its ids.

The work is linear in a word's length, however long the word is.  Texts are
cut at white space first, and each task remembers the pieces it has met lately.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrodam.llm.text_hashes import short_batches

# Unicode White_Space, which Python's \s widens by four control characters.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
CHUNKS = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
                      rf"| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+")
REMEMBERED = 400_000  # pieces in a generation; those not met for one are forgotten
LONG = 64  # longer pieces are not remembered
NEVER = 1 << 60


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Tokenizer(dict):
    """A dictionary from pieces of text to their ids as bytes, filled as pieces are met."""

    def __init__(self, definition: str):
        super().__init__()
        spec = json.loads(definition)
        model, pre = spec["model"], spec["pre_tokenizer"]
        if (model["type"] != "BPE" or pre["type"] != "ByteLevel" or pre["add_prefix_space"]
                or spec["normalizer"] or model.get("ignore_merges")
                or any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"])):
            raise ValueError("only plain byte-level BPE definitions are supported")
        letters, ids = byte_letters(), model["vocab"]
        raw = lambda token: bytes(letters[c] for c in token)
        self.texts = {i: raw(t) for t, i in ids.items()}
        self.rank: dict[tuple[int, int], int] = {}      # of merging a pair
        self.parts: dict[int, tuple[int, int]] = {}
        self.made = [-1] * (max(ids.values()) + 1)      # the rank of the merge that makes a token
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair, whole = (ids[left], ids[right]), ids[left + right]
            self.rank[pair] = rank
            if whole not in self.parts:
                self.parts[whole], self.made[whole] = pair, rank
        self.endings = ahocorasick.Automaton()
        for token, text in self.texts.items():
            if len(text) == 1 or token in self.parts:
                self.endings.add_word(text.decode("latin-1"), token)
        self.endings.make_automaton()
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.texts |= {i: t.encode() for t, i in self.added.items()}
        longest = sorted(self.added, key=len, reverse=True)
        self.specials = re.compile(f"({'|'.join(map(re.escape, longest))})") if longest else None
        self.size = {i: len(t) for i, t in self.texts.items()}
        self.follows: dict[int, bool] = {}  # by both tokens in one number
        self.older: dict[str, bytes] = {}   # the generation before
        in_order = [self.texts.get(i, b"") for i in range(max(self.texts) + 1)]
        self.letters = np.frombuffer(b"".join(in_order), np.uint8)
        self.sizes = np.array([*map(len, in_order)])
        self.starts = np.cumsum(self.sizes) - self.sizes

    def may_follow(self, left: int, right: int) -> bool:
        """Whether the bytes of both tokens merge to just these two tokens.

        Merging is replayed backwards: of the two tokens at the seam, the one
        made last is taken apart, and a pair at the seam that would have
        merged before its tokens were used up rules the two out.
        """
        made, parts, rank = self.made, self.parts, self.rank
        left_until = right_until = NEVER
        while True:
            merged = rank.get((left, right), NEVER)
            if merged < left_until and merged <= right_until:
                return False
            made_left, made_right = made[left], made[right]
            if made_left > made_right:
                left, left_until = parts[left][1], made_left
            elif made_right >= 0:
                right, right_until = parts[right][0], made_right
            else:
                return True

    def word(self, text: str) -> bytes:
        """The ids of a piece that the split pattern gives, as 32-bit numbers."""
        data = text.encode()
        size, follows = self.size, self.follows
        last = [-1] * (len(data) + 1)  # the last token of each prefix
        for end, token in self.endings.iter(data.decode("latin-1")):
            end += 1
            if last[end] >= 0:  # longest tokens come first, and one at most fits
                continue
            start = end - size[token]
            if start:
                before = last[start]
                if before < 0:
                    continue
                pair = before << 32 | token
                fits = follows.get(pair)
                if fits is None:
                    fits = follows[pair] = self.may_follow(before, token)
                if not fits:
                    continue
            last[end] = token
        out, end = [], len(data)
        while end:
            out.append(last[end])
            end -= size[last[end]]
        return array("i", reversed(out)).tobytes()

    def __missing__(self, chunk: str) -> bytes:
        found = self.older.get(chunk)
        if found is None:
            words = WORDS.findall(chunk)  # a word on its own is not split again
            found = self.word(chunk) if len(words) == 1 else b"".join(map(self.__getitem__, words))
        if len(chunk) < LONG:
            self[chunk] = found
        return found

    def encode(self, text: str) -> np.ndarray:
        if len(self) > REMEMBERED:
            self.older = dict(self)
            self.clear()
        ids = []
        for i, part in enumerate(self.specials.split(text) if self.specials else [text]):
            if i % 2:
                ids.append(np.int32(self.added[part]).tobytes())
            else:
                ids += map(self.__getitem__, CHUNKS.findall(part))
        return np.frombuffer(b"".join(ids), np.int32)

    def forget(self) -> None:
        """Gives back the memory of all that was remembered, which is most of a tokenizer's."""
        self.clear()
        self.older, self.follows = {}, {}

    def decode(self, ids: np.ndarray) -> str:
        """Copies each token's bytes out of the bytes of the whole vocabulary."""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        where = np.repeat(self.starts[ids] - ends + sizes, sizes)
        return self.letters[where + np.arange(len(where))].tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=2)
def tokenizer_of(definition: str) -> Tokenizer:
    """One tokenizer per worker process, which serves many tasks."""
    return Tokenizer(definition)


def each_array(lists: pa.Array) -> Iterator[np.ndarray]:
    """The lists of a column as arrays over its own memory; null as an empty one."""
    values, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
    for i, known in enumerate(lists.is_valid().to_pylist()):
        yield values[ends[i]:ends[i + 1]] if known else values[:0]


def read_definition(path: str | None = None) -> str:
    """A tokenizer's JSON definition; by default byte_bpe_50k.json in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
              encoding="utf-8") as file:
        return file.read()


def encoder(spark: SparkSession, definition: str):
    """A column function: text to token ids.  A null text counts as empty and
    gives an empty list.  Texts are never truncated or padded, no special
    tokens are added, and those spelled out in a text become their ids."""
    shared = spark.sparkContext.broadcast(definition)  # a vocabulary, 1-2 MB

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from encode_all(tokenizer_of(shared.value), batches)

    return encode


def encode_all(tokenizer: Tokenizer, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The ids of a task's texts.  Workers stay when a task ends and may wait for
    long, so what the tokenizer remembered is given back then."""
    try:
        for texts in short_batches(batches):
            ids = [tokenizer.encode(t.as_py() or "") for t in texts]
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            yield pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *ids]))
    finally:
        tokenizer.forget()
        pa.default_memory_pool().release_unused()


def decoder(spark: SparkSession, definition: str):
    """A column function: token ids to text, special tokens spelled out.  A null
    list gives an empty text; bytes that aren't UTF-8 become U+FFFD."""
    shared = spark.sparkContext.broadcast(definition)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        tokenizer = tokenizer_of(shared.value)
        return pa.array([tokenizer.decode(x) for x in each_array(ids)], pa.string())

    return decode


def ids_digest(ids: Column) -> Column:
    """SHA-256 of the decimal ids joined by commas."""
    return F.sha2(F.array_join(ids.cast("array<string>"), ","), 256)


def tokenize(docs: DataFrame, tokenizer: str | None = None, text: str = "text",
             ids: str = "token_ids") -> DataFrame:
    """``docs`` with the ids of every whole text in column ``ids``, which
    replaces a column of that name."""
    encode = encoder(docs.sparkSession, read_definition(tokenizer))
    return docs.withColumn(ids, encode(F.col(f"`{text}`")))


def token_round_trip(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode every document: its number of tokens, a digest of its
    ids, and a digest of the text that the ids decode to."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    decode = decoder(spark, read_definition(tokenizer))
    return (tokenize(docs, tokenizer).select("doc_id", "token_ids", decode("token_ids").alias("decoded"))
            .select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                    ids_digest(F.col("token_ids")).alias("ids_sha256"),
                    F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")))
