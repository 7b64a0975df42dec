"""Token ids against the tokenizers library, and exact round trips."""

import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer as Library

from hydrodam.llm import bpe
from hydrodam.llm.text_hashes import FEW

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made-up texts: odd spacing, control characters, contractions, runs, emoji, a special token.
ODD = ["", " ", "  ", "\n\n x", "a  b", "don't WON'T 's 'll've", "x\x1c y\x85z　q\xa0 w \x00", "a" * 3001,
       "ab" * 999 + "  \n\t" * 50, "né 😀😀 日本語 ｶﾞ", "12345 x1y2", "<|endoftext|> a<|endoftext|><|endof", "-" * 500,
       "the" * 700, " \n \n", "a\r\nb ", "!!! ??\n\n\n!"]


@pytest.fixture(scope="module")
def both():
    return bpe.Tokenizer(bpe.read_definition(PATH)), Library.from_file(PATH)


def test_ids_and_texts_match_the_library(both):
    own, library = both
    rng = random.Random(5)
    letters = "aabcdeehilnorstt   \n.,'\"-_01éß€日\x1f ́😀"
    texts = ODD + ["".join(rng.choices(letters, k=rng.randrange(1, 90))) for _ in range(3000)]
    for text in texts:
        ids = own.encode(text)
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)
        assert own.decode(ids) == library.decode(ids.tolist(), skip_special_tokens=False) == text


def test_decoding_cut_characters(both):
    own, library = both
    ids = own.encode("é日😀")
    for cut in range(len(ids)):
        assert own.decode(ids[cut:]) == library.decode(ids[cut:].tolist(), skip_special_tokens=False)


def test_job_handles_nulls_repeats_and_extra_columns(spark, tmp_path):
    rows = [(1, None, "x"), (2, "", "x"), (3, "the cat", None), (4, "the cat", "y")]
    spark.createDataFrame(rows, "doc_id long, text string, token_ids string").write.parquet(
        f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in bpe.token_round_trip(spark, str(tmp_path), PATH).collect()}
    assert [got[i].n_tokens for i in (1, 2, 3, 4)] == [0, 0, 2, 2]
    assert got[1][1:] == got[2][1:] and got[3][1:] == got[4][1:]


def test_empty_table(spark):
    assert bpe.tokenize(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0


def test_nothing_is_remembered_after_a_task(both):
    own, library = both
    texts = ["the cat sat", None, "zyxq wvut"]
    batches = bpe.encode_all(own, iter([pa.array(texts), pa.array(texts[::-1])]))
    first = next(batches).to_pylist()
    assert first == [library.encode(t or "", add_special_tokens=False).ids for t in texts] and len(own) and own.follows
    assert next(batches).to_pylist() == first[::-1] and next(batches, None) is None
    assert not (len(own) or own.older or own.follows)


def test_few_texts_are_encoded_at_a_time(both):
    own, library = both
    texts = ["the cat", None, "sat"] * 1000
    batches = [b.to_pylist() for b in bpe.encode_all(own, iter([pa.array(texts), pa.array([], pa.string())]))]
    assert max(map(len, batches)) <= FEW
    assert sum(batches, []) == [library.encode(t or "", add_special_tokens=False).ids for t in texts]
