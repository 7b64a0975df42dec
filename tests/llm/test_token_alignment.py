"""Alignments against a plain merge of token ends, on texts made up here."""

import hashlib
import os
import random
from collections import Counter

import sentencepiece
import tokenizers

from hydrodam.llm import token_alignment
from hydrodam.llm.bpe import byte_letters

FOLDER = os.environ["TOKENIZER_DIR"]


def plain_alignments(texts):
    """Groups and links by the definition, one text at a time."""
    a = tokenizers.Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    letters = byte_letters()

    def piece(i):
        p = b.id_to_piece(i)
        return bytes([int(p[3:5], 16)]) if p.startswith("<0x") and len(p) == 6 else p.replace("▁", " ").encode()

    found = {}
    for key, text in texts.items():
        sides = []
        if text:
            ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
            spelled = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids[0]], [piece(i) for i in ids[1]]
            if all(b"".join(s) == (" " + text).encode() for s in spelled):
                for own, words in zip(ids, spelled):
                    end, ends = 0, {}
                    for i, w in zip(own, words):
                        end += len(w)
                        ends[end] = i
                    sides.append(ends)
        groups, links, at = [], [], 0
        if sides:
            for cut in sorted(sides[0].keys() & sides[1].keys()):
                groups.append("|".join(",".join(str(i) for end, i in side.items() if at < end <= cut) for side in sides))
                links.append((sides[0][cut], sides[1][cut]))
                at = cut
        found[key] = (len(sides[0]) if sides else 0, len(sides[1]) if sides else 0, ";".join(groups), links)
    return found


def test_same_groups_and_counts_as_a_plain_merge(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_alignment, "PIECE", 3000)
    rng = random.Random(5)
    words = ["river", "Überlauf", " ", "  ", "\n", "dam's", "12345", "日本語", "🙂", "<s>", "<|endoftext|>", "▁", "é", "ﬁ", "\t", "\x00", "antidisestablishment"]
    texts = {i: "".join(rng.choice(words) + rng.choice(["", " "]) for _ in range(rng.randrange(1, 60))) for i in range(150)}
    texts |= {200: None, 201: "", 202: " ", 203: "a" * 5000, 204: "dam river " * 3000, 205: texts[3], 206: "<unk>", 207: "<0x41>"}
    docs = spark.createDataFrame([(k, t, 1) for k, t in texts.items()], "doc_id long, text string, links int")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in token_alignment.token_alignment(spark, str(tmp_path)).collect()}

    plain = plain_alignments(texts)
    counts = Counter(link for *_, links in plain.values() for link in links)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    wanted = {key: (na, nb, len(links), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links),
                    hashlib.sha256(groups.encode()).hexdigest() if groups else "") for key, (na, nb, groups, links) in plain.items()}
    assert got == wanted
    whole = token_alignment.align_documents(docs, f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model").where("doc = 3").first()
    assert (len(whole.a), len(whole.b), len(whole.cuts_a)) == wanted[3][:3] and whole.cuts_b[-1] == len(whole.b)
    assert sum(w[0] > 0 for w in wanted.values()) > 20 and sum(w[0] == 0 for w in wanted.values()) > 2


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert token_alignment.token_alignment(spark, str(tmp_path)).count() == 0
