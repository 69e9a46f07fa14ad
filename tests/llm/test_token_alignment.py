"""Token alignment against a replay with the tokenizers' own libraries."""

import collections
import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from downfield.llm import token_alignment
from downfield.llm.byte_pairs import byte_names, read_spec


def replay(texts):
    """Rows of align_texts for each text, by plain loops."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    byte_of = {c: b for b, c in enumerate(byte_names())}
    every, holders = [], collections.Counter()
    for text in texts:
        a = b = []
        if text:
            a = [(i, bytes(byte_of[c] for c in first.id_to_token(i))) for i in first.encode(f" {text}", add_special_tokens=False).ids]
            b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode())
                 for i in second.encode(text)]
            if not b"".join(x for _, x in a) == b"".join(x for _, x in b) == f" {text}".encode():
                a = b = []
        ends = [np.cumsum([len(x) for _, x in side]).tolist() for side in (a, b)]
        both, groups = sorted(set(ends[0]) & set(ends[1])), []
        for low, high in zip([0, *both], both):
            groups.append([[i for (i, _), e in zip(side, end) if low < e <= high] for side, end in zip((a, b), ends)])
        links = [(x, y) for g in groups for x in g[0] for y in g[1]]
        holders.update(set(links))
        every.append((len(a), len(b), groups, links))
    best = collections.Counter()
    for (x, _), n in holders.items():
        best[x] = max(best[x], n)
    for a, b, groups, links in every:
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        yield (a, b, len(groups), len(links), sum(holders[x] == best[x[0]] for x in links), sum(holders[x] for x in links),
               hashlib.sha256(written.encode()).hexdigest() if a else "")


@pytest.mark.parametrize("block", [1 << 23, 300])
def test_alignment_equals_a_replay(spark, monkeypatch, block):
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", block)
    pick = random.Random(5)
    parts = ["the ", "anti", "ization", " ", "  ", "\n", " \n ", "é", "🙂", "<|endoftext|>", "<s>", "２", "don't", "1234", "\t", "\xa0", "\x1c", "日本語", "\x00"]
    texts = [None, "", " ", "  ", "plain words here", "plain words here", "a▁b", "ends with a blank ", " starts with one", "the " * 700,
             *["".join(pick.choices(parts, k=pick.randint(1, 40))) for _ in range(150)], "x" * 3000]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(3)
    got = token_alignment.align_texts(frame, read_spec("byte_bpe_50k.json"), token_alignment.read_model("piece_bpe_32k.model"))
    assert {r[0]: tuple(r[1:]) for r in got.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256").collect()} == dict(enumerate(replay(texts)))


def test_alignment_of_an_empty_table_and_repeated_rows(spark):
    spec, model = read_spec("byte_bpe_50k.json"), token_alignment.read_model("piece_bpe_32k.model")
    frame = spark.createDataFrame([("k", "same text", 1), ("k", "same text", 2), (None, "other", 3)], "pair string, text string, block int")
    assert token_alignment.align_texts(frame.where("block > 9"), spec, model, key="pair").count() == 0
    rows = token_alignment.align_texts(frame, spec, model, key="pair").collect()
    assert sorted((r.pair or "", r.count_sum) for r in rows) == [("", 1), ("k", 4), ("k", 4)]


def test_bitmaps_round_trip():
    random_numbers = np.random.default_rng(1)
    held = np.unique(random_numbers.integers(0, 40 * 500, 6000))  # pair 0 is held by every document, others by few
    held = np.union1d(held[held % 7 == 0], np.arange(500))
    pair, slot = np.divmod(held, 500)
    links = random_numbers.integers(1, 40, len(held))
    data = token_alignment.to_bitmaps(pair, slot, links, 500)
    back = np.zeros((40, 500), np.int64)
    np.add.at(back, token_alignment.from_bitmaps(data)[:2], token_alignment.from_bitmaps(data)[2])
    want = np.zeros((40, 500), np.int64)
    want[pair, slot] = links
    assert (back == want).all()
