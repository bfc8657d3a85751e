"""Training sequences: tokens as the tokenizer gives them, full sequences, every piece in one place."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from storeflow.llm.packing import Knapsack, WordTokenizer, best_fit, pack_documents, plan_patterns, read_model
from storeflow.llm.queries import MODEL_FILE, tokenizer_file

SCHEMA = "doc_id long, text string, length int, number string, id double, `piece` string"


@pytest.fixture(scope="module")
def model() -> str:
    return read_model(tokenizer_file(MODEL_FILE))


def made_up_texts() -> list[str | None]:
    """Texts made up for the test, with odd characters, very long words and every size."""
    draw = random.Random(5)
    words = ["Plain", "it's", "ΣΊΣΥΦΟΣ", "été", "́x", "汉字", "<|endoftext|>", "a\x01b", "\x01", "x y", "1234", "?!", "w" * 3000, "don't "]
    return [None, "", " \n\t", *(draw.choice([" ", "\r\n", "\t "]).join(draw.choices(words[:12], k=n)) for n in (1, 3, 40, 900, 2500)), " ".join(words)]


def encode_whole(model: str, text: str | None) -> list[int]:
    return [*WordTokenizer(model).tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_pieces_hold_every_token_once(spark, model):
    texts = made_up_texts()
    rows = [(i, t, 1, "x", 0.5, "y") for i, t in enumerate(texts)] + [(3, "again", 1, "x", 0.5, "y"), (None, "no id", 1, "x", 0.5, "y")]
    packed = pack_documents(spark.createDataFrame(rows, SCHEMA), model, capacity=64).collect()
    expected = []
    for row in rows:
        ids = np.array(encode_whole(model, row[1]), "<u4")
        expected += [(row[0], at // 64, at, len(ids[at : at + 64]), zlib.crc32(ids[at : at + 64].tobytes())) for at in range(0, len(ids), 64)]
    assert sorted((tuple(r)[:5] for r in packed), key=repr) == sorted(expected, key=repr)
    ends: dict[int, int] = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64
    assert len(ends) <= -(-sum(ends.values()) // 64) + 1


def test_empty_table_packs_to_nothing(spark, model):
    assert pack_documents(spark.createDataFrame([], SCHEMA), model).collect() == []


def test_knapsack_equals_all_subsets():
    draw = random.Random(2)
    for _ in range(60):
        lengths = np.array(sorted(draw.sample(range(1, 12), 4)))
        copies, prices = np.array([draw.randint(1, 3) for _ in lengths]), np.array([draw.random() for _ in lengths])
        sack = Knapsack(lengths, copies, prices, 20)
        sets = [(0, 0.0)]
        for n, most, price in zip(lengths.tolist(), copies.tolist(), prices.tolist(), strict=True):
            sets = [(size + k * n, worth + k * price) for size, worth in sets for k in range(most + 1)]
        for room in range(21):
            found = sack.fill(room)
            assert sum(n * m for n, m in found.items()) <= room
            assert all(m <= copies[lengths.tolist().index(n)] for n, m in found.items())
            worth = sum(m * prices[lengths.tolist().index(n)] for n, m in found.items())
            assert worth == pytest.approx(max(w for size, w in sets if size <= room)) == pytest.approx(sack.best[room])


def test_plan_uses_every_piece_once_and_beats_best_fit_where_it_wastes():
    # best fit pairs 50 with 49 and leaves the 26s to threes; 50 + 50, 49 + 26 + 25 fill a hundred
    for wanted, bound in (({50: 40, 49: 30, 26: 30, 25: 30}, 50), ({34: 90, 33: 45}, 45 + 23), ({100: 3, 1: 5}, 4), ({7: 1}, 1), ({}, 0)):
        counts = np.zeros(101, np.int64)
        for n, times in wanted.items():
            counts[n] = times
        plan = plan_patterns(counts, 100)
        used = np.zeros_like(counts)
        for times, pattern in plan:
            assert sum(n * m for n, m in pattern) <= 100
            for n, m in pattern:
                used[n] += times * m
        assert (used == counts).all()
        assert sum(t for t, _ in plan) <= min(sum(t for t, _ in best_fit(counts, 100)), bound + 2)
