"""Importance resampling against a plain count of every feature."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

import numpy as np

from storeflow.llm import importance
from storeflow.llm.importance import carry_on, resample

SCHEMA = "doc_id long, text string, place int, score string, n_words int"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain_features(text: str | None) -> tuple[int, list[int]]:
    words = WORD.findall((text or "").translate(LOWER))
    return len(words), [zlib.crc32(" ".join(words[i : i + k]).encode()) % 50 for k in (1, 2, 3) for i in range(len(words) - k + 1)]


def plain_resample(rows: list[tuple], target: list[str | None], percent: int) -> list[tuple]:
    found = [(i, *plain_features(t)) for i, t in rows]
    corpus, wanted = [0] * 50, [0] * 50
    for _, _, features in found:
        for b in features:
            corpus[b] += 1
    for text in target:
        for b in plain_features(text)[1]:
            wanted[b] += 1
    gains = [math.floor(1000 * math.log((t + 1) * (sum(corpus) + 50) / ((s + 1) * (sum(wanted) + 50)))) for s, t in zip(corpus, wanted, strict=True)]
    scored = []
    for i, n, features in found:
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gains[b] for b in features)
        scored.append((i, n, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    order = sorted((-s, i) for i, n, _, _, s in scored if n >= 3)
    ranks = {i: k + 1 for k, (_, i) in enumerate(order[: len(order) * percent // 100])}
    return sorted((i, f, w, s, ranks.get(i)) for i, _, f, w, s in scored)


def test_checksums_carry_on_over_any_length():
    draw = np.random.default_rng(1)
    first, second = ([draw.bytes(int(n)) for n in draw.integers(0, 300, 200)] for _ in range(2))
    checksums = [np.array([zlib.crc32(x) for x in part], np.uint32) for part in (first, second)]
    joined = carry_on(checksums[0], np.array([len(x) for x in second]), checksums[1])
    assert joined.tolist() == [zlib.crc32(a + b) for a, b in zip(first, second, strict=True)]


def test_scores_and_ranks_equal_a_plain_count(spark, monkeypatch):
    draw = random.Random(4)
    words = ["Red", "blue", "GREEN", "ärm", "ÄRM", "x1", "汉字", "z" * 90, "tail"]
    texts = [draw.choice([" ", ", ", "\x00", "--"]).join(draw.choices(words, k=draw.randint(0, 30))) for _ in range(150)]
    rows = [*enumerate([None, "", "!?", *texts, "one two"])]
    target = [None, "red blue red", "x1 汉字", ""]
    docs = spark.createDataFrame([(*r, 7, "s", 1) for r in rows], SCHEMA)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    expected = plain_resample(rows, target, 20)
    for frequent, paired in ((1 << 16, 1 << 10), (3, 2), (0, 0)):  # whatever counts as frequent
        monkeypatch.setattr(importance, "PAIRED_WORDS", paired)
        monkeypatch.setattr(importance.frequent_words, "__defaults__", (frequent,))
        got = resample(docs, wanted, percent=20, least_words=3, buckets=50)
        assert sorted(map(tuple, got.collect())) == expected


def test_empty_and_repeated_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert resample(none, none).collect() == []
    same = spark.createDataFrame([(1, "a b c", 7, "s", 1)] * 4 + [(None, "a b c", 7, "s", 1)], SCHEMA)
    got = resample(same, none, percent=100, least_words=1).collect()
    assert sorted(r.rank for r in got) == [1, 2, 3, 4, 5]
    assert len({r.score for r in got if r.doc_id == 1}) == 1
