"""Periodic runs against a search of every start and period."""

from __future__ import annotations

import random
import re

import numpy as np

from storeflow.llm.periodic_runs import WaveletTree, periodic_runs

SCHEMA = "doc_id long, text string, runs int, id string, collapsed string"


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found, n = [], len(words)
    for q in range(1, n // 4 + 1):
        at = 0
        while at < n:
            stop = at
            while stop + q < n and words[stop] == words[stop + q]:
                stop += 1
            part = words[at : stop + q]
            if stop > at and len(part) >= max(6, 4 * q) and not any(part[p:] == part[:-p] for p in range(1, q)):
                found.append((at, len(part), q))
            at = stop + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_texts() -> list[str]:
    """Made-up texts of few words, in which short parts come round in every way."""
    draw, texts = random.Random(3), []
    for _ in range(400):
        words: list[str] = []
        for _ in range(draw.randint(0, 5)):
            part = draw.choices("abBé" if draw.random() < 0.5 else "ab", k=draw.randint(1, 9))
            words += part * draw.randint(1, 7) + part[: draw.randint(0, len(part))]
        texts.append(draw.choice([" ", "\n", "\t \r"]).join(words))
    return texts


def test_runs_and_collapsed_texts_equal_a_plain_search(spark):
    texts = [None, "", " \n", *made_up_texts(), " ".join(["same"] * 3000), " ".join(f"w{i % 700}" for i in range(3000))]
    docs = spark.createDataFrame([(i, t, 1, "x", "y") for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: ([tuple(run) for run in r.runs], r.collapsed) for r in periodic_runs(docs).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [(0, 3000, 1)] if i == len(texts) - 2 else [(0, 3000, 700)] if i == len(texts) - 1 else plain_runs(words)
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert got[i] == (runs, " ".join(w for k, w in enumerate(words) if k not in dropped)), text


def test_empty_table_and_repeated_ids(spark):
    assert periodic_runs(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(None, "a a a a a a b", 1, "x", "y"), (1, "a b", 1, "x", "y"), (1, "a b", 1, "x", "y")]
    got = periodic_runs(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((repr(r.doc_id), r.collapsed) for r in got) == [("1", "a b"), ("1", "a b"), ("None", "a b")]


def test_wavelet_tree_equals_sorting():
    draw = np.random.default_rng(2)
    values = draw.permutation(100)
    tree = WaveletTree(values)
    for _ in range(200):
        lo, hi = sorted(draw.integers(0, 101, 2).tolist())
        limit = int(draw.integers(0, 100))
        part = np.sort(values[lo:hi])
        assert tree.count_below(np.array([lo]), np.array([hi]), np.array([limit]))[0] == (part < limit).sum()
        if hi > lo:
            n = int(draw.integers(0, hi - lo))
            assert tree.nth(np.array([lo]), np.array([hi]), np.array([n]))[0] == part[n]
