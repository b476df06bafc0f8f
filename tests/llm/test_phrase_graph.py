"""Collocations against counting every phrase directly; all texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from claimsift.llm import phrase_graph


def plain_collocations(rows: list[tuple], least: int, share: int, top: int) -> list[tuple]:
    found = defaultdict(Counter)
    for lang, text in rows:
        low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", low):
            words = [w for w in re.split("[ \t]+", piece) if w]
            for k in (1, 2, 3):
                found[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, count in found.items():
        n = sum(v for phrase, v in count.items() if len(phrase) == 1)
        longer = [(p, v) for p, v in count.items() if len(p) == 3 and v >= least]
        inside = {part for p, v in longer for part in (p[:2], p[1:]) if 100 * v >= share * count[part]}
        scored = []
        for p, a in count.items():
            if len(p) > 1 and a >= least and p not in inside:
                score, _, left, right = min((10**6 * a * a // (count[p[:k]] * count[p[k:]]), k, count[p[:k]], count[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, n, -score))
    return sorted(out)


def made_up_rows(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    words = ["a", "b", "É", "c", "to", "To", "x\xa0y", "日本"]
    rows = [("de" if rng.random() < 0.3 else None, "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ", ", "\n", "! "]) for _ in range(rng.randint(0, 60)))) for _ in range(150)]
    fixed = "all rights of this text stay with those who wrote it"
    return rows + [("en", None), ("en", ""), ("en", " .,\n"), ("en", "z" * 100_000)] + [("en", f"so {fixed}. {i} {fixed}")for i in range(6)]


def test_equals_plain_counts(spark):
    for seed, (least, share, top) in enumerate([(10, 50, 2000), (3, 90, 20), (1, 50, 50)]):
        rows = made_up_rows(seed)
        df = spark.createDataFrame(rows, "lang string, text string")
        got = phrase_graph.collocations(df, least=least, share=share, top=top).collect()
        assert sorted(tuple(r)[:8] for r in got) == plain_collocations(rows, least, share, top)


def test_passages_are_the_text_around_a_phrase(spark):
    got = phrase_graph.collocations(spark.createDataFrame(made_up_rows(0), "lang string, text string")).where("lang = 'en'").collect()
    passages = {r["phrase"]: r["passage"] for r in got}
    assert passages["rights of this"] == passages["who wrote it"] == "all rights of this text stay with those who wrote it"


def test_many_distinct_words_are_packed_without_overflow():
    columns = [phrase_graph.np.array([0, 1 << 40, 1 << 40, 0]), phrase_graph.np.array([5, 1 << 30, 1 << 30, 5]), phrase_graph.np.array([7, 0, 0, 8])]
    distinct, counts = phrase_graph._grouped(*columns)
    assert sorted(zip(*[c.tolist() for c in distinct], counts.tolist())) == [(0, 5, 7, 1), (0, 5, 8, 1), (1 << 40, 1 << 30, 0, 2)]


def test_empty_table(spark):
    assert phrase_graph.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
