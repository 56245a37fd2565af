"""Mined phrases against counting everything."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerlens.llm.phrases import mine_phrases


def phrases_by_hand(docs: list[tuple], top: int, least: int) -> list[tuple]:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in docs:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(lower)):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + m]) for m in range(1, 5) for i in range(len(words) - m + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = Counter()
        for p, a in frequent.items():
            for part in {p[i:i + m] for m in range(2, len(p)) for i in range(len(p) - m + 1)}:
                covered[part] = max(covered[part], a)
        rows = []
        for p, a in frequent.items():
            if 100 * covered[p] < 80 * a:
                score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), l, r))
        rows = sorted(rows)[:top]
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(rows, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def docs() -> list[tuple]:
    rng = np.random.default_rng(3)
    # Made-up prose: common words, rare names that go together, and passages that repeat.
    common = ["the", "of", "And", "a", "é", "in it"]
    names = [f"{x}{i}" for i in range(12) for x in "abc"]
    passages = [" ".join(rng.choice(common + names, 3 + i % 4)) for i in range(12)]
    docs = []
    for i in range(300):
        words = rng.choice(common + names, 120, p=[0.1] * 6 + [0.4 / 36] * 36).tolist()
        for at in rng.integers(0, 120, 6):
            words[at] += str(rng.choice([",", ".", "\n", "\r\n", " \t", "?!"]))
        words.insert(int(rng.integers(0, 120)), passages[int(rng.integers(0, 12) * rng.random())])
        docs.append((["en", "en", "en", "fr", None][i % 5], " ".join(words)))
    return [*docs, ("de", None), ("de", ""), ("de", " . "), ("de", "one word"), ("en", "the of " * 4000)]


@pytest.mark.parametrize("opened", [3, 16_000])
def test_phrases_equal_counting_everything(spark, docs, opened):
    want = phrases_by_hand(docs, 40, 8)
    table = spark.createDataFrame([(lang, text, 1) for lang, text in docs], "lang string, text string, word int").repartition(5)
    got = sorted(map(tuple, mine_phrases(table, top=40, least=8, opened=opened).collect()))
    assert {lang for lang, *_ in want} == {"en", "fr", "und"} and len({len(p.split(" ")) for _, _, p, *_ in want}) == 3
    assert got == want


def test_no_phrases(spark, docs):
    table = spark.createDataFrame(docs[:3], "lang string, text string")
    assert mine_phrases(table.limit(0)).count() == 0
    assert mine_phrases(table, least=1000).count() == 0
