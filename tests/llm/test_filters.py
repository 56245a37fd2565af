"""Line dedup, toxicity, quality and benchmark decontamination, each against a plain version or held-out ratings."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import decontamination, line_dedup, quality, toxicity
from ledgerlens.llm.text import rated_texts

ASCII_LOWER = {i: i + 32 for i in range(65, 91)}
DOCS = "doc_id long, text string, shard string"


def lines_by_hand(texts: list[str | None], min_docs: int) -> list[tuple]:
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(ASCII_LOWER)
    docs = Counter(k for text in texts for k in {key(line) for line in (text or "").split("\n")})
    out = []
    for text in texts:
        lines = (text or "").split("\n")
        kept = [line for line in lines if not key(line) or docs[key(line)] < min_docs]
        out.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


@pytest.fixture(scope="module")
def line_texts() -> list[str | None]:
    # Made-up lines: shared ones in several spellings, blank ones, and lines that only look alike.
    shared = ["Subscribe now", " subscribe NOW\t", "É subscribe", "é subscribe", " Subscribe now"]
    return [f"{shared[i % 5]}\nown {i}\n\n  \n{shared[i % 2]}" for i in range(25)] + [None, "", "\n\n", "only\rhere"] * 3


def test_shared_lines_go_and_others_stay(spark, line_texts):
    docs = spark.createDataFrame([(i, text, "s") for i, text in enumerate(line_texts)], DOCS)
    for room in (1 << 20, 1):  # one pass, and one for each shard
        index = line_dedup.revise(None, docs, min_docs=5, shard_keys=10)
        got = line_dedup.drop_shared_lines(docs, index, broadcast_bytes=room).orderBy("doc_id").collect()
        assert [(r.n_lines, r.n_dropped, r.text or "") for r in got] == lines_by_hand(line_texts, 5)
        assert got[25].text is None and got[0].shard == "s"


def test_withdrawn_documents_leave_no_trace(spark, line_texts):
    docs = spark.createDataFrame([(i, text, "s") for i, text in enumerate(line_texts)], DOCS)
    first, rest = docs.where("doc_id % 3 > 0"), docs.where("doc_id % 3 = 0")
    one = line_dedup.revise(None, first, min_docs=5)
    both = line_dedup.revise(one, rest, min_docs=5)
    back = line_dedup.revise(both, rest, add=False, min_docs=5)
    texts = lambda index: [r.text for r in line_dedup.drop_shared_lines(docs, index).orderBy("doc_id").collect()]
    assert texts(both) == texts(line_dedup.revise(None, docs, min_docs=5)) != texts(one)
    assert texts(back) == texts(one)
    assert sorted(map(tuple, back.counts.collect())) == sorted(map(tuple, one.counts.collect()))
    with pytest.raises(ValueError, match="withdrawn"):
        line_dedup.revise(one, rest, add=False, min_docs=5)


def test_cuckoo_filter_never_forgets_a_key():
    keys = np.random.default_rng(1).integers(-(1 << 62), 1 << 62, 30_000)
    table = line_dedup.new_filter(20_000)
    line_dedup.insert(table, keys[:20_000])
    assert line_dedup.contains(table, keys[:20_000]).all()
    assert line_dedup.contains(table, keys[20_000:]).mean() < 0.001
    line_dedup.delete(table, keys[:10_000])
    assert line_dedup.contains(table, keys[10_000:20_000]).all()
    assert line_dedup.contains(table, keys[:10_000]).mean() < 0.01


def test_no_documents(spark):
    none = spark.createDataFrame([], DOCS)
    assert line_dedup.drop_shared_lines(none, line_dedup.revise(None, none)).count() == 0
    assert toxicity.score(none, toxicity.fit(none.withColumn("toxic", F.lit(1)))).count() == 0
    assert quality.grade(none, quality.fit(none.withColumn("grade", F.lit(1)))).count() == 0
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.find_passages(none, items).count() == 0


def segments_by_hand(scores: list[float]) -> list[tuple[int, int]]:
    """Maximal segments by their definition: the best range first, then the same to its left and right."""
    best = max(((sum(scores[a:b]), a - b, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0,))
    if best[0] <= 0:
        return []
    a, b = best[2:]
    return segments_by_hand(scores[:a]) + [(a, b)] + [(b + x, b + y) for x, y in segments_by_hand(scores[b:])]


def test_segments_are_all_maximal_ones():
    rng = np.random.default_rng(3)
    for _ in range(300):
        scores = np.round(rng.normal(-0.3, 2, rng.integers(0, 14)), 6)
        found = toxicity.segments(scores, 0.0)
        assert [(a, b) for a, b, _ in found] == segments_by_hand(scores.tolist())
        assert max([0.0, *(s for _, _, s in found)]) == pytest.approx(toxicity.best_segment(scores))


def made_up_texts(n: int, seed: int) -> list[tuple[int, str, int]]:
    """Invented prose; every fifth text holds an invented insult in several forms."""
    rng = np.random.default_rng(seed)
    syllables = np.array("ka lo mi ten sur pa vel dor in ash ter qua".split())
    out = []
    for i in range(n):
        words = ["".join(rng.choice(syllables, rng.integers(1, 4))) for _ in range(rng.integers(20, 200))]
        if i % 5 == 0:
            at = int(rng.integers(0, len(words)))
            words[at:at] = [f"grumbzok{rng.choice(syllables)}" for _ in range(3)]
        out.append((seed * 10_000 + i, " ".join(words), int(i % 5 == 0)))
    return out


def test_toxic_passages_are_found_in_unseen_texts(spark):
    schema = "doc_id long, text string, toxic int"
    model = toxicity.fit(spark.createDataFrame(made_up_texts(1500, 1), schema))
    unseen = made_up_texts(200, 2) + [(1, None, 0), (2, "", 0), (3, "ka lo " * 50_000, 0)]
    got = toxicity.score(spark.createDataFrame(unseen, schema), model).collect()
    assert np.mean([(r.toxicity >= 0.3) == (r.toxic == 1) for r in got]) > 0.97
    marked = [r for r in got if r.toxic and r.toxic_passages]
    assert len(marked) > 35
    for row in marked:
        assert any("grumbz" in row.text.encode()[p.start:p.end].decode() for p in row.toxic_passages)


def test_ratings_are_chosen_before_they_meet_texts(spark):
    docs = spark.createDataFrame([(i, f"text {i}", "s") for i in range(2000)] + [(None, "x", "s")], DOCS)
    ratings = docs.select("doc_id", F.lit(1).alias("toxic"))
    every = rated_texts(docs, ratings.unionByName(ratings), 5000).collect()
    assert sorted(r.doc_id for r in every) == list(range(2000)) and all(r.text == f"text {r.doc_id}" for r in every)
    assert 100 < rated_texts(docs, ratings, 200).count() < 300


def test_ordered_grades_are_learned(spark):
    rng = np.random.default_rng(5)
    words = {0: "zzz xxx qqq", 1: "plain okay usual", 2: "lucid elegant precise"}

    def texts(n, seed):
        return [(seed + i, " ".join(rng.choice(words[g].split() + ["and", "the", "of"], 30)), g) for i in range(n) for g in [int(rng.integers(0, 3))]]

    schema = "doc_id long, text string, grade int"
    model = quality.fit(spark.createDataFrame(texts(600, 0) + [(9999, "unrated", None)], schema))
    assert model.grades.tolist() == [0, 1, 2] and model.thresholds[0] <= model.thresholds[1]
    got = quality.grade(spark.createDataFrame(texts(150, 1000) + [(1, None, None)], schema), model).collect()
    rated = [r for r in got if r.grade is not None]
    assert np.mean([round(r.expected_grade) == r.grade for r in rated]) > 0.95
    assert all(r.expected_grade == pytest.approx(sum(r.grade_tails)) and r.grade_tails[0] >= r.grade_tails[1] for r in got)


def test_computed_columns_replace_old_ones_and_keep_the_rest(spark):
    docs = spark.createDataFrame([(1, "a", [1, None], "old")], "doc_id long, text string, list_of array<int>, Toxicity string")
    new = toxicity.score(docs, toxicity.fit(docs.select("doc_id", "text", F.lit(0).alias("toxic"))))
    assert new.columns == ["doc_id", "text", "list_of", "toxicity", "toxic_passages"]
    assert new.first()["list_of"] == [1, None] and new.schema["toxicity"].dataType.simpleString() == "double"


def hits_by_hand(text: str | None, items: list[tuple], window: int) -> tuple[int, list[str]]:
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(ASCII_LOWER))
    words, hit, found = split(text), set(), set()
    for item, passage in items:
        wanted = split(passage)
        for at in range(max(1, len(wanted) - window + 1)) if wanted else []:
            part = wanted[at:at + window]
            for i in range(len(words) - len(part) + 1):
                if words[i:i + len(part)] == part:
                    hit.update(range(i, i + len(part)))
                    found.add(str(item))
    return len(hit), sorted(found)


def test_benchmark_passages_are_found_word_for_word(spark):
    count = lambda a, b: " ".join(f"w{i}" for i in range(a, b))
    # Made-up items: long, overlapping, short, blank, null and repeated ones.
    items = [(1, count(0, 30)), (2, count(20, 45)), (10, "Short one"), (3, None), (4, " - "), (1, count(0, 30)), (5, "é É"), (6, "the " * 12)]
    texts = [
        count(0, 9), count(0, 10), "x " + count(5, 15).upper() + "! y", count(0, 50), f"{count(3, 20)} and {count(25, 40)}", "a short-one.", None, "",
        "é É", "é é", "the " * 40, count(0, 9) + " w10", count(0, 10),
    ]
    docs = spark.createDataFrame([(i, text, "s") for i, text in enumerate(texts)], DOCS)
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = {r.digest: (r.hit, r["items"]) for r in decontamination.find_passages(docs, bench).select(
        "digest", decontamination.covered(F.col("spans")).alias("hit"), "items").collect()}
    for text in texts:
        assert found.get(hashlib.md5((text or "").encode()).hexdigest(), (0, [])) == hits_by_hand(text, items, 10), text
    kept = {r.doc_id for r in decontamination.drop_contaminated(docs, bench).collect()}
    assert kept == {i for i, text in enumerate(texts) if not hits_by_hand(text, items, 10)[0]}
