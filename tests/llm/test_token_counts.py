"""Token counts by transducer against the tokenizer library itself."""

from __future__ import annotations

import os

import numpy as np
import pytest
import sentencepiece

from ledgerlens.llm.token_counts import Counter, Vocabulary, marked, with_token_counts


@pytest.fixture(scope="module")
def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts() -> list[str]:
    # Made-up texts: runs of spaces, special strings, unknown characters, and random letters without a sure cut.
    rng = np.random.default_rng(5)
    mixed = ["".join(rng.choice(list("aeinorst   \n\tTh.,'é日😀▁\x00"), rng.integers(1, 400))) for _ in range(200)]
    unbroken = ["".join(rng.choice(list("aeinorsthx"), 3000)), "a" * 3000, " " * 3000, "\n" * 500, "end " * 800, "naïve" + " " * 130]
    return ["", " ", "  a  b ", "<s> </s> <unk> <0x0A>", *mixed, *unbroken]


def test_counts_equal_the_tokenizer(spark, model_file, texts):
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=model_file)
    want = sorted([(i, "kept", len(tokenizer.encode(text))) for i, text in enumerate(texts)] + [(-1, "kept", 0)])
    rows = [(i, text, "kept", "old") for i, text in enumerate(texts)] + [(-1, None, "kept", "old")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `a.key` string, n_tokens string")
    for chunk in (100, 1 << 16):
        got = with_token_counts(docs, model_file, chunk)
        assert got.columns == ["doc_id", "text", "a.key", "n_tokens"]
        assert sorted((r[0], r[2], r[3]) for r in got.collect()) == want
    assert with_token_counts(docs.limit(0), model_file).count() == 0


def test_repeated_rows_and_missing_ids_stay(spark, model_file):
    docs = spark.createDataFrame([(None, "word " * 60), (1, "word " * 60), (1, "word " * 60), (1, "word")], "doc_id long, text string")
    got = [r.n_tokens for r in with_token_counts(docs, model_file, 100).collect()]
    assert sorted(got) == [1, 61, 61, 61]


def test_state_maps_compose_in_any_grouping(model_file, texts):
    with open(model_file, "rb") as file:
        machine = Counter(Vocabulary(file.read()), max_entries=2000)
    for text in texts:
        text = marked(text)
        a, b, c = (machine.state_map(text[start:end]) for start, end in ((0, 37), (37, 127), (127, None)))
        left, right = machine.compose(machine.compose(a, b), c), machine.compose(a, machine.compose(b, c))
        counted = [machine.count(head) + n + machine.count(tail or "") for head, n, tail in (left, right)]
        assert counted == [machine.count(text)] * 2
