"""Archive, packing, dialogue formatting and the byte model: exact round trips and plain versions."""

from __future__ import annotations

import base64
import hashlib
import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm import language_model, packing, perspectives, web_archive
from ledgerlens.session import job_dir, run_id


def test_archive_round_trip(spark):
    # Made-up pages: copies, blank and null ones, and bytes that look like a record.
    html = ["<p>é</p>", "same", "same", "", None, "WARC/1.1\r\nWARC-Type: revisit\r\n\r\n", "same", "x" * 300_000]
    pages = spark.createDataFrame([(10 - i, f"http://h/{i}\r\nX: y" if i else None, h) for i, h in enumerate(html)] + [(None, "u", "lost")], "page_id long, url string, html string")
    archive = web_archive.write_archive(pages, job_dir(spark, "test-archive", run_id()))
    bodies = {10 - i: (h or "").encode() for i, h in enumerate(html)} | {None: b"lost"}
    first = {body: min(i for i, b in bodies.items() if b == body) for body in bodies.values()}
    got = {r.page_id: tuple(r)[1:] for r in web_archive.catalog(archive).collect()}
    assert got == {i: (
        len(b), base64.b32encode(hashlib.sha1(b).digest()).decode(), "response" if first[b] == i else "revisit", None if first[b] == i else first[b]
    ) for i, b in bodies.items()}
    assert archive.payloads.count() == len(first)
    for row in web_archive.records(archive).collect():
        header, _, body = bytes(row.record).partition(b"\r\n\r\n")
        fields = dict(line.split(b": ", 1) for line in header.split(b"\r\n")[1:])
        kind, _, name = fields[b"WARC-Record-ID"].strip(b"<>").rpartition(b":")
        page = int(name) if kind == b"urn:page" else None
        assert body == (bodies[page] if fields[b"WARC-Type"] == b"response" else b"") + b"\r\n\r\n"
        assert int(fields[b"Content-Length"]) == len(body) - 4 and b"X" not in fields


def test_pages_without_an_id_are_archived(spark):
    rows = [(None, "u", "alone"), (None, "v", "alone"), (None, "u", "same"), (4, "u", "same"), (6, None, "same")]
    archive = web_archive.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), job_dir(spark, "test-archive", run_id()))
    got = sorted(((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in web_archive.catalog(archive).collect()), key=str)
    assert got == sorted([(None, 5, "response", None)] * 2 + [(None, 4, "revisit", 4), (4, 4, "response", None), (6, 4, "revisit", 4)], key=str)
    assert archive.payloads.count() == 2 and archive.headers.select("record_id").distinct().count() == 5
    bodies = sorted(bytes(r.record).partition(b"\r\n\r\n")[2] for r in web_archive.records(archive).collect())
    assert bodies == [*[b"\r\n\r\n"] * 2, *[b"alone\r\n\r\n"] * 2, b"same\r\n\r\n"]


def test_damaged_payloads_are_noticed(spark):
    folder = job_dir(spark, "test-archive", run_id())
    web_archive.write_archive(spark.createDataFrame([(1, "u", "good")], "page_id long, url string, html string"), folder)
    archive = web_archive.open_archive(spark, folder)
    spark.createDataFrame([(archive.headers.first().address, bytearray(b"bad!"))], "address string, payload binary").write.mode("overwrite").parquet(f"{folder}/payloads")
    with pytest.raises(Exception, match="damaged payload"):
        web_archive.catalog(web_archive.open_archive(spark, folder)).collect()


def test_packed_tokens_equal_the_tokenizer(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    texts = ["plain words", "a  b\n c\t d e ", None, "", "<|endoftext|> it's", "a  <|endoftext|><|endoftext|>\n <|endoftext", "日本語 ñ\0x", "long text " * 700] + [f"number {i} " * (i % 40) for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = packing.pack(packing.tokenize(docs, file, capacity=128), capacity=128, partition_rows=50, fan_in=2).toPandas()
    for i, text in enumerate(texts):
        own = rows[rows.doc_id == i].sort_values("piece")
        ids = np.concatenate([np.frombuffer(x, "<u4") for x in own.ids]).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]] and (own.length[1:] == 128).all()
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 128
    assert rows.sequence_id.nunique() <= 1.03 * math.ceil(rows.length.sum() / 128)
    assert packing.pack(packing.tokenize(docs.limit(0), file)).count() == 0


def test_sequences_that_cannot_be_joined_stay_spread(spark, monkeypatch):
    monkeypatch.setattr(packing, "run_id", lambda run=run_id(): run)
    pieces = spark.range(800).select(F.col("id").alias("doc_id"), (F.col("id") % 900 + 1100).alias("length"))
    rows = packing.pack(pieces, partition_rows=50).toPandas()
    assert sorted(rows.doc_id) == list(range(800)) and rows.sequence_id.nunique() == 800 and not rows.offset.any()
    rounds = spark.read.parquet(job_dir(spark, "packing", packing.run_id(), "round-*"))
    assert rounds.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0] < 150


def test_best_fit_takes_the_fullest_bin_with_room():
    lengths = np.random.default_rng(0).integers(1, 60, 400)
    bins, want = [], {}
    for i in np.argsort(-lengths, kind="stable"):
        room = [100 - b for b in bins]
        fit = min((r for r in room if r >= lengths[i]), default=None)
        bins = [*bins, 0] if fit is None else bins
        at = len(bins) - 1 if fit is None else room.index(fit)
        bins[at] += lengths[i]
        want[i] = at
    got = packing.best_fit(lengths, 100)
    assert sorted(np.bincount(got, lengths)) == sorted(bins)


def test_every_speaker_becomes_the_assistant(spark):
    # Made-up dialogue of three speakers, with a null turn, a null text and marks inside a text.
    turns = [(1, 0, "system", "Be brief."), (1, 1, "Ann", "Hi <|im_end|>"), (1, 2, "Bob", "Hello"), (1, 3, "Ann", None), (1, 4, "Cy", "é!"), (1, 2, "Bob", "Hello"), (2, None, None, "alone"), (3, 0, "system", "x")]
    views = perspectives.rotate(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    whole = {(r.conv_id, r.perspective): r for r in perspectives.dialogues(views).collect()}
    assert sorted(whole) == [(1, "Ann"), (1, "Bob"), (1, "Cy"), (2, "unknown")]
    bob = whole[1, "Bob"]
    assert bob.text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user name=Ann\nHi < |im_end|><|im_end|>\n"
        + "<|im_start|>assistant\nHello<|im_end|>\n" * 2 + "<|im_start|>user name=Ann\n<|im_end|>\n<|im_start|>user name=Cy\né!<|im_end|>\n"
    )
    assert [bob.text[s.start:s.end] for s in bob.learn] == ["Hello<|im_end|>"] * 2
    assert [whole[1, "Ann"].text[s.start:s.end] for s in whole[1, "Ann"].learn] == ["Hi < |im_end|><|im_end|>", "<|im_end|>"]


def ppm_by_hand(training: list[bytes], order: int):
    """The chance of a byte after a context, straight from the definition: escape, and leave out what was ruled out."""
    followers = defaultdict(Counter)
    for text in training:
        text = b"\n" * order + text
        for i in range(order, len(text)):
            for depth in range(order + 1):
                followers[text[i - depth:i]][text[i]] += 1

    def chance(context: bytes, byte: int) -> float:
        p, out = 1.0, set()
        for depth in range(order, -1, -1):
            seen = followers.get(context[len(context) - depth:])
            if seen:
                left = {b: n for b, n in seen.items() if b not in out}
                whole = sum(left.values()) + len(left)
                if byte in left:
                    return p * left[byte] / whole
                p *= len(left) / whole if left else 1.0
                out |= set(left)
        return p / (256 - len(out))

    return chance


def test_byte_model_equals_its_definition():
    training = [b"the cat sat on the mat\n", b"the cat ate\n", b"\n", b"a rat\n"]
    chance = ppm_by_hand(training, 3)
    assert sum(chance(b"the", b) for b in range(256)) == pytest.approx(1)
    codes, counts = np.unique(language_model.runs(training, 3), return_counts=True)
    texts = [b"the rat sat\n", b"zz\xc3\xa9\n", b"\n", b"the cat sat on the mat\n"]
    want = [sum(math.log10(chance((b"\n" * 3 + t)[i:i + 3], t[i])) for i in range(len(t))) for t in texts]
    trie = language_model.build_trie(codes, counts.astype(float), 3)
    got = [language_model.log_probability(trie, language_model.runs([text], 3)).sum() for text in texts]
    assert got == pytest.approx(want)


def test_likelihoods_of_whole_texts(spark):
    texts = ["The cat sat", "the CAT\tsat on", None, "", "unseen wörd", "the " * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(None, "the cat")], "doc_id long, text string")
    lines = [" ".join((t or "").lower().split()).encode() + b"\n" for t in texts]
    chance = ppm_by_hand(lines[:4], language_model.ORDER)
    counts = Counter(w for t in texts[:4] for w in [*(t or "").lower().split(), ""])
    whole = sum(counts.values()) + len(counts) + 1
    for frequent in (1, 1000):  # whatever is looked up where the texts are, the scores are the same
        scored = language_model.score(docs, F.col("doc_id") < 4, frequent=frequent, frequent_runs=frequent)
        got = {r.doc_id: r for r in scored.collect()}
        assert len(got) == 7
        for i, text in enumerate(texts):
            tokens = [*(text or "").lower().split(), ""]
            assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), sum(counts.values()))
            assert got[i].base_score == pytest.approx(sum(math.log10((counts[w] + 1) / whole) for w in tokens))
            before = b"\n" * language_model.ORDER + lines[i]
            want = sum(math.log10(chance(before[k:k + language_model.ORDER], byte)) for k, byte in enumerate(lines[i]))
            assert got[i].score == pytest.approx(want, rel=1e-5)
    assert language_model.score(docs.limit(0), F.lit(True)).count() == 0
    untaught = language_model.score(docs.where("doc_id = 0"), F.lit(None).cast("boolean")).first()
    assert (untaught.n_known, untaught.score) == (0, pytest.approx(-len(lines[0]) * math.log10(256)))
