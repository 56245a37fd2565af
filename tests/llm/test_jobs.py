"""What the jobs return, column by column, against plain versions that look at every row of small tables."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from tokenizers import Tokenizer

from ledgerlens.llm import jobs

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SPACE = " \t\n\v\f\r"


def _rows(tables_dir, name):
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


@pytest.fixture(scope="module")
def docs(odd_dir):
    rows = [(r["doc_id"], r["text"] or "") for r in _rows(odd_dir, "documents")]
    assert len({doc_id for doc_id, _ in rows}) == len(rows) > 0
    return rows


def _fold(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


def _words(text):
    return re.findall(f"[^{SPACE}]+", text.translate(LOWER))


def _returned(table):
    return sorted(map(tuple, table.collect()))


def test_simhash_duplicates(spark, odd_dir, docs):
    prints = {}
    for doc_id, text in docs:
        words = _words(text)
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        prints[doc_id] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    group = {doc_id: doc_id for doc_id in prints}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    assert _returned(jobs.simhash_duplicates(spark, odd_dir)) == sorted((d, f"{p:016x}", group[d]) for d, p in prints.items())


def test_web_archive_catalog(spark, odd_dir):
    pages = [(r["page_id"], (r["html"] or "").encode()) for r in _rows(odd_dir, "pages")]
    first = {}
    for page_id, payload in sorted(pages):
        first.setdefault(payload, page_id)
    want = []
    for page_id, payload in pages:
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        kind = ("response", None) if first[payload] == page_id else ("revisit", first[payload])
        want.append((page_id, len(payload), digest, *kind))
    got = jobs.web_archive_catalog(spark, odd_dir).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert _returned(got) == sorted(want)


def test_shared_line_report(spark, odd_dir, docs):
    key = lambda line: line.strip(SPACE).translate(LOWER)
    holders = Counter(k for _, text in docs for k in {key(line) for line in text.split("\n")})
    want = []
    for doc_id, text in docs:
        lines = text.split("\n")
        kept = [line for line in lines if not key(line) or holders[key(line)] < 10]
        want.append((doc_id, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    assert _returned(jobs.shared_line_report(spark, odd_dir)) == sorted(want)


def test_text_likelihood(spark, odd_dir, docs):
    tokens = {doc_id: [*_words(text), "\n"] for doc_id, text in docs}
    seen = Counter(t for doc_id, own in tokens.items() if _fold(doc_id, 7) != 2 for t in own)
    total, distinct = sum(seen.values()), len(seen)
    scores = {r.doc_id: r for r in jobs.text_likelihood(spark, odd_dir).collect()}
    assert scores.keys() == tokens.keys()
    for doc_id, own in tokens.items():
        r = scores[doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (_fold(doc_id, 7) == 2, len(own), sum(t in seen for t in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((seen[t] + 1) / (total + distinct + 1)) for t in own))
        assert r.score <= 0


def test_toxic_documents(spark, odd_dir, docs):
    found = {r.doc_id: r for r in jobs.toxic_documents(spark, odd_dir).collect()}
    assert found.keys() == dict(docs).keys()
    assert all(r.held_out == (_fold(d, 4) == 2) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for d, r in found.items())


def test_benchmark_overlap(spark, odd_dir, docs):
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    windows = defaultdict(set)
    for item in _rows(odd_dir, "benchmark"):
        words = split(item["text"])
        for i in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[i:i + 10])].add(str(item["item_id"]))
    want = []
    for doc_id, text in docs:
        words, hit, items = split(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    items |= windows[tuple(words[i:i + size])]
        want.append((doc_id, len(words), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit)))
    assert any(row[-1] for row in want)
    assert _returned(jobs.benchmark_overlap(spark, odd_dir)) == sorted(want)


def test_packed_sequences(spark, odd_dir, docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 0] for doc_id, text in docs}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in jobs.packed_sequences(spark, odd_dir).collect():
        own = np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4")
        assert len(own) == r.length and zlib.crc32(own.tobytes()) == r.ids_crc32
        pieces[r.doc_id].append((r.piece, r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == ids.keys()
    for doc_id, own in pieces.items():
        own.sort()
        assert [p for p, _, _ in own] == list(range(math.ceil(len(ids[doc_id]) / 2048)))
        assert [s for _, s, _ in own] == [0, *np.cumsum([n for _, _, n in own])[:-1]] and sum(n for _, _, n in own) == len(ids[doc_id])
    for own in sequences.values():
        own.sort()
        assert [o for o, _ in own] == [0, *np.cumsum([n for _, n in own])[:-1]] and sum(n for _, n in own) <= 2048
