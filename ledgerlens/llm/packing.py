"""Packing tokenized documents into training sequences: best fit, repeated over a tree.

Every partition packs its own pieces by best fit, longest first. Sequences that are
nearly full are done; the others travel on as single items to fewer partitions, where
best fit joins them, until one partition is left or hardly any can be joined. Only the
numbers and lengths of those remainders are shuffled again; tokens are joined at the end.
"""

from __future__ import annotations

import json
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import job_dir, run_id

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_level_encoding(definition: str) -> tiktoken.Encoding:
    """The encoder for a byte-level BPE tokenizer, from the JSON text of its ``tokenizers`` file.

    It gives the same ids as that library, in less time, if asked to allow special tokens:
    the file's added tokens have their own ids wherever a text holds them. In the file's vocabulary a printable byte stands for itself, and the
    others, in order, for the characters from number 256 on.
    """
    parsed = json.loads(definition)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
    added = {token["content"]: token["id"] for token in parsed["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): i for token, i in parsed["model"]["vocab"].items() if token not in added}
    return tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=added)


def tokenize(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end: int = 0) -> DataFrame:
    """(doc_id, piece, start, length, ids): each document's token ids, then ``end``, cut where longer than ``capacity``.

    ``ids`` holds unsigned 32-bit little-endian numbers. Pieces are ``capacity`` long, but
    for the first, which takes the rest. A null text counts as an empty one. The
    tokenizer's file is read once, by the driver, and sent to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def pieces(frames):
        encoding = byte_level_encoding(definition.value)
        last = np.array([end], "<u4").tobytes()
        for frame in frames:
            for at in range(0, len(frame), 256):
                part = frame.iloc[at:at + 256]
                rows = []
                for doc_id, text in zip(part["doc_id"], part["text"]):
                    ids = np.array(encoding.encode(text or "", allowed_special="all"), "<u4").tobytes() + last
                    total = len(ids) // 4
                    cuts = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
                    rows += [(doc_id, k, lo, hi - lo, ids[4 * lo:4 * hi]) for k, (lo, hi) in enumerate(zip(cuts, cuts[1:]))]
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])

    # As text, so that null ids don't turn the others into rounded numbers.
    out = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(pieces, "doc_id string, piece int, start long, length long, ids binary")
    return out.withColumn("doc_id", F.col("doc_id").cast("long"))


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item: longest first, each into the fullest bin that still has room.

    Open bins are listed by their free room, and a bit mask over the ``capacity + 1``
    possible values finds the smallest that suffices, so an item takes constant time.
    """
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    mask, bins = 0, 0
    out = np.empty(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = mask >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            chosen = room[free].pop()
            if not room[free]:
                mask ^= 1 << free
        else:
            free, chosen, bins = capacity, bins, bins + 1
        out[i] = chosen
        free -= length
        if free:
            room[free].append(chosen)
            mask |= 1 << free
    return out


def pack(pieces: DataFrame, capacity: int = 2048, slack: int = 8, partition_rows: int = 100_000, fan_in: int = 8) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: their place in sequences of at most ``capacity`` tokens.

    Needs a ``length`` from 1 to ``capacity``. Sequences with at most ``slack`` free
    tokens are done after the round that filled them. Places follow one another without
    gaps from 0. Columns named sequence_id or offset are replaced. Each round is written
    below the session's shared folder, so a lost executor repeats one round at most.
    Partitions get as few as ``partition_rows`` allows, but no more than ``fan_in`` times
    fewer in a round. Then a round that joins less than a hundredth is the last.
    """
    spark = pieces.sparkSession
    folder = job_dir(spark, "packing", run_id())
    pieces = pieces.drop("sequence_id", "offset")
    pieces.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("piece")).write.parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")
    rows = pieces.count()
    partitions = max(1, -(-rows // partition_rows))
    # A sequence in the making holds at most ``capacity`` pieces, so its list stays short.
    length = F.col("piece.length").cast("int")
    items = pieces.select(length.alias("fill"), F.array(F.struct("number", length.alias("length"))).alias("members"))
    kind = items.schema["members"].dataType.simpleString()
    done = []
    for level in count():
        def join_bins(batches, last=partitions == 1):
            batches = [batch for batch in batches if len(batch)]
            if not batches:
                return
            table = pa.Table.from_batches(batches)
            fill = table.column("fill").to_numpy()
            bins = best_fit(fill, capacity)
            order = np.argsort(bins, kind="stable")
            lists = table.column("members").combine_chunks().take(pa.array(order))
            starts = np.flatnonzero(np.diff(bins[order], prepend=-1))
            offsets = np.concatenate([lists.offsets.to_numpy()[starts], lists.offsets.to_numpy()[-1:]])
            total = np.add.reduceat(fill[order], starts)
            joined = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), lists.values)
            out = pa.table({"fill": pa.array(total, pa.int32()), "members": joined, "done": pa.array((total >= capacity - slack) | last)})
            yield from out.to_batches(max_chunksize=5000)

        dealt = items.repartition(partitions, F.xxhash64(F.col("members")[0], F.lit(level))) if partitions > 1 else items.coalesce(1)
        dealt.mapInArrow(join_bins, f"fill int, members {kind}, done boolean").write.parquet(f"{folder}/round-{level}")
        packed = spark.read.parquet(f"{folder}/round-{level}")
        done.append(packed.where("done").select("members"))
        if partitions == 1:
            break
        items = packed.where("not done").select("fill", "members")
        made, left = packed.count(), items.count()
        fewer = max(1, -(-partitions // fan_in), -(-left // partition_rows))
        if fewer >= partitions and made > 0.99 * rows:
            done.append(items.select("members"))
            break
        rows, partitions = left, min(fewer, partitions)
    full = done[0]
    for more in done[1:]:
        full = full.unionByName(more)
    numbered = full.withColumn("sequence_id", F.monotonically_increasing_id())
    numbered = numbered.select("sequence_id", "members", F.posexplode("members").alias("at", "member"))
    before = F.aggregate(F.slice("members", 1, F.col("at")), F.lit(0).cast("long"), lambda total, m: total + m["length"])
    places = numbered.select("member.number", "sequence_id", before.alias("offset"))
    return pieces.join(places, "number").select("piece.*", "sequence_id", "offset")
