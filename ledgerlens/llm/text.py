"""Shared helpers for texts: hashed byte n-grams, and adding computed columns without touching the others."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType


def hashed_grams(raw: bytes, size: int, bits: int) -> np.ndarray:
    """A slot below 2^bits for each byte of ``raw``: a hash of the ``size`` bytes that end there.

    All ASCII white space counts as a space, and the text is preceded by spaces.
    """
    data = np.frombuffer(b" " * (size - 1) + raw, np.uint8)
    data = np.where((data >= 9) & (data <= 13), 32, data).astype(np.uint64)
    code = np.zeros(len(raw), np.uint64)
    for i in range(size):
        code = code << np.uint64(8) | data[i:i + len(raw)]
    return (code * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - bits)).astype(np.int64)


def with_text_columns(docs: DataFrame, new: StructType, compute: Callable[[list[str | None]], list[list]]) -> DataFrame:
    """``docs`` with columns computed from its texts, a batch at a time; its other columns pass unchanged.

    ``compute`` gets the texts of a batch and returns one list for each field of ``new``.
    Columns of ``docs`` that have the name of a new one are replaced. Spark takes no names
    with dots here, so rename such columns before.
    """
    names = {field.name.lower() for field in new}
    docs = docs.drop(*[c for c in docs.columns if c.lower() in names])
    types = [to_arrow_type(field.dataType) for field in new]

    def extend(batches):
        for batch in batches:
            texts = batch.column("text").to_pylist()
            # Part by part, so that the memory for one batch stays small where texts are long.
            parts = [compute(texts[i:i + 256]) for i in range(0, len(texts), 256)]
            columns = [pa.array([x for part in parts for x in part[k]], kind) for k, kind in enumerate(types)]
            schema = batch.schema
            for field, kind in zip(new, types):
                schema = schema.append(pa.field(field.name, kind))
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], schema=schema)

    return docs.mapInArrow(extend, StructType([*docs.schema, *new]))


def rated_texts(docs: DataFrame, ratings: DataFrame, most: int) -> DataFrame:
    """``ratings`` joined with the texts of their documents by ``doc_id``: all, or about ``most`` chosen by a hash of the id.

    Equal ratings of a document count once. The choice is made before the join, so the
    ratings that travel to the texts are few whatever the input, and no text is shuffled.
    """
    ratings = ratings.distinct()
    share = min(1.0, most / max(1, ratings.count()))
    chosen = ratings.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def fold(doc_id: str, folds: int) -> F.Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``. A null id is in fold 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds, F.lit(0))


def usable_vector(name: str) -> F.Column:
    """Whether a column of numbers is there, has some, and all of them are finite."""
    return F.coalesce((F.size(name) > 0) & F.forall(name, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
