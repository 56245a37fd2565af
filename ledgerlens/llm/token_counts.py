"""Token counts without tokenizing: a byte-pair tokenizer compiled to a finite-state transducer.

A sequence of pieces is what the tokenizer gives exactly if every two neighbours in it
are what it gives for the two alone. So the last piece of each prefix of a text follows
from the last pieces of a few shorter prefixes: those from which a piece may still be
growing. These make up a state. There are finitely many, and each transition says by how
much one more character changes the number of pieces.

Between two characters that no piece holds side by side the tokenizer always cuts. That
gives a chunk of a long text a short state map: what stands before its first such cut,
the count between its first and last cut, and what stands after the last. Maps compose
associatively, so chunks are read side by side in any tasks, and a scan puts them together.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from functools import lru_cache, reduce

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
# What stands between two sure cuts: pieces hold spaces only in front, and no line breaks.
PART = re.compile(f"{SPACE}*[^{SPACE}\n]*\n?")

# Text before the first sure cut of a chunk, number of pieces up to the last one, text after it (None without a cut).
StateMap = tuple[str, int, str | None]


class Vocabulary:
    """The pieces of a sentencepiece BPE model and how they merge."""

    def __init__(self, model: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.score = {model.id_to_piece(i): model.get_score(i) for i in plain}
        self.inside = {piece[i:i + 2] for piece in self.score for i in range(len(piece) - 1)}
        self.beginnings = {piece[:i]: piece[:i] for piece in self.score for i in range(len(piece))}
        self.known: dict[str, tuple[list, list]] = {}
        sample = "a  b\u3000\ufb01 e\u0301\n"
        plain_text = model.encode(sample, out_type=str) == model.encode(sample.replace(" ", SPACE), out_type=str)
        loose = any("\n" in pair or pair[1] == SPACE != pair[0] for pair in self.inside)
        if not plain_text or loose or not any(map(model.is_byte, ids)):
            raise ValueError("only for models that leave texts as they are, cut at spaces and lines, and have byte pieces")

    def edges(self, piece: str) -> tuple[list, list]:
        """What stood at the left and at the right end of ``piece`` while it was joined, from last to first.

        With each part goes the score of the join that made it, infinite for a character. Of all
        neighbours that join to a piece, the best-scored and leftmost are joined first. Both
        lists are empty if that never gives ``piece``.
        """
        found = self.known.get(piece)
        if found is None:
            parts = list(piece)
            left, right = [(parts[0], math.inf)], [(parts[-1], math.inf)]
            while len(parts) > 1:
                best = max(range(len(parts) - 1), key=lambda i: self.score.get(parts[i] + parts[i + 1], -math.inf))
                joined = parts[best] + parts[best + 1]
                if joined not in self.score:
                    break
                parts[best:best + 2] = [joined]
                if best == 0:
                    left.append((joined, self.score[joined]))
                if best == len(parts) - 1:
                    right.append((joined, self.score[joined]))
            found = self.known[piece] = (left[::-1], right[::-1]) if len(parts) == 1 else ([], [])
        return found

    def fits(self, before: str, piece: str) -> bool:
        """Whether ``piece`` can follow ``before``: whether no join that crosses the border between them ever comes first.

        Goes back from the finished pieces, undoing the later join each time. A crossing join
        must have come before the one that was undone last.
        """
        rights = self.edges(piece)[0]
        if not before or not rights:
            return bool(rights)
        lefts, score = self.edges(before)[1], self.score
        i = j = 0
        undone, in_right = -math.inf, True
        while True:
            (left, made_left), (right, made_right) = lefts[i], rights[j]
            crossing = score.get(left + right)
            if crossing is not None and (crossing > undone or crossing == undone and in_right):
                return False
            in_right = made_right <= made_left
            if in_right:
                if made_right == math.inf:
                    return True
                undone = made_right
                j += 1
            else:
                undone = made_left
                i += 1


def marked(text: str) -> str:
    """``text`` as the tokenizer reads it: with a space in front, and spaces made visible."""
    return f" {text}".replace(" ", SPACE) if text else ""


class State(dict):
    """A row of the transition table: character -> (next state, change in the number of pieces). Filled as it is used.

    ``open`` has an entry for each place, from far to near, at which a piece may have begun
    that is still growing: its text so far, the piece before it, and how many pieces the
    text has had since.
    """

    __slots__ = ("step", "open")

    def __init__(self, step: Callable[[State, str], tuple[State, int]], open: tuple):
        self.step, self.open = step, open

    def __missing__(self, char: str) -> tuple[State, int]:
        found = self[char] = self.step(self, char)
        return found


class Counter(dict):
    """Counts the pieces of a :func:`marked` text.

    What stands between two sure cuts is read by the transducer once and then remembered
    (this dictionary). The memory for that, and for transitions, is bounded: either table
    is begun anew when it has ``max_entries``.
    """

    def __init__(self, vocabulary: Vocabulary, max_entries: int = 400_000):
        self.vocabulary, self.max_entries = vocabulary, max_entries
        self.forget()

    def forget(self) -> None:
        self.steps, self.states = 0, {}
        self.start = self.state((("", "", 0),))

    def state(self, open: tuple) -> State:
        found = self.states.get(open)
        if found is None:
            found = self.states[open] = State(self.step, open)
        return found

    def step(self, state: State, char: str) -> tuple[State, int]:
        words = self.vocabulary
        self.steps += 1
        if char not in words.score:
            return self.start, len(char.encode("utf-8", "surrogatepass"))
        longer = [(text + char, before, since) for text, before, since in state.open]
        for piece, before, since in longer:
            if piece in words.score and words.fits(before, piece):
                break
        change = 1 - since
        growing = [(words.beginnings[text], before, since + change) for text, before, since in longer if text in words.beginnings]
        return self.state((*growing, ("", piece, 0))), change

    def __missing__(self, part: str) -> int:
        if self.steps > self.max_entries:
            self.forget()
        if len(self) > self.max_entries:
            self.clear()
        state, total = self.start, 0
        for char in part:
            state, change = state[char]
            total += change
        if len(part) < 50:
            self[part] = total
        return total

    def count(self, text: str) -> int:
        return sum(map(self.__getitem__, PART.findall(text)))

    def state_map(self, chunk: str) -> StateMap:
        """What ``chunk`` does to a text: all of it if it has no sure cut inside."""
        parts = [part for part in PART.findall(chunk) if part]
        if len(parts) < 2:
            return chunk, 0, None
        return parts[0], sum(map(self.__getitem__, parts[1:-1])), parts[-1]

    def compose(self, first: StateMap, second: StateMap) -> StateMap:
        """The map of two neighbouring chunks. Associative, so that chunks can be joined in any grouping."""
        (head, count, tail), (next_head, next_count, next_tail) = first, second
        if tail is None:
            return head + next_head, next_count, next_tail
        if next_tail is None:
            return head, count, tail + next_head
        return head, count + self.count(tail + next_head) + next_count, next_tail


@lru_cache(1)
def counter(model: bytes) -> Counter:
    """One for each Python worker, so that its tables serve all tasks there."""
    return Counter(Vocabulary(model))


def with_token_counts(docs: DataFrame, model_file: str, chunk: int = 1 << 16) -> DataFrame:
    """``docs`` with ``n_tokens``: how many pieces sentencepiece cuts ``text`` into, without begin or end marks.

    A null text has none. Texts longer than ``chunk`` characters are dealt out in chunks,
    equal texts once, and joined from the chunks' state maps; the others are counted where
    they are. Rows and other columns pass unchanged; an older ``n_tokens`` is replaced. The
    model file is read once, by the Spark driver, and sent to the tasks.
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        machine = counter(model.value)
        for texts in batches:
            yield pd.Series([machine.count(marked(text or "")) for text in texts], dtype="int64")

    def state_maps(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        machine = counter(model.value)
        for chunks in batches:
            yield pd.DataFrame([machine.state_map(chunk.replace(" ", SPACE)) for chunk in chunks], columns=["head", "count", "tail"])

    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        machine = counter(model.value)
        for texts in batches:
            whole = [reduce(machine.compose, [(m["head"], m["count"], m["tail"]) for m in maps]) for maps in texts]
            yield pd.Series([machine.count(head) + n + machine.count(tail or "") for head, n, tail in whole], dtype="int64")

    docs = docs.drop("n_tokens")
    long = F.coalesce(F.char_length("text") > chunk, F.lit(False))
    short = docs.where(~long).withColumn("n_tokens", F.pandas_udf(count, "long")("text"))

    texts = docs.where(long).select(F.sha2("text", 256).alias("key"), F.concat(F.lit(" "), "text").alias("text")).dropDuplicates(["key"])
    chunks = texts.select("key", F.posexplode(F.regexp_extract_all("text", F.lit(f"(?s).{{1,{chunk}}}"), F.lit(0))).alias("place", "chunk"))
    maps = chunks.repartition("key", "place").select(
        "key", "place", F.pandas_udf(state_maps, "head string, count long, tail string")("chunk").alias("map")
    )
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("place", "map"))), lambda x: x["map"])
    counted = maps.groupBy("key").agg(ordered.alias("maps")).select("key", F.pandas_udf(scan, "long")("maps").alias("n_tokens"))
    keyed = docs.where(long).withColumn("key", F.sha2("text", 256))
    joined = keyed.join(counted, "key").select(*[keyed[f"`{c}`"] for c in docs.columns], "n_tokens")
    return short.unionByName(joined)
