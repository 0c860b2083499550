"""Numbers of word pieces by an automaton that never builds the pieces.

Words are cut greedily into the longest pieces of a vocabulary. The automaton is the vocabulary's trie; where a
word leaves it, a link leads on to the node for what is left after the pieces read so far, and says how many
pieces those are. Each character is so read once.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.llm.packing import tokenizer_file
from switchboard.llm.words import NOT_SPACE, slices, spans

_LONG_WORD = 1024  # bytes


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in the vocabularies of byte-level tokenizers.

    Visible characters stand for themselves; the other bytes follow each other from character 256 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


def vocabulary(path: str) -> list[bytes]:
    """The pieces of a byte-level tokenizer file."""
    with open(path, encoding="utf-8") as file:
        pieces = json.load(file)["model"]["vocab"]
    table = byte_characters()
    return [bytes(table[c] for c in piece) for piece in pieces if all(c in table for c in piece)]


@dataclass
class Automaton:
    edges: np.ndarray  # node * 256 + byte, ascending
    targets: np.ndarray
    fail: np.ndarray
    popped: np.ndarray  # pieces on the way over the link
    rest: np.ndarray  # pieces to the end, if the word ends here

    def counts(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Pieces of each word: short words are read side by side, the few very long ones one after another."""
        long = ends - starts > _LONG_WORD
        out = np.empty(len(starts), dtype=np.int64)
        out[~long] = self._side_by_side(data, starts[~long], ends[~long])
        out[long] = [self._alone(data[a:b].tobytes()) for a, b in zip(starts[long].tolist(), ends[long].tolist())]
        return out

    def _alone(self, word: bytes) -> int:
        step, fail, popped = self._steps, self._links, self._popped
        node, total = step[32], 0
        for byte in word:
            while (to := step.get(node << 8 | byte)) is None:
                total += popped[node]
                node = fail[node]
            node = to
        return total + int(self.rest[node])

    @cached_property
    def _steps(self) -> dict[int, int]:
        return dict(zip(self.edges.tolist(), self.targets.tolist()))

    @cached_property
    def _links(self) -> list[int]:
        return self.fail.tolist()

    @cached_property
    def _popped(self) -> list[int]:
        return self.popped.tolist()

    def _side_by_side(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        order = np.argsort(starts - ends, kind="stable")  # the longest first, so that those still read stay in front
        starts, lengths = starts[order], (ends - starts)[order]
        node, total = np.full(len(starts), self._step(0, 32)), np.zeros(len(starts), dtype=np.int64)
        for k in range(int(lengths.max(initial=0))):
            reading = np.arange(np.searchsorted(-lengths, -k))
            byte = data[starts[reading] + k].astype(np.int64)
            while len(reading):
                edge = node[reading] * 256 + byte
                spot = np.minimum(np.searchsorted(self.edges, edge), len(self.edges) - 1)
                there = self.edges[spot] == edge
                node[reading[there]] = self.targets[spot[there]]
                reading, byte = reading[~there], byte[~there]
                total[reading] += self.popped[node[reading]]
                node[reading] = self.fail[node[reading]]
        out = np.empty(len(starts), dtype=np.int64)
        out[order] = total + self.rest[node]
        return out

    def _step(self, node: int, byte: int) -> int:
        return int(self.targets[np.searchsorted(self.edges, node * 256 + byte)])


def automaton(pieces: list[bytes]) -> Automaton:
    """The automaton of a vocabulary; bytes that it lacks count as pieces of their own."""
    children: list[dict[int, int]] = [{}]
    piece = [False]
    for text in {*pieces, *(bytes([b]) for b in range(256))} - {b""}:
        node = 0
        for byte in text:
            if byte not in children[node]:
                children[node][byte] = len(children)
                children.append({})
                piece.append(False)
            node = children[node][byte]
        piece[node] = True
    fail, popped, rest = ([0] * len(children) for _ in range(3))
    queue = deque([0])
    while queue:
        parent = queue.popleft()
        for byte, node in children[parent].items():
            queue.append(node)
            if piece[node]:
                popped[node] = rest[node] = 1
                continue
            at, count = fail[parent], popped[parent]
            while byte not in children[at]:
                at, count = fail[at], count + popped[at]
            fail[node], popped[node] = children[at][byte], count
            rest[node] = count + rest[fail[node]]
    edges = sorted((node * 256 + byte, to) for node, own in enumerate(children) for byte, to in own.items())
    keys, targets = np.array(edges, dtype=np.int64).T
    return Automaton(keys, targets, *(np.array(x, dtype=np.int64) for x in (fail, popped, rest)))


def token_counts(docs: DataFrame, pieces: list[bytes]) -> DataFrame:
    """doc_id, n_words and n_tokens of each document; a word starts with the blank before it.

    ``docs`` has doc_id and text; other columns are ignored. White space parts words and has no tokens of its
    own. A null or empty text has none, an empty table gives no rows, and repeated rows are counted each. Texts and words may be of any length.
    """
    shared = docs.sparkSession.sparkContext.broadcast(automaton(pieces))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in slices(batch.column("text")):
                found = spans(data, offsets, NOT_SPACE, lower=False)
                _, at, turn = np.unique(found.hashes(), return_index=True, return_inverse=True)
                counts = shared.value.counts(found.data, found.starts[at], found.ends[at])[turn]
                total = np.concatenate([[0], np.cumsum(counts)])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(low, high - low), pa.array(np.diff(found.first)), pa.array(np.diff(total[found.first]))],
                                                 names=["doc_id", "n_words", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    return token_counts(spark.read.parquet(f"{tables}/documents.parquet"), vocabulary(tokenizer_file("byte_bpe_50k.json")))
