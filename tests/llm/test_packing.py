"""Packing: every id of every document in exactly one piece, full sequences, and a curve without jumps."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from switchboard.llm.packing import hilbert_keys, packed, tokenizer_file

from .made_up import documents


def test_neighbours_on_the_curve_touch():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), axis=-1).reshape(-1, 3)
    keys = hilbert_keys(grid, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_pieces_hold_each_document_once(spark):
    rows = documents() + [(9000, "Ça va? <|endoftext|> it's 42 ΟΔΟΣ é \U0001f600"), (3, "a second text under this number"),
                          (9001, "a <|endoftext|> b<|startoftext|>C <|ENDOFTEXT|> <|EndOfText|>D")]
    got = packed(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), tokenizer_file(), length=256).collect()
    plain = Tokenizer.from_file(tokenizer_file())
    want = sorted((i, plain.encode(t or "", add_special_tokens=False).ids + [1]) for i, t in rows)
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        docs[r.doc_id, r.doc_tokens].append(r)
        sequences[r.sequence_id].append(r)
    found = []
    for (doc, tokens), pieces in docs.items():
        pieces.sort(key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in pieces), dtype="<u4").tolist()
        assert len(ids) == tokens == sum(r.length for r in pieces)
        found.append((doc, ids))
    assert sorted(found) == want
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == [sum(x.length for x in pieces[:k]) for k in range(len(pieces))]
        total = sum(r.length for r in pieces)
        assert total <= 256 and total & (total - 1) == 0


def test_no_rows(spark):
    assert packed(spark.createDataFrame([], "doc_id long, text string"), tokenizer_file()).count() == 0
