"""Token counts and ids against the tokenizer libraries, and packing against its bounds."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest

from flightlens.llm.packing import best_fit_decreasing, fewest_bins, pack_documents
from flightlens.llm.token_counts import token_counts

# Invented texts with odd spacing, special strings, rare characters and long runs.
TEXTS = [None, "", " ", "  ", "a  b", "   lead", "trail   ", "x\n\n y", "a \n b\t\tc", "<|endoftext|>hi<|endoftext|>",
         "x <|endoftext|> y", "<s> </s> <unk> <0x0A>", "日本語 テキスト 🎉 ▁x", "a" * 50, "AB" * 3000, " " * 300 + "x",
         "it's we'll  's", " \x1cfoo \x85bar", "1234567890" * 50, "\xa0x \xa0 y", "a\x00b c", "Straße über naïve cœur"]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(2)
    words = ["".join(draw.choices("abcdeéñst,.", k=draw.randint(1, 12))) for _ in range(3000)]
    return list(enumerate(TEXTS + [" ".join(draw.choices(words, k=draw.choice([5, 90, 400, 3000]))) for _ in range(60)]))


def test_counts_equal_the_library(spark, folder, rows):
    import sentencepiece
    path = os.path.join(folder, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    found = {r.doc_id: r for r in token_counts(spark.createDataFrame(rows, "doc_id long, text string"), path).collect()}
    for i, text in rows:
        n = len(library.encode(text or ""))
        assert (found[i].n_tokens, found[i].n_bytes, found[i].over_limit) == (n, len((text or "").encode()), n > 4096)


def test_pieces_hold_the_library_ids_and_fill_sequences(spark, folder, rows):
    from tokenizers import Tokenizer
    path = os.path.join(folder, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    found = pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), path, capacity=256).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in rows:
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [0], dtype="<u4")
        own = sorted(pieces[i], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own))) and all(r.length == 256 for r in own[1:])
        assert sum(r.length for r in own) == len(ids)
        assert all(r.ids_crc32 == crc32(ids[r.start:r.start + r.length].tobytes()) for r in own)
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(r.length for r in own[:i]) for i in range(len(own))]
        assert sum(r.length for r in own) <= 256
    assert len(sequences) <= fewest_bins(np.array([r.length for r in found]), 256) + 1


def test_bounds_and_empty_table(spark, folder):
    assert fewest_bins(np.array([6, 6, 6]), 10) == 3
    assert fewest_bins(np.array([4, 4, 4, 4]), 10) == 2
    for seed in range(20):
        lengths = np.random.default_rng(seed).integers(1, 101, 300)
        bins, offsets, free = best_fit_decreasing(lengths, 100)
        assert (np.bincount(bins, lengths) + free == 100).all() and len(free) >= fewest_bins(lengths, 100)
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(empty, os.path.join(folder, "byte_bpe_50k.json")).isEmpty()
    assert token_counts(empty, os.path.join(folder, "piece_bpe_32k.model")).isEmpty()
