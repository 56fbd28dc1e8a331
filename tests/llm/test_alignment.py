"""Token alignment against the tokenizer libraries and a plain walk over bytes."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import pytest

from flightlens.llm.alignment import align_tokens

# Invented texts with special strings, rare characters, repeated words and odd spacing.
TEXTS = [None, "", " ", "the cat sat on the mat", "the  cat\n\nsat", "<|endoftext|> x <s>", "a ▁ b", "日本語 🎉 naïve",
         "unbelievableness " * 300, "x" * 2500, "the cat sat on the mat"]


def plainly_aligned(tokens_a: list[tuple[int, int]], tokens_b: list[tuple[int, int]]):
    """Links and groups from the bytes that each token covers."""
    def spans(tokens):
        at = 0
        for token, size in tokens:
            yield token, at, at + size
            at += size

    a, b = list(spans(tokens_a)), list(spans(tokens_b))
    links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
    ends = sorted({e for *_, e in a} & {f for *_, f in b})
    groups, start = [], 0
    for end in ends:
        groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (a, b)))
        start = end
    return links, groups


@pytest.fixture(scope="module")
def expected():
    import sentencepiece
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdeéñst,.", k=draw.randint(1, 9))) for _ in range(200)]
    texts = TEXTS + [" ".join(draw.choices(words, k=draw.choice([5, 60, 300]))) for _ in range(30)]

    def size_b(token: int) -> int:
        return 1 if second.is_byte(token) else len(second.id_to_piece(token).replace("▁", " ").encode())

    found = []
    for text in texts:
        if not text or "▁" in text:
            found.append((0, 0, [], []))
            continue
        a = [(i, len(first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, size_b(i)) for i in second.encode(text)]
        found.append((len(a), len(b), *plainly_aligned(a, b)))
    docs = Counter(pair for *_, links, _ in found for pair in set(links))
    most = defaultdict(int)
    for (a, _), count in docs.items():
        most[a] = max(most[a], count)
    return texts, {i: (n_a, n_b, len(groups), len(links), sum(docs[x] == most[x[0]] for x in links),
                       sum(docs[x] for x in links), ";".join(groups)) for i, (n_a, n_b, links, groups) in enumerate(found)}


@pytest.mark.parametrize("room", [2_000_000, 20, 0])
def test_equals_a_plain_walk(spark, expected, room):
    texts, want = expected
    folder = os.environ["TOKENIZER_DIR"]
    rows = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], "doc_id long, text string, pair int, row string")
    found = align_tokens(rows, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"), room)
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == want


def test_empty_table(spark):
    folder = os.environ["TOKENIZER_DIR"]
    none = spark.createDataFrame([], "doc_id long, text string")
    assert align_tokens(none, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")).isEmpty()
