"""Quality rules against the same measures in plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from flightlens.llm.divergence import KINDS, quality_rules

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, words int, common string"


def texts() -> list[tuple]:
    # Invented prose in two languages, and odd rows.
    draw = random.Random(6)
    usual = {"xx": ["the", "of", "and", "to"], "yy": ["der", "die", "und", "zu"]}
    rows = []
    for i in range(300):
        lang = draw.choice(list(usual))
        rare = ["".join(draw.choices("abcdefgäö", k=draw.randint(3, 9))) for _ in range(200)]
        said = [draw.choice(usual[lang]) if draw.random() < 0.4 else draw.choice(rare) for _ in range(draw.choice([20, 80, 300]))]
        rows.append((i, " ".join(said).capitalize() + ".\nEnd, 12.", lang))
    odd = [None, "", " \t\n ", "a b", "a b c", "a b c a b c", "x x x x x x", "Same line\nsame line\nSame line\n\n\nSame line",
           "A1 #*$% &|<> ¿Qué? \x0b tab\x0cfeed \xa0 é", "SHOUTED WORDS!! " * 60, "w | x | " * 100, "one two three four five. " * 40,
           " ".join(f"#{i}#$%" for i in range(200)), " ".join(str(i) for i in range(60_000))]
    rows += [(1000 + i, t, "xx") for i, t in enumerate(odd)]
    return rows + [(2000, rows[0][1], None), (2001, rows[0][1], "rare"), (0, rows[0][1], rows[0][2])]


def measures(text: str | None) -> tuple:
    text = text or ""
    words = WORDS.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORDS.search(x)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated), failed)


def distance(p: list[float], q: list[float]) -> float:
    return math.sqrt(sum(x * math.log2(2 * x / (a + b)) for a, b in zip(p, q) for x in (a, b) if x) / 2)


@pytest.fixture(scope="module")
def found(spark):
    rows = [(*row, 1, "y") for row in texts()]
    return quality_rules(spark.createDataFrame(rows, SCHEMA), language_share=0.01).collect()


def test_base_measures(found):
    want = defaultdict(list)
    for i, text, _ in texts():
        want[i].append(measures(text))
    assert len(found) == len(texts())
    for r in found:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == want[r.doc_id][0], r.doc_id


def test_distances(found):
    import regex
    kinds: dict[str, list] = defaultdict(list)
    words: dict[str, list] = defaultdict(list)

    def shares(text: str) -> list[float]:
        counts, left = [], text
        for kind in KINDS.values():
            less = regex.sub(kind, "", left)
            counts.append(len(left) - len(less))
            left = less
        return [n / len(text) for n in [*counts, len(left)]]

    for _, text, lang in texts():
        if lang in ("xx", "yy") and len(WORDS.findall(text or "")) >= 50:
            kinds[lang].append(shares(text))
            words[lang].append(Counter(w.lower() for w in WORDS.findall(text)))
    usual_words: dict[str, Counter] = defaultdict(Counter)
    for lang, counts in words.items():
        for own in counts:
            total = sum(own.values())
            for w, n in own.items():
                usual_words[lang][w] += n / total / len(counts)
    rows = {i: (text, lang) for i, text, lang in texts()}
    for r in found:
        text, lang = rows[r.doc_id]
        if lang not in kinds or r.n_words < 50:
            assert r.kinds_distance is None and r.words_distance is None and r.kept != r.base_failed
            continue
        usual = [sum(x) / len(x) for x in zip(*kinds[lang])]
        assert r.kinds_distance == pytest.approx(distance(shares(text), usual), abs=1e-5)
        if r.n_words >= 100:
            mean = usual_words[lang]
            common = [w for w, x in mean.items() if x >= 0.005 and regex.search(r"\p{L}", w)]
            own = Counter(w.lower() for w in WORDS.findall(text))
            p, q = [own[w] / r.n_words for w in common], [mean[w] for w in common]
            assert r.words_distance == pytest.approx(distance([*p, 1 - sum(p)], [*q, 1 - sum(q)]), abs=1e-4)


def test_verdicts(found):
    kept = {r.doc_id: r.kept for r in found}
    prose = [kept[i] for i, text, _ in texts() if i < 300 and measures(text)[0] > 200]
    assert sum(prose) > 0.95 * len(prose)
    assert not any(kept[i] for i in (1000, 1001, 1009, 1010, 1011, 1012))


def test_empty_table(spark):
    assert quality_rules(spark.createDataFrame([], SCHEMA)).isEmpty()
