"""Byte-pair merging of many pre-tokens at once, in ragged numpy arrays."""

from __future__ import annotations

import json
from array import array
from collections.abc import Callable
from heapq import heapify, heappop, heappush

import numpy as np
import regex

from flightlens.llm.tables import KeyTable
from flightlens.llm.texts import CODES, Powers, mix

NEVER = np.int32(2**31 - 1)
#: Sequences of more symbols are merged one by one, with a queue of pairs.
LONG = 1_000
#: Pre-tokens of byte-level vocabularies: English contractions, then runs of one kind.
BYTE_LEVEL_WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


class Merges:
    """Ranked pairs of symbols and what they merge into."""

    def __init__(self, left, right, merged, ranks, symbols: int):
        self.pairs = KeyTable(max(19, len(left).bit_length() + 1))
        self.known: dict[int, int] = {}
        self.pairs.add(self.keys(np.asarray(left), np.asarray(right)))
        # The last entry, which -1 points to, is for pairs that never merge.
        self.merged = np.r_[merged, -1].astype(np.int32)
        self.ranks = np.r_[ranks, NEVER].astype(np.int32)
        made = np.full(symbols, -1, dtype=np.int32)
        np.maximum.at(made, self.merged[:-1], self.ranks[:-1])
        ends = np.r_[left, right]
        #: Symbols whose own pairs all rank later, so that a pair's places can merge at once.
        early = np.tile(self.ranks[:-1], 2) <= made[ends]
        self.later = np.ones(symbols, dtype=bool)
        self.later[ends[early]] = False

    @staticmethod
    def keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.pairs.find(self.keys(left, right))

    def apply(self, symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge every sequence until no pair is left.

        ``first`` has the first symbol of each sequence, and the total; no sequence is empty.
        In each step all sequences merge their own lowest-ranked pair, at its leftmost place
        or, where the outcome is the same, at all its places.  That would take a step for each
        pair of a long sequence, so these go through ``apply_queued``.
        """
        sequences = len(first) - 1
        left = np.arange(sequences)
        done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        lengths = np.diff(first)
        if len(lengths) and lengths.max() > LONG:
            long = lengths > LONG
            for i in np.flatnonzero(long).tolist():
                values = self.apply_queued(symbols[first[i]:first[i + 1]])
                done.append((np.array([i]), np.array([len(values)]), values))
            symbols, left = symbols[np.repeat(~long, lengths)], left[~long]
            first = np.r_[0, np.cumsum(lengths[~long])]
        last = np.zeros(len(symbols), dtype=bool)
        last[first[1:] - 1] = True
        pairs = self.find(symbols, np.r_[symbols[1:], symbols[:1]])
        pairs[last] = -1
        while len(left):
            ranks = self.ranks[pairs]
            lengths = np.diff(first)
            best = np.minimum.reduceat(ranks, first[:-1])
            ended = best == NEVER
            if ended.any():
                own = np.repeat(ended, lengths)
                done.append((left[ended], lengths[ended], symbols[own]))
                left, lengths, best = left[~ended], lengths[~ended], best[~ended]
                symbols, pairs, last, ranks = symbols[~own], pairs[~own], last[~own], ranks[~own]
                first = np.r_[0, np.cumsum(lengths)]
                if not len(left):
                    break
            at = np.flatnonzero(ranks == np.repeat(best, lengths))
            owner = np.searchsorted(first, at, side="right")
            new = np.r_[True, owner[1:] != owner[:-1]]
            run = np.flatnonzero(new | np.r_[True, np.diff(at) != 1])
            even = (np.arange(len(at)) - np.repeat(run, np.diff(np.r_[run, len(at)]))) % 2 == 0
            at = at[new | even & self.later[self.merged[pairs[at]]]]
            symbols[at] = self.merged[pairs[at]]
            last[at] = last[at + 1]
            keep = np.ones(len(symbols), dtype=bool)
            keep[at + 1] = False
            moved = np.cumsum(keep) - 1
            first = np.r_[moved[first[:-1]], moved[-1] + 1]
            at = moved[at]
            symbols, pairs, last = symbols[keep], pairs[keep], last[keep]
            near = np.r_[at, at[at > 0] - 1]
            found = self.find(symbols[near], symbols[np.minimum(near + 1, len(symbols) - 1)])
            pairs[near] = np.where(last[near], -1, found)
        order = np.concatenate([d[0] for d in done])
        counts = np.zeros(sequences, dtype=np.int64)
        counts[order] = np.concatenate([d[1] for d in done])
        first = np.r_[0, np.cumsum(counts)]
        out = np.empty(first[-1], dtype=np.int32)
        for sequence, lengths, values in done:
            begin = np.r_[0, np.cumsum(lengths)[:-1]]
            out[np.arange(len(values)) + np.repeat(first[sequence] - begin, lengths)] = values
        return out, first


    def apply_queued(self, symbols: np.ndarray) -> np.ndarray:
        """Merge one sequence, its pairs waiting in a queue by rank and then by place."""
        if not self.known:
            used = self.pairs.values >= 0
            self.known = dict(zip(self.pairs.keys[used].tolist(), self.pairs.values[used].tolist()))
        known, ranks, merged = self.known, self.ranks.tolist(), self.merged.tolist()
        size = len(symbols)
        pairs = array("i", self.find(symbols[:-1], symbols[1:]).tolist() + [-1])
        now, after, before = (array("i", x) for x in (symbols.tolist(), range(1, size + 1), range(-1, size - 1)))
        queue = [ranks[pair] << 32 | i for i, pair in enumerate(pairs) if pair >= 0]
        heapify(queue)
        while queue:
            entry = heappop(queue)
            i = entry & 0xFFFFFFFF
            pair = pairs[i]
            if pair < 0 or ranks[pair] != entry >> 32:
                continue
            gone = after[i]
            now[i], after[i], pairs[gone] = merged[pair], after[gone], -1
            now[gone] = -1
            if after[i] < size:
                before[after[i]] = i
            for at in (i, before[i]):
                if at >= 0:
                    pairs[at] = pair = known.get(now[at] << 32 | now[after[at]], -1) if after[at] < size else -1
                    if pair >= 0:
                        heappush(queue, ranks[pair] << 32 | at)
        found = np.array(now, dtype=np.int32)
        return found[found >= 0]


class WordMemory:
    """Remembers what words were worked out to, a run of numbers each, by the hash of their bytes."""

    def __init__(self, work_out: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], bits: int = 22):
        self.work_out, self.bits = work_out, bits
        self.clear()

    def clear(self) -> None:
        self.table = KeyTable(self.bits)
        self.values = np.empty(2**self.bits, dtype=np.int32)
        self.first = np.zeros(self.table.room + 1, dtype=np.int64)

    def numbers(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the words that begin at ``starts`` (with the end of the data last), and
        the first number of each word."""
        up, down = Powers.of(len(data) + 1)
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(CODES[data] * up[:-1], out=sums[1:])
        keys = mix((sums[starts[1:]] - sums[starts[:-1]]) * down[starts[:-1]])
        found = self.table.find(keys)
        new = np.flatnonzero(found < 0)
        if len(new):
            fresh, at = np.unique(keys[new], return_index=True)
            if self.table.size + len(fresh) > self.table.room:
                self.bits = max(self.bits, int(len(fresh)).bit_length() + 1)
                self.clear()
                return self.numbers(data, starts)
            text, own = data.tobytes(), new[at]
            values, first = self.work_out(
                [text[a:b] for a, b in zip(starts[own].tolist(), starts[own + 1].tolist())])
            size = self.table.size
            self.table.add(fresh)
            first = first + self.first[size]
            if first[-1] > len(self.values):
                self.values = np.r_[self.values, np.empty(max(len(self.values), len(values)), np.int32)]
            self.values[first[0]:first[-1]] = values
            self.first[size:self.table.size + 1] = first
            found = self.table.find(keys)
        begin = self.first[found]
        counts = self.first[found + 1] - begin
        first = np.r_[0, np.cumsum(counts)]
        return self.values[np.arange(first[-1]) + np.repeat(begin - first[:-1], counts)], first


def word_starts(data: np.ndarray, offsets: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First bytes of words that begin where ``at`` holds and with each text, with the end of
    the data last; and the first word of each text."""
    at = at.copy()
    at[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.r_[np.flatnonzero(at), len(data)]
    return starts, np.searchsorted(starts, offsets)


class PieceCounter:
    """Counts the pieces of texts under a sentencepiece BPE model with byte fallback."""

    def __init__(self, model_file: str):
        from sentencepiece import sentencepiece_model_pb2 as schema
        model = schema.ModelProto()
        with open(model_file, "rb") as f:
            model.ParseFromString(f.read())
        rules = model.normalizer_spec
        if (rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix
                or model.trainer_spec.model_type != model.trainer_spec.BPE):
            raise ValueError(f"{model_file}: only BPE models that keep texts as they are can be counted")
        scores = {p.piece: p.score for p in model.pieces if p.type == p.NORMAL}
        names = {p: i for i, p in enumerate(scores)}
        chars = sorted({c for p in scores for c in p} - set(names))
        names.update((c, len(scores) + i) for i, c in enumerate(chars))
        rank = {s: i for i, s in enumerate(sorted(set(scores.values()), reverse=True))}
        rows = [(names[p[:i]], names[p[i:]], names[p], rank[s]) for p, s in scores.items()
                for i in range(1, len(p)) if p[:i] in names and p[i:] in names]
        # A character that is no piece, alone or within others, is spelled in its bytes.
        unknown = len(names) + np.arange(4)
        self.cost = np.r_[np.ones(len(scores)), [len(c.encode()) for c in chars], 1:5].astype(np.int32)
        self.symbol = np.full(0x110000, unknown[3], dtype=np.int32)
        self.symbol[:0x10000], self.symbol[:0x800], self.symbol[:0x80] = unknown[2], unknown[1], unknown[0]
        for piece, i in names.items():
            if len(piece) == 1:
                self.symbol[ord(piece)] = i
        self.merges = Merges(*map(np.array, zip(*rows)), len(self.cost))
        self.memory = WordMemory(self.work_out)
        numbers = {p.piece: i for i, p in enumerate(model.pieces)}
        #: Ids of the symbols that are pieces, and of the pieces that stand for single bytes.
        self.ids = np.array([numbers[p] for p in scores], dtype=np.int32)
        self.bytes_of = np.array([len(p.replace("▁", " ").encode()) for p in scores])
        self.byte_ids = np.array([numbers[f"<0x{b:02X}>"] for b in range(256)], dtype=np.int32)

    def sizes(self) -> np.ndarray:
        """Bytes that each id stands for."""
        sizes = np.zeros(max(self.ids.max(), self.byte_ids.max()) + 1, dtype=np.int64)
        sizes[self.ids], sizes[self.byte_ids] = self.bytes_of, 1
        return sizes

    def merged(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Characters of all words, their merged symbols, and the first symbol of each word."""
        texts = [w.decode().replace(" ", "▁") for w in words]
        chars = np.frombuffer("".join(texts).encode("utf-32-le"), dtype=np.uint32)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        return chars, *self.merges.apply(self.symbol[chars], np.r_[0, np.cumsum(lengths)])

    def work_out(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        _, symbols, first = self.merged(words)
        return np.add.reduceat(self.cost[symbols], first[:-1]), np.arange(len(words) + 1)

    @staticmethod
    def words(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """No piece has a space after another character, so words begin where a run of spaces does."""
        space = data == 32
        space[1:] &= data[:-1] != 32
        return word_starts(data, offsets, space)

    def count(self, offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Pieces of each text.  ``data`` has every text with one space put before it."""
        starts, begin = self.words(offsets, data)
        counts, _ = self.memory.numbers(data, starts)
        total = np.r_[0, np.cumsum(counts)][begin]
        return np.where(np.diff(offsets) > 1, np.diff(total), 0)


class PieceCoder(PieceCounter):
    """Piece ids of texts under such a model."""

    def work_out(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        chars, symbols, first = self.merged(words)
        counts = self.cost[symbols]
        spelled = symbols >= len(self.ids)
        ids = np.repeat(self.ids[np.where(spelled, 0, symbols)], counts)
        # Characters that are no pieces never merge, so their bytes come in the order of the text.
        rare = chars[self.symbol[chars] >= len(self.ids)].astype("<u4").tobytes().decode("utf-32-le").encode()
        ids[np.repeat(spelled, counts)] = self.byte_ids[np.frombuffer(rare, dtype=np.uint8)]
        return ids, np.r_[0, np.cumsum(counts)][first]

    def encode(self, offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each text, and the first id of each.  ``data`` has every text with one space put before it."""
        starts, begin = self.words(offsets, data)
        ids, first = self.memory.numbers(data, starts)
        return ids, first[begin]


class ByteLevelCoder:
    """Token ids of texts under a byte-level BPE vocabulary."""

    def __init__(self, vocabulary_file: str):
        with open(vocabulary_file, encoding="utf-8") as f:
            saved = json.load(f)
        model, first = saved["model"], saved["pre_tokenizer"]
        if first["type"] != "ByteLevel" or first["add_prefix_space"] or saved["normalizer"]:
            raise ValueError(f"{vocabulary_file}: not a plain byte-level vocabulary")
        names = model["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merges = Merges(np.array([names[a] for a, _ in pairs]), np.array([names[b] for _, b in pairs]),
                             np.array([names[a + b] for a, b in pairs]), np.arange(len(pairs)),
                             max(names.values()) + 1)
        # Printable bytes stand for themselves in the vocabulary, the others for characters from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        self.symbol = np.array([names[chr(b if b in plain else 256 + others.index(b))]
                                for b in range(256)], dtype=np.int32)
        #: A character of a name stands for one byte.
        self.lengths = {i: len(name) for name, i in names.items()}
        self.special = {t["content"].encode(): t["id"] for t in saved["added_tokens"]}
        #: Bytes before which a space begins a pre-token, whatever stands before the space:
        #: visible ASCII and the lead bytes of letters and marks up to U+07FF.
        self.visible = np.zeros(256, dtype=bool)
        self.visible[33:127] = self.visible[0xC3:0xE0] = True
        self.memory = WordMemory(self.work_out)

    def sizes(self) -> np.ndarray:
        """Bytes that each id stands for."""
        return np.array([self.lengths.get(i, 0) for i in range(max(self.lengths) + 1)])

    def work_out(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        parts, counts = [], []
        for word in words:
            text = word.decode()
            if text.isalpha() or text[0] == " " and text[1:].isalpha():
                parts.append(word)
                counts.append(1)
            else:
                found = BYTE_LEVEL_WORDS.findall(text)
                parts += map(str.encode, found)
                counts.append(len(found))
        symbols = self.symbol[np.frombuffer(b"".join(parts), dtype=np.uint8)]
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        symbols, first = self.merges.apply(symbols, np.r_[0, np.cumsum(lengths)])
        return symbols, first[np.r_[0, np.cumsum(counts)]]

    def encode(self, offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of whole texts, and the first id of each text.

        A special token's string within a text stands for that token.
        """
        space = data == 32
        space[:-1] &= self.visible[data[1:]]
        space[-1:] = False
        special = []
        text = data.tobytes()
        for name, token in self.special.items():
            at = text.find(name)
            while at >= 0:
                if np.searchsorted(offsets, at, side="right") == np.searchsorted(offsets, at + len(name)):
                    space[at:at + len(name)] = False
                    space[at] = True
                    space[at + len(name):at + len(name) + 1] = True
                    special.append((at, token))
                at = text.find(name, at + len(name))
        starts, begin = word_starts(data, offsets, space)
        ids, first = self.memory.numbers(data, starts)
        if special:
            keep = np.ones(len(ids), dtype=bool)
            for at, token in special:
                word = np.searchsorted(starts, at)
                ids[first[word]] = token
                keep[first[word] + 1:first[word + 1]] = False
            first = np.r_[0, np.cumsum(keep)][first]
            ids = ids[keep]
        return ids, first[begin]
