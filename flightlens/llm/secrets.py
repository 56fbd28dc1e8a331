"""Secrets in texts, also where they are hidden under layers of encoding."""

from __future__ import annotations

import re
import zlib
from base64 import b64decode
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.texts import buffers

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "unread")
#: Place in ``KINDS`` of compressed data that was too large to be read to its end.
UNREAD = 3
ASSIGN = re.compile(
    r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([a-z0-9+/_.=-]+)", re.A | re.I)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
LEAST_VALUE = 6

URL_BYTES = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
ESCAPES = re.compile(r"(?:\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2})+")
BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")
#: Base64 characters on lines that follow each other, with or without indentation.
LINES = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]++(?:\r?\n[\x20\t]*+[A-Za-z0-9+/_-]++)++={0,2}")
LINE = re.compile(r"[A-Za-z0-9+/_-]+=*")
#: Fewest characters of a full line in base64 that is broken over lines.
LEAST_LINE = 16
#: First bytes of gzip and zlib data.
COMPRESSED = (b"\x1f\x8b", b"\x78\x01", b"\x78\x5e", b"\x78\x9c", b"\x78\xda")
#: Bytes that one text's compressed layers may grow to, all together; what exceeds them is ``unread``.
MOST_UNPACKED = 1 << 28

Span = tuple[int, int, int]  # start, place of the kind in KINDS, end


def base_spans(text: str) -> set[Span]:
    """Secrets written plainly, leftmost and without overlaps within each kind."""
    spans = {(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_VALUE}
    spans.update((m.start(), 1, m.end()) for m in ACCESS.finditer(text))
    spans.update((m.start(), 2, m.end()) for m in HEX.finditer(text))
    return spans


class Layer:
    """A decoded text and where its parts come from in the original.

    ``parts`` has the start in this text, the start and end in the original, and whether the part
    was copied character by character.
    """

    def __init__(self, text: str, parts: list[tuple[int, int, int, bool]]):
        self.text, self.parts = text, parts
        self.starts = [p[0] for p in parts]

    def origin(self, start: int, end: int) -> tuple[int, int]:
        first = self.parts[bisect_right(self.starts, start) - 1]
        last = self.parts[bisect_right(self.starts, end - 1) - 1]
        return (first[1] + start - first[0] if first[3] else first[1],
                last[1] + end - last[0] if last[3] else last[2])

    def replaced(self, found: list[tuple[int, int, str]]) -> Layer:
        """This layer with decoded runs in place of the encoded ones."""
        texts, parts, size, at = [], [], 0, 0
        for start, end, decoded in [*found, (len(self.text), len(self.text), "")]:
            if start > at:
                between = self.starts[bisect_right(self.starts, at):bisect_left(self.starts, start)]
                for a, b in zip([at, *between], [*between, start]):
                    own = self.parts[bisect_right(self.starts, a) - 1]
                    parts.append((size, *self.origin(a, b), own[3]))
                    size += b - a
                texts.append(self.text[at:start])
            if decoded:
                parts.append((size, *self.origin(start, end), False))
                texts.append(decoded)
                size += len(decoded)
            at = end
        return Layer("".join(texts), parts)


def as_text(data: bytes) -> str:
    """Decoded bytes as text in which secrets can be found, whatever else they hold.

    Zero bytes show UTF-16 or UTF-32; without them its ASCII characters stand side by side, in
    either byte order.  That reading follows the plain one.
    """
    text = data.decode("utf-8", "replace")
    return f"{text}\n\n{data.replace(bytes(1), b'').decode('utf-8', 'replace')}" if 0 in data else text


def is_text(data: bytes) -> bool:
    """Whether bytes are UTF-8 throughout, or UTF-16 that is mostly ASCII."""
    try:
        data.removeprefix(b"\xff\xfe").removeprefix(b"\xfe\xff").decode()
    except UnicodeDecodeError:
        return False
    return True


def line_blocks(text: str) -> Iterator[list[tuple[int, int, str]]]:
    """Base64 broken over lines: start, end and joined characters of each way to read a block.

    The full lines of a block are equally long.  A shorter line before them may be its start, after
    other text, and a shorter one after them its end; the longest reading comes first.
    """
    if "\n" not in text:
        return
    for m in LINES.finditer(text):
        lines = [(n.start(), n.end(), n[0]) for n in LINE.finditer(text, m.start(), m.end())]
        sizes = [len(line.rstrip("=")) for _, _, line in lines]
        at = 0
        while at < len(lines):
            end = at + 1
            while end < len(lines) and sizes[end] == sizes[at]:
                end += 1
            if sizes[at] >= LEAST_LINE:
                firsts = [at - 1, at] if at and sizes[at - 1] < sizes[at] else [at]
                ends = [end + 1, end] if end < len(lines) and sizes[end] < sizes[at] else [end]
                ways = [(lines[a][0], lines[b - 1][1], "".join(line for _, _, line in lines[a:b]))
                        for a in firsts for b in ends]
                if len(ways) > 1 or end - at > 1:
                    yield ways
            at = end


def replaced_layers(layer: Layer) -> Iterator[Layer]:
    """The layers in which all URL bytes, or all escapes, are decoded."""
    for pattern, decode in (
            (URL_BYTES, lambda s: bytes.fromhex(s.replace("%", "")).decode("utf-8", "replace")),
            (ESCAPES, lambda s: re.sub(r"\\[ux]([0-9A-Fa-f]+)", lambda m: chr(int(m[1], 16)), s)
             .encode("utf-16", "surrogatepass").decode("utf-16", "replace"))):
        found = [(m.start(), m.end(), decode(m[0])) for m in pattern.finditer(layer.text)]
        if found:
            yield layer.replaced(found)


class Hidden:
    """Secrets behind base64 runs; runs and texts that come again are opened once."""

    def __init__(self) -> None:
        self.room = MOST_UNPACKED
        self.unpacked: dict[str, tuple[str, bool]] = {}
        self.opened: dict[str, tuple[set[int], list[str]]] = {}
        self.found: dict[str, set[int]] = {}
        #: Decoded texts that miss something, for lack of room.
        self.cut: set[str] = set()

    def unpack(self, run: str) -> tuple[str, bool]:
        """What a base64 run holds, also compressed by zlib or gzip, and whether that is one whole."""
        if run not in self.unpacked:
            self.unpacked[run] = self.decoded(run.rstrip("=").replace("-", "+").replace("_", "/"))
        return self.unpacked[run]

    def decoded(self, run: str) -> tuple[str, bool]:
        if len(run) % 4 == 1:
            return "", False
        data, whole, cut = b64decode(run + "=" * (-len(run) % 4)), None, False
        while data[:2] in COMPRESSED and self.room > 0:
            stream = zlib.decompressobj(47)
            try:
                data = stream.decompress(data, self.room)
            except zlib.error:
                break
            whole = whole is not False and stream.eof and not stream.unused_data
            self.room -= len(data)
            cut |= self.room <= 0 and not stream.eof
        text = as_text(data)
        if cut or self.room <= 0 and data[:2] in COMPRESSED:
            self.cut.add(text)
        return text, is_text(data) if whole is None else whole

    def runs(self, text: str) -> Iterator[tuple[int, int, str]]:
        """Start, end and decoded text of the base64 runs.

        Lines that make one whole together are one run.  If no way to join them does, each way is
        given, and each line too.
        """
        joined = []
        for ways in line_blocks(text):
            whole = next((way for way in ways if self.unpack(way[2])[1]), None)
            if whole:
                joined.append(whole[:2])
            for start, end, run in [whole] if whole else ways:
                yield start, end, self.unpack(run)[0]
        firsts = [start for start, _ in joined]
        for m in BASE64.finditer(text):
            block = bisect_right(firsts, m.start()) - 1
            if block < 0 or m.start() >= joined[block][1]:
                yield m.start(), m.end(), self.unpack(m[0])[0]

    def open(self, text: str) -> tuple[set[int], list[str]]:
        """Kinds of the plain secrets in a decoded text, and the texts directly below it."""
        if text not in self.opened:
            below = [layer.text for layer in replaced_layers(Layer(text, [(0, 0, len(text), True)]))]
            below += [decoded for _, _, decoded in self.runs(text)]
            unread = {UNREAD} if text in self.cut else set()
            self.opened[text] = {kind for _, kind, _ in base_spans(text)} | unread, below
        return self.opened[text]

    def kinds(self, text: str) -> set[int]:
        """Kinds of the secrets in a decoded text and in all layers below it, nested in any order."""
        if text not in self.found:
            kinds, work, seen = set(), [text], {text}
            while work:
                own, below = self.open(work.pop())
                kinds |= own
                new = set(below) - seen
                seen |= new
                work += new
            self.found[text] = kinds
        return self.found[text]


def all_spans(text: str) -> set[Span]:
    """Plain secrets and those found in any layer, placed where the encoded run stands.

    Layers of the whole text wait in a worklist until none is new.  A base64 run has one span for
    all that lies below it, and each place where a run stands gets its own.
    """
    spans = base_spans(text)
    work, seen, hidden = [Layer(text, [(0, 0, len(text), True)])], {text}, Hidden()
    while work:
        layer = work.pop()
        for start, end, decoded in hidden.runs(layer.text):
            kinds = hidden.kinds(decoded)
            if kinds:
                start, end = layer.origin(start, end)
                spans.update((start, kind, end) for kind in kinds)
        for below in replaced_layers(layer):
            if below.text not in seen:
                seen.add(below.text)
                work.append(below)
                for start, kind, end in base_spans(below.text):
                    start, end = below.origin(start, end)
                    spans.add((start, kind, end))
    return spans


def joined(spans: set[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


#: 0 for lower-case letters, 1 for the other characters of base64, 2 for what breaks a run.
BASE64_CLASS = np.full(256, 2, dtype=np.uint8)
BASE64_CLASS[[*b"ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_-"]] = 1
BASE64_CLASS[97:123] = 0
NOT_HEX = np.ones(256, dtype=bool)
NOT_HEX[[*b"0123456789abcdef"]] = False


def long_runs(breaks: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """First bytes and ends of the runs of at least ``least`` bytes without a break."""
    ends = np.r_[-1, np.flatnonzero(breaks), len(breaks)]
    long = np.flatnonzero(np.diff(ends) > least)
    return ends[long] + 1, ends[long + 1]


def suspects(texts: pa.Array) -> np.ndarray:
    """Marks the texts that may hold a secret or an encoded run; the others hold none.

    These have a keyword, an escape, a long hexadecimal run, or an unbroken run of 16 base64
    characters with something besides lower-case letters after the first.  (Base64 without any
    can't spell a secret.)
    """
    offsets, data = buffers(texts)
    marks = np.zeros(len(texts), dtype=bool)
    if not len(data):
        return marks
    kinds = BASE64_CLASS[data]
    first, ends = long_runs(kinds == 2, 16)
    odd = np.array([(kinds[a + 1:b] == 1).any() for a, b in zip(first.tolist(), ends.tolist())], dtype=bool)
    for first, ends in ((first[odd], ends[odd]), long_runs(NOT_HEX[data], 24)):
        # A run may go on from one text to the next.
        for a, b in zip(np.searchsorted(offsets, first, side="right") - 1, np.searchsorted(offsets, ends)):
            marks[a:b] = True
    lower = pc.ascii_lower(texts)
    for word in ("passw", "secret", "token", "apikey", "api_key"):
        marks |= pc.match_substring(lower, word).to_numpy(zero_copy_only=False)
    for sign, pattern in (("%", r"%[0-9A-Fa-f]{2}"), ("\\", r"\\[ux][0-9A-Fa-f]{2}")):
        rows = np.flatnonzero(pc.match_substring(texts, sign).to_numpy(zero_copy_only=False) & ~marks)
        marks[rows] = pc.match_substring_regex(texts.take(pa.array(rows)), pattern).to_numpy(zero_copy_only=False)
    return marks


def found_spans(texts: pa.Array) -> Iterator[tuple[int, str, set[Span], set[Span]]]:
    """Row, text, plain spans and all spans of the texts that have any."""
    for row in np.flatnonzero(suspects(texts)).tolist():
        text = texts[row].as_py()
        spans = all_spans(text)
        if spans:
            yield row, text, base_spans(text), spans


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def secret_spans(documents: DataFrame) -> DataFrame:
    """Find secrets in every whole text.

    Kinds are ``assign`` (a password, token or key given a value of six or more characters),
    ``access`` (access key ids) and ``hex`` (24 or more lower-case hexadecimal digits).  URL bytes,
    Unicode escapes, base64 and zlib or gzip data in it are opened layer by layer; a secret found
    there has the span of the encoded text that holds it.  Base64 may be broken over lines of 16 or
    more characters, and what it holds need not be printable.  Compressed data that would take more
    than ``MOST_UNPACKED`` bytes has a span of kind ``unread``, as secrets may be left in it.

    Returns one row per input row: ``doc_id``, ``n_assign``, ``n_access``, ``n_hex`` and
    ``base_sha256`` of the plain spans, and ``spans`` with all, as ``kind:start:end`` in code
    points.  A null text counts as empty.  Other columns of the input are ignored.
    """
    nothing = sha256(b"").hexdigest()

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            counts = np.zeros((3, batch.num_rows), dtype=np.int64)
            hashes, listed = [nothing] * batch.num_rows, [""] * batch.num_rows
            for row, _, plain, spans in found_spans(pc.fill_null(batch.column(1), "")):
                counts[:, row] = np.bincount([kind for _, kind, _ in plain], minlength=3)
                hashes[row] = sha256(joined(plain).encode()).hexdigest()
                listed[row] = joined(spans)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, counts), pa.array(hashes), pa.array(listed)],
                names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scanned, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def redact_secrets(documents: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The same rows and columns, with ``mark`` in the text for each run of overlapping secrets.

    Compressed data too large to be read counts as a secret.
    A null text stays null.
    """
    place = documents.columns.index("text")

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = list(found_spans(pc.fill_null(batch.column(place), "")))
            if found:
                texts = batch.column(place).to_pylist()
                for row, text, _, spans in found:
                    texts[row] = redacted(text, spans, mark)
                batch = batch.set_column(place, "text", pa.array(texts, batch.column(place).type))
            yield batch

    return documents.mapInArrow(cleaned, documents.schema)


def redacted(text: str, spans: set[Span], mark: str) -> str:
    parts, at = [], 0
    for start, _, end in sorted(spans):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])
