"""Secrets, benchmark passages and shards on small invented rows."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
import textwrap
import urllib.parse
import zlib

from flightlens.llm import secrets
from flightlens.llm.decontamination import benchmark_matches
from flightlens.llm.secrets import redact_secrets, secret_spans
from flightlens.llm.sharding import curve_shards, hilbert_index

# Made up for the tests; no real credential.
SECRET = "password=hunter22x"


def b64(data: bytes) -> str:
    return base64.b64encode(data).decode()


def test_secrets_in_nested_layers(spark):
    hidden = [urllib.parse.quote(SECRET, safe=""), "".join(f"\\u{ord(c):04x}" for c in SECRET), b64(SECRET.encode()),
              b64(gzip.compress(SECRET.encode())), b64(b64(zlib.compress(SECRET.encode())).encode()),
              "".join(f"%{ord(c):02x}" for c in b64(SECRET.encode()))]
    rows = [(i, f"é text {h} more") for i, h in enumerate(hidden)]
    found = {r.doc_id: r for r in secret_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, h in enumerate(hidden):
        kind, start, end = found[i].spans.split(",")[0].split(":")
        assert kind == "assign" and int(start) == 7 and 0 <= 7 + len(h) - int(end) <= 2 and found[i].n_assign == 0


def test_every_place_of_a_repeated_encoded_secret(spark):
    plain, packed = b64(SECRET.encode()), b64(gzip.compress(SECRET.encode()))
    text = f"a {plain} b {packed} c {plain} d {b64(plain.encode())} e"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    spans = secret_spans(docs).first().spans.split(",")
    places = [text.index(plain), text.index(packed), text.rindex(plain), text.index(" d ") + 3]
    assert [s.split(":")[:2] for s in spans] == [["assign", str(p)] for p in places]
    assert redact_secrets(docs).first().text == "a [secret] b [secret] c [secret] d [secret] e"


def test_secrets_among_unprintable_characters_and_over_lines(spark):
    prose = "".join(f"{n} lines of plain words, " for n in range(9))
    long = f"{prose}{SECRET} {prose}".encode()
    noise = random.Random(5).randbytes(300)
    hidden = [b64(f"{mark}{SECRET}".encode()) for mark in ("\u00a0", "\ufeff", "\f", "\x1b[31m")]
    hidden += [b64(SECRET.encode("utf-16")), b64(SECRET.encode("utf-16-be")), b64(b"\xff\x00" + SECRET.encode())]
    hidden += ["\n".join(textwrap.wrap(b64(data), width)) for width in (20, 64, 76)
               for data in (long, SECRET.encode() * 2, gzip.compress(noise + SECRET.encode()), long.decode().encode("utf-16"))]
    hidden.append("\r\n  ".join(textwrap.wrap(b64(long), 76)))
    docs = spark.createDataFrame([(i, f"Title\nkey {h} more\nwords") for i, h in enumerate(hidden)], "doc_id long, text string")
    spans = {r.doc_id: r.spans for r in secret_spans(docs).collect()}
    assert spans == {i: f"assign:10:{10 + len(h)}" for i, h in enumerate(hidden)}
    assert {r.text for r in redact_secrets(docs).collect()} == {"Title\nkey [secret] more\nwords"}


def test_plain_secrets_and_redaction(spark):
    rows = [(1, f"x {SECRET} AKIA{'Z9' * 8} {'ab' * 12}", "kept"), (2, None, None), (3, "token: short", None),
            (4, "", None), (5, "AKIASHORT " + "a" * 23, None), (None, "api_key = 'abc123'", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = {r.doc_id: r for r in secret_spans(docs).collect()}
    assert (found[1].n_assign, found[1].n_access, found[1].n_hex) == (1, 1, 1)
    assert found[1].spans == "assign:2:20,access:21:41,hex:42:66"
    assert [found[i].spans for i in (2, 3, 4, 5)] == [""] * 4 and found[None].n_assign == 1
    clean = redact_secrets(docs)
    assert clean.columns == docs.columns
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert texts[1] == "x [secret] [secret] [secret]" and texts[2] is None and texts[5] == rows[4][1]


def test_benchmark_passages_are_found_and_others_left_alone(spark):
    draw = random.Random(3)
    words = [f"{c}w{i}" for c in "éab" for i in range(300)]
    text = lambda n: " ".join(draw.choice(words) for _ in range(n))
    items = [(i, text(14 + 3 * i)) for i in range(12)] + [(50, "two words"), (51, None), (52, "")]
    docs = [(i, f"{text(80)} {items[i][1].upper()}. {text(50)}", 1) for i in range(12)]
    changed = items[11][1].split()
    changed[0] = "new"
    docs += [(20, " ".join(["start", *changed]), 1), (21, text(2000), 1), (22, None, 1), (23, "", 1), (24, "two words", 1)]
    found = benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string, item_id int"),
                              spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {*((i, i) for i in range(12)), (20, 11), (24, 50)}
    assert all(r.similarity >= 0.8 for r in found) and found[0].first_word == 80


def test_text_shorter_than_every_benchmark_passage(spark):
    words = [f"w{i}" for i in range(16)]
    items = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    docs = spark.createDataFrame([(1, " ".join(words[:10]))], "doc_id long, text string")
    assert benchmark_matches(docs, items).collect() == []


def test_near_copy_of_a_passage_that_items_share(spark):
    words = [f"w{i}" for i in range(16)]
    items = [(1, " ".join(words)), (2, " ".join(words)), (3, " ".join([*words[:12], "other", "end", "of", "it"]))]
    docs = [(1, " ".join(["new", *words[1:]])), (2, " ".join([*words[:15], "new"]))]
    found = benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"),
                              spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, round(r.similarity, 6)) for r in found} == {
        (d, i, round(11 / 13, 6)) for d in (1, 2) for i in (1, 2)}


def test_short_passages_and_scripts_without_spaces(spark):
    items = [(1, "Blue whale"), (2, "长江是亚洲最长的河流，全长约六千三百公里。"), (3, "แม่น้ำเจ้าพระยาไหลผ่านกรุงเทพ"), (4, "東京"), (5, "blue")]
    docs = [(1, "A blue, WHALE and a blue whale."), (2, "whale blue"), (3, "大家知道长江是亚洲最长的河流,全长约六千三百公里。对吗"),
            (4, "เขาบอกว่าแม่น้ำเจ้าพระยาไหลผ่านกรุงเทพทุกวัน"), (5, "私は東京に住む"), (6, "京東"), (7, "bluewhale")]
    found = benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"),
                              spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (1, 5), (2, 5), (3, 2), (4, 3), (5, 4)}
    assert len(found) == 6 and {(r.first_word, r.n_words) for r in found if r.item_id in (1, 4)} == {(1, 2), (2, 2)}


def test_curve_visits_neighbours_in_turn(spark):
    cells = spark.range(512).selectExpr("int(id % 8) a", "int(id div 8 % 8) b", "int(id div 64) c")
    path = sorted((r.i, r.a, r.b, r.c) for r in hilbert_index(cells, ["a", "b", "c"], 3, "i").collect())
    assert [p[0] for p in path] == list(range(512))
    assert all(sum(abs(x - y) for x, y in zip(p[1:], q[1:])) == 1 for p, q in zip(path, path[1:]))


def test_shards_have_even_rows_and_gapless_slots(spark):
    schema = "doc_id long, text string, source string, lang string, shard int"
    rows = [(i, None if i % 7 == 0 else "é" * (i % 50), f"s{i % 3}" if i % 5 else None, "en", 9) for i in range(1003)]
    found = curve_shards(spark.createDataFrame(rows, schema), ["source", "lang", "size"]).collect()
    slots = {}
    for r in found:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(slots) == list(range(8)) and sorted(map(len, slots.values())) == [125] * 5 + [126] * 3
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {r.doc_id: r.size for r in found}[8] == 17 and {r.doc_id: r.text_crc32 for r in found}[0] == 0
    assert curve_shards(spark.createDataFrame([], schema), ["source", "size"]).isEmpty()


def test_shards_keep_sources_apart_that_begin_alike(spark):
    rows = [(i, "text", f"https://www.example.org/{i % 64:02d}", "en") for i in range(1600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    held = {}
    for r in curve_shards(docs, ["source", "lang"]).collect():
        held.setdefault(r.shard, set()).add(r.doc_id % 64)
    assert len(held) == 8 and all(max(s) - min(s) < 12 for s in held.values())


def test_compressed_data_too_large_to_read_is_reported(monkeypatch):
    monkeypatch.setattr(secrets, "MOST_UNPACKED", 1_000)
    small, large = (b64(zlib.compress(b"plain words " * n + SECRET.encode())) for n in (10, 200))
    text = f"{small} and {large}"
    spans = secrets.all_spans(text)
    at = text.index(large)
    assert {(start, secrets.KINDS[kind]) for start, kind, _ in spans} == {(0, "assign"), (at, "unread")}
    assert secrets.redacted(text, spans, "#") == "# and #"


def test_plain_secrets_equal_a_scan_by_hand(spark):
    draw = random.Random(9)
    # Invented pieces around the least lengths of each kind.
    pieces = ["password", "PassWd", "api_key", "apikey", "token", "=", ": ", " = '", "\"", "abc12", "abc123", "x.y/z+=", "AKIA" + "B" * 15,
              "AKIA" + "B" * 16, "akia" + "b" * 20, "ab12" * 5 + "abc", "ab12" * 6, "é", " ", "\n", "K", "ſ"]
    texts = ["".join(draw.choices(pieces, k=draw.randint(1, 40))) for _ in range(400)] + [None, ""]
    letters = set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-")

    def assigned(text: str, at: int) -> int:
        """End of the assignment that begins at ``at``, or 0."""
        low = "".join(c.lower() if c.isascii() else c for c in text)
        word = next((w for w in ("password", "passwd", "secret", "token", "api_key", "apikey") if low.startswith(w, at)), None)
        if not word:
            return 0
        i = at + len(word)
        i += text[i:i + 1] in ("'", '"')
        i += len(text[i:]) - len(text[i:].lstrip(" "))
        if text[i:i + 1] not in (":", "="):
            return 0
        i += 1
        i += len(text[i:]) - len(text[i:].lstrip(" "))
        i += text[i:i + 1] in ("'", '"')
        end = i
        while text[end:end + 1] in letters and end < len(text):
            end += 1
        return end if end > i else 0

    def run(text: str, at: int, allowed: str, head: str, least: int) -> int:
        end = at + len(head)
        while end < len(text) and text[end] in allowed:
            end += 1
        return end if text.startswith(head, at) and end - at >= least else 0

    def spans(text: str) -> list[tuple[int, int, int]]:
        upper, found = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", []
        for kind, ends in enumerate((lambda i: assigned(text, i), lambda i: run(text, i, upper, "AKIA", 20),
                                     lambda i: run(text, i, "0123456789abcdef", "", 24))):
            at = 0
            while at < len(text):
                end = ends(at)
                if end and (kind or len(value_of(text[at:end])) >= 6):
                    found.append((at, kind, end))
                at = end or at + 1
        return sorted(found)

    def value_of(match: str) -> str:
        sign = min(i for i in (match.find(":"), match.find("=")) if i >= 0)
        return match[sign + 1:].lstrip(" ").removeprefix("'").removeprefix('"')

    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in secret_spans(rows).collect():
        want = spans(texts[r.doc_id] or "")
        named = ",".join(f"{('assign', 'access', 'hex')[kind]}:{start}:{end}" for start, kind, end in want)
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(k == kind for _, k, _ in want) for kind in range(3)), texts[r.doc_id]
        assert r.base_sha256 == hashlib.sha256(named.encode()).hexdigest()


def test_long_text_full_of_escapes(spark):
    escaped = "".join(f"\\u{ord(c):04x}" for c in SECRET)
    text = "%41 b\\u0043 " * 60_000 + escaped
    row = secret_spans(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.spans == f"assign:{len(text) - len(escaped)}:{len(text)}"
