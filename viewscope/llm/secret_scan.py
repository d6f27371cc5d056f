"""Secret scanner that also reads what is hidden under layers of encoding.

Each text is scanned, then every URL-encoded, Unicode-escaped, base64 or
compressed part of it is unwrapped into a further layer and treated alike.  A
layer inside itself is not opened again, so self-reproducing archives end.  One
that occurs at several places is opened once and reported at each.  Findings of
every layer are mapped back to the code points of the original text.
"""

from __future__ import annotations

import base64
import bz2
import lzma
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "oversize")

ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+|(?:\\u[0-9A-Fa-f]{4})+|(?:\\x[0-9A-Fa-f]{2})+")
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}(?:\r?\n[ \t]*[A-Za-z0-9+/_-]+)*={0,2}")
LINE = re.compile(r"[A-Za-z0-9+/_=-]+")
PACKED = re.compile(rb"\x1f\x8b\x08|BZh[1-9]1AY&SY|\xfd7zXZ\x00")
PRINTABLE = bytes([9, 10, 13, *range(32, 127)])
URL_SAFE = str.maketrans("-_", "+/")

Span = tuple[int, int, int]  # start, index into KINDS, end
Locate = Callable[[int, int], tuple[int, int]]


def scan(text: str) -> list[Span]:
    """Secrets written out in one text, in order of start and kind."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), kind, m.end()) for kind, rule in ((1, ACCESS), (2, HEX)) for m in rule.finditer(text)]
    return sorted(found)


def _unescape(text: str) -> tuple[str, Locate] | None:
    """The text with its escape sequences decoded, and the way back to its positions."""
    parts, starts, origins, at, length = [], [], [], 0, 0

    def add(part: str, start: int, end: int, decoded: bool) -> None:
        nonlocal length
        if part:
            parts.append(part)
            starts.append(length)
            origins.append((start, end, decoded))
            length += len(part)

    for m in ESCAPES.finditer(text):
        digits = re.sub(r"%|\\[ux]", "", m[0])
        try:
            plain = bytes.fromhex(digits).decode("utf-16-be" if m[0].startswith("\\u") else "utf-8")
        except UnicodeDecodeError:
            continue
        add(text[at:m.start()], at, m.start(), False)
        add(plain, m.start(), m.end(), True)
        at = m.end()
    if not at:
        return None
    add(text[at:], at, len(text), False)

    def locate(start: int, end: int) -> tuple[int, int]:
        i, j = bisect_right(starts, start) - 1, bisect_right(starts, end - 1) - 1
        (first, _, whole), (last, last_end, last_whole) = origins[i], origins[j]
        return (first if whole else first + start - starts[i]), (last_end if last_whole else last + end - starts[j])

    return "".join(parts), locate


def _decompress(data: bytes, limit: int) -> bytes | None:
    """What a gzip, zlib, bzip2 or xz file holds, all its members, at most one byte over ``limit``; else None."""
    opened = b""
    while data and len(opened) <= limit:
        if data[:2] == b"\x1f\x8b" or data[:1] == b"\x78":
            member = zlib.decompressobj(47)
        elif data[:3] == b"BZh":
            member = bz2.BZ2Decompressor()
        elif data[:6] == b"\xfd7zXZ\x00":
            member = lzma.LZMADecompressor()
        else:
            break
        try:
            opened += member.decompress(data, limit + 1 - len(opened))
        except (zlib.error, OSError, lzma.LZMAError, EOFError):
            break
        data = member.unused_data
    return opened or None


def _readable(data: bytes) -> tuple[str, str] | None:
    """Text in UTF-8 or UTF-16 with its encoding, or mostly printable bytes as Latin-1."""
    if data[1::2].count(0) * 4 > len(data):
        encodings = ["utf-16-le"]
    elif data[::2].count(0) * 4 > len(data):
        encodings = ["utf-16-be"]
    else:
        encodings = ["utf-8"]
    if 10 * len(data.translate(None, PRINTABLE)) <= 3 * len(data):
        encodings.append("latin-1")
    for encoding in encodings:
        try:
            return data.decode(encoding), encoding
        except UnicodeDecodeError:
            continue
    return None


def _blocks(text: str) -> Iterator[list[tuple[int, str]]]:
    """Every run of base64 as its lines with their places; a run goes on while its lines are equally long."""
    for m in BASE64.finditer(text):
        lines = [(m.start() + x.start(), x[0]) for x in LINE.finditer(m[0])]
        block: list[tuple[int, str]] = []
        for line in lines:
            if block and (len(block[-1][1]) != len(block[0][1]) or len(line[1]) > len(block[0][1])):
                yield block
                block = []
            block.append(line)
        yield block


def _layers(text: str, limit: int) -> Iterator[tuple[str | None, Locate]]:
    """Every part of a text that decodes; None instead of a layer longer than ``limit``."""
    if ("%" in text or "\\" in text) and (plain := _unescape(text)):
        yield plain
    for block in _blocks(text):
        coded = "".join(line for _, line in block).rstrip("=").translate(URL_SAFE)
        if len(coded) < 16:
            continue
        starts = list(accumulate((len(line) for _, line in block), initial=0))
        begin, finish = block[0][0], block[-1][0] + len(block[-1][1])
        whole = lambda start, end, begin=begin, finish=finish: (begin, finish)
        # Text before the run, such as a folder's name, may have joined it; it then begins up to three letters later.
        for skipped in range(4):
            part = coded[skipped:]
            part = part[: len(part) - (len(part) % 4 == 1)]
            data = base64.b64decode(part + "=" * (-len(part) % 4))
            at = PACKED.search(data)
            packed = _decompress(data[at.start():] if at else data, limit)
            if packed is not None:
                if len(packed) > limit:
                    yield None, whole
                else:
                    found = _readable(packed) if _decompress(packed, limit) is None else None
                    yield (found[0] if found else base64.b64encode(packed).decode()), whole
                break
            if found := _readable(data):
                def inside(start: int, end: int, plain=found[0], encoding=found[1], skipped=skipped, block=block, starts=starts) -> tuple[int, int]:
                    def place(letter: int) -> int:
                        line = bisect_right(starts, letter, hi=len(block)) - 1
                        return block[line][0] + letter - starts[line]

                    first, last = len(plain[:start].encode(encoding)), len(plain[:end].encode(encoding))
                    return place(skipped + first * 4 // 3), place(min(starts[-1], skipped - (-last * 4 // 3)) - 1) + 1
                yield found[0], inside
                break


def _moved(spans: set[Span], place: Locate) -> Iterator[Span]:
    for start, kind, end in spans:
        start, end = place(start, end)
        yield start, kind, end


def find_secrets(text: str | None, max_layer: int = 64 << 20) -> tuple[list[Span], list[Span]]:
    """Spans written out in the text itself, and those of all layers together.

    A compressed layer of over ``max_layer`` bytes is not opened; its place is
    reported with the kind ``oversize``.
    """
    text = text or ""
    written = scan(text)
    known: dict[str, set[Span]] = {}  # all findings of each finished layer, in its own positions
    chain = {text}
    work = [(text, set(written), _layers(text, max_layer), None)]
    while work:
        layer, found, parts, outward = work[-1]
        for inner, place in parts:
            if inner is not None and inner not in known:
                if inner in chain:
                    continue
                chain.add(inner)
                work.append((inner, set(scan(inner)), _layers(inner, max_layer), place))
                break
            found.update(_moved({(0, 3, 1)} if inner is None else known[inner], place))
        else:
            work.pop()
            chain.remove(layer)
            known[layer] = found
            if work:
                work[-1][1].update(_moved(found, outward))
    return written, sorted(known[text])


def scan_documents(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                   max_layer: int = 64 << 20) -> DataFrame:
    """``(doc_id, written, spans)`` for every row: secrets in plain sight, and those of all layers.

    Both are arrays of ``(kind, start, end)`` in code points of the whole
    text, end exclusive, by start, kind and end.  A null or empty text has
    none.  Repeated rows are each scanned; other columns are not read.
    """
    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        named = lambda spans: [{"kind": KINDS[k], "start": s, "end": e} for s, k, e in spans]
        for batch in batches:
            found = [find_secrets(text, max_layer) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "written": [named(w) for w, _ in found],
                                "spans": [named(s) for _, s in found]})

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    span = "array<struct<kind: string, start: long, end: long>>"
    return rows.mapInPandas(apply, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, written {span}, spans {span}")
