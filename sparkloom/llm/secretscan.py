"""Find secrets in texts, also where they hide in encoded layers.

A text is scanned as it stands. Then its URL escapes, its Unicode escapes, and its base64 runs
with compressed data in them are unwrapped in place, one kind after the other, and the text is
scanned again after each, until nothing changes or a layer comes back. Every find is mapped to the characters of the original
text that it came from.
"""

from __future__ import annotations

import binascii
import hashlib
import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

#: An escape whose mark was escaped again, however often, is one escape: it would take a layer each time.
_URL = re.compile(r"(?:%(?:25)*[0-9A-Fa-f]{2})+")
_UNICODE = re.compile(r"(?:\\u[0-9A-Fa-f]{4})+")
LEAST_BASE64 = 16
_BASE64 = re.compile(rf"(?<![A-Za-z0-9+/_-])(?:(?:[A-Za-z0-9+/_-]{{60,}}\r?\n)+[A-Za-z0-9+/_-]+|[A-Za-z0-9+/_-]{{{LEAST_BASE64},}})={{0,2}}")
_STANDARD = str.maketrans("-_", "+/")

#: Decoded texts and the characters that each came from; None for characters that stay.
Pieces = list[tuple[str | None, int]]

Span = tuple[int, int, int]


def scan(text: str) -> list[Span]:
    """(start, kind number, end) of each secret that stands in the text itself."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    return sorted(found + [(m.start(), 2, m.end()) for m in _HEX.finditer(text)])


def _is_packed(raw: bytes) -> bool:
    """Whether bytes begin like gzip or zlib data; text that begins with an x does so too."""
    return raw[:2] == b"\x1f\x8b" or raw[:1] == b"\x78"


def _readable(raw: bytes) -> str | None:
    """The text in some bytes, unwrapped as often as they are compressed; None if they aren't text."""
    seen: set[bytes] = set()
    while _is_packed(raw) and (layer := hashlib.sha256(raw).digest()) not in seen:
        seen.add(layer)
        try:
            raw = zlib.decompress(raw, 47)
        except zlib.error:
            break
    try:
        text = raw.decode()
    except UnicodeDecodeError:
        return None
    return text if text and all(c.isprintable() or c.isspace() for c in text) else None


def _url(run: str) -> Pieces | None:
    escapes = run.split("%")[1:]
    raw = bytes.fromhex("".join([e[-2:] for e in escapes]))
    text = raw.decode("utf-8", "ignore")
    if text.encode() != raw:
        return None
    pieces, at = [], 0
    for c in text:
        end = at + len(c.encode())
        pieces.append((c, sum(len(e) + 1 for e in escapes[at:end])))
        at = end
    return pieces


def _unicode(run: str) -> Pieces | None:
    units = b"".join(bytes.fromhex(u) for u in run.split("\\u")[1:])
    text = units.decode("utf-16-be", "ignore")
    return [(c, 3 * len(c.encode("utf-16-be"))) for c in text] if text.encode("utf-16-be") == units else None


def _part(run: str, start: int, ends: list[int]) -> tuple[str, int] | None:
    """The text in the longest part of a base64 run from ``start`` to one of ``ends``, and that end.

    Only as much is decoded as may be text or compressed data, so many parts take no longer than one.
    """
    size = 64
    while True:
        chars = run[start : start + size]
        chars = chars[: len(chars) - (len(chars) % 4 == 1)]
        raw = binascii.a2b_base64(chars + "=" * (-len(chars) % 4))
        more = start + size < len(run)
        size *= 4
        if _is_packed(raw):
            stream = zlib.decompressobj(47)
            try:
                stream.decompress(raw)
            except zlib.error:
                pass
            else:
                if stream.eof:
                    text = _readable(raw)
                    used = -(-4 * (len(raw) - len(stream.unused_data)) // 3)
                    return (text, ends[bisect_left(ends, start + used)]) if text else None
                if more:
                    continue
        text = raw.decode("utf-8", "replace")
        bad = next((i for i, c in enumerate(text) if c == "\ufffd" or not (c.isprintable() or c.isspace())), len(text))
        length = len(text[:bad].encode())
        if not more or length < len(raw) - 3:
            break
    for end in reversed(ends[bisect_left(ends, start + LEAST_BASE64) : bisect_right(ends, start + (4 * length + 3) // 3)]):
        n = (end - start) * 3 // 4
        if (end - start) % 4 != 1 and n <= length and (n == len(raw) or raw[n] & 0xC0 != 0x80):
            return raw[:n].decode(), end
    return None


def _base64(run: str) -> Pieces | None:
    """Decode a run, or those parts of it that hold text, as "+", "/", "-" and "_" also join base64 to other text."""
    if "\n" in run:  # wrapped, as in mail and key files
        joined = re.sub(r"\s", "", run).rstrip("=").translate(_STANDARD)
        part = _part(joined, 0, [len(joined)])
        if part:
            return [(part[0], len(run))]
        lines = re.split(r"(\r?\n)", run)
        found = [_base64(line) if len(line) >= LEAST_BASE64 else None for line in lines]
        return [p for line, pieces in zip(lines, found, strict=True) for p in pieces or [(None, len(line))]] if any(found) else None
    plain = run.rstrip("=").translate(_STANDARD)
    ends = [*(m.start() for m in re.finditer("[+/]", plain)), len(plain)]
    pieces: Pieces = []
    done = 0
    for start in (0, *(end + 1 for end in ends[:-1])):
        if start >= done and len(plain) - start >= LEAST_BASE64 and (part := _part(plain, start, ends)):
            end = part[1] if part[1] < len(plain) else len(run)
            pieces += [(None, start - done), (part[0], end - start)]
            done = end
    return [*pieces, (None, len(run) - done)] if pieces else None


_DECODERS: tuple[tuple[str, re.Pattern[str], Callable[[str], Pieces | None]], ...] = (
    ("%", _URL, _url), ("\\u", _UNICODE, _unicode), ("", _BASE64, _base64))


def _unwrap(text: str, mark: str, pattern: re.Pattern[str],
            decode: Callable[[str], Pieces | None]) -> tuple[str, list[tuple[int, int, int, int]]]:
    """The text with all runs decoded, and (start, end, old start, old end) of each decoded part."""
    if mark not in text:
        return text, []
    made: list[str] = []
    parts: list[tuple[int, int, int, int]] = []
    length = done = 0
    for match in pattern.finditer(text):
        pieces = decode(match[0])
        if pieces is None:
            continue
        made.append(text[done : match.start()])
        length += match.start() - done
        old = match.start()
        for piece, width in pieces:
            if piece is None:
                piece = text[old : old + width]
            else:
                parts.append((length, length + len(piece), old, old + width))
            made.append(piece)
            length, old = length + len(piece), old + width
        done = match.end()
    return "".join((*made, text[done:])), parts


def _back(span: Span, parts: list[tuple[int, int, int, int]], starts: list[int]) -> Span:
    """A span of the decoded text as a span of the text before."""

    def old(position: int, end: bool) -> int:
        at = bisect_right(starts, position - end) - 1
        if at < 0:
            return position
        _, new_end, old_start, old_end = parts[at]
        inside = position - end < new_end
        return (old_end if end else old_start) if inside else position - new_end + old_end

    return old(span[0], False), span[1], old(span[2], True)


def find_secrets(text: str) -> tuple[list[Span], list[Span]]:
    """Spans in the text itself, and all spans with those from its encoded layers."""
    base = scan(text)
    found, seen = set(base), {hashlib.sha256(text.encode("utf-8", "replace")).digest()}
    steps: list[tuple[list[tuple[int, int, int, int]], list[int]]] = []
    while True:
        changed = False
        for decoder in _DECODERS:
            text, parts = _unwrap(text, *decoder)
            if not parts:
                continue
            changed = True
            steps.append((parts, [p[0] for p in parts]))
            for span in scan(text):
                for parts, starts in reversed(steps):
                    span = _back(span, parts, starts)
                found.add(span)
        layer = hashlib.sha256(text.encode("utf-8", "replace")).digest()
        if not changed or layer in seen:
            return base, sorted(found)
        seen.add(layer)


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan_documents(docs: DataFrame) -> DataFrame:
    """Secrets in every whole text of (doc_id, text).

    Returns doc_id, the numbers n_assign, n_access and n_hex of secrets in the text itself,
    base_sha256 of their list, and ``spans``, the list with those from encoded layers: kind,
    start and end in code points, by start. Null counts as empty; every row gets a row.
    """
    counts = [f"n_{k}" for k in KINDS]
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType)])
    for name in (*counts, "base_sha256", "spans"):
        schema = schema.add(name, "long" if name in counts else "string")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [find_secrets(t.as_py() or "") for t in batch.column(1)]
            numbers = [pa.array([sum(s[1] == k for s in base) for base, _ in rows], pa.int64()) for k in range(len(KINDS))]
            digests = [hashlib.sha256(_listed(base).encode()).hexdigest() for base, _ in rows]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *numbers, pa.array(digests, pa.string()),
                 pa.array([_listed(spans) for _, spans in rows], pa.string())], schema.names)

    return docs.select("doc_id", "text").mapInArrow(find, schema)
