"""Personal data in text: exact patterns, and a character-level tagger for looser forms.

``pattern_spans`` finds e-mail addresses, IP addresses, card and phone numbers in their exact
forms. A bidirectional LSTM with CRF transitions adds forms that the patterns miss, such as a phone
number without its plus sign. Every kind of span holds a digit or an at sign, so only text
around those is read by the tagger, in overlapping windows, and where a window cuts a span, it is
read again in a window that holds more of it. The spans decoded from all windows of a text are
reconciled by the choice without overlap that has the highest total score.

Offsets are code points, ends exclusive.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from tillroll.llm.arrow import OnePass, with_column
from tillroll.llm.tagger import SpanTagger, default_tagger

KINDS = ("email", "ip", "card", "phone")

WINDOW = 96
STEP = 48
MARGIN = 16  # text read on either side of a digit or at sign
EDGE = 8  # text that a window must show on either side of a span for its ends to count
BATCH = 2048

Span = tuple[int, int, int]  # kind, start, end

_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TRIGGER = re.compile(r"[0-9@]+")


def _luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def _emails(text: str) -> Iterable[Span]:
    """Searched from the at sign, so that long runs of letters cost one pass."""
    floor, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > floor and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            floor = domain.end()
            yield 0, start, floor
        else:
            floor = at + 1
        at = text.find("@", floor)


def pattern_spans(text: str) -> list[Span]:
    """Leftmost spans of each kind, without overlap within a kind; a match that fails its check
    (IP parts to 255, 13 to 19 card digits with a valid Luhn sum, 9 to 15 phone digits) is
    dropped."""
    out = list(_emails(text))
    if not _TRIGGER.search(text):
        return out
    for m in _IP.finditer(text):
        if all(len(p) <= 3 and int(p) <= 255 for p in (p.lstrip("0") or "0" for p in m[0].split("."))):
            out.append((1, *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            out.append((2, *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            out.append((3, *m.span()))
    return out


def window_starts(text: str) -> list[int]:
    """Starts of overlapping windows that cover each digit and at sign with its surroundings."""
    starts: list[int] = []
    covered = -1
    for m in _TRIGGER.finditer(text):
        at = max(0, m.start() - MARGIN)
        if m.end() + MARGIN <= covered:
            continue
        if starts and at < covered:
            at = starts[-1] + STEP
        while True:
            starts.append(at)
            covered = at + WINDOW
            if m.end() + MARGIN <= covered:
                break
            at += STEP
    return starts


def reconcile(found: list[tuple[float, Span]], taken: list[Span]) -> list[Span]:
    """Of scored spans, those without overlap with ``taken`` or each other that have the highest
    total score."""
    blocks = sorted((s, e) for _, s, e in taken)
    best_of: dict[Span, float] = {}
    for score, span in found:
        if not any(s < span[2] and span[1] < e for s, e in blocks[max(0, bisect_right(blocks, (span[1],)) - 4):
                                                                  bisect_right(blocks, (span[2],))]):
            best_of[span] = max(score, best_of.get(span, 0.0))
    spans = sorted(best_of, key=lambda x: (x[2], x[1], x[0]))
    ends = [s[2] for s in spans]
    best: list[tuple[float, int]] = [(0.0, -1)]  # total so far, and the last span taken for it
    for k, span in enumerate(spans):
        before = bisect_right(ends, span[1], 0, k)
        total = best[before][0] + best_of[span]
        best.append((total, k) if total > best[k][0] else best[k])
    out, k = [], len(spans)
    while k and best[k][1] >= 0:
        last = best[k][1]
        out.append(spans[last])
        k = bisect_right(ends, spans[last][1], 0, last)
    return out[::-1]


def _plausible(kind: int, part: str, cut: bool = False) -> bool:
    """Whether a tagged span has what any form of its kind has or, if it is cut, could have when read
    whole. A cut address without its at sign is left to the window around that sign."""
    if kind == 0:
        return "@" in part
    digits = sum("0" <= c <= "9" for c in part)
    least, most = ((4, 12), (13, 19), (9, 15))[kind - 1]
    if cut:
        return digits <= most
    return least <= digits <= most and (part.count(".") == 3 if kind == 1 else not any(c.isalpha() for c in part))


def _tagged(texts: list[str], tagger: SpanTagger) -> list[list[tuple[float, Span]]]:
    """Scored spans that the tagger decodes, for each text. A span too near to an edge of its window
    counts only as another window shows it; if none does, a larger one is laid around it."""
    out: list[list[tuple[float, Span]]] = [[] for _ in texts]
    laid = [[(at, at + WINDOW) for at in window_starts(text)] for text in texts]  # none within another
    windows = [(WINDOW, k, at) for k, of_text in enumerate(laid) for at, _ in of_text]
    while windows:
        wider = []
        for size, part in _batches(windows):
            spans = tagger.decode([texts[k][at:at + size] for _, k, at in part], size)
            for (_, k, at), decoded in zip(part, spans):
                for score, kind, s, e in decoded:
                    start, end = at + s, at + e
                    low, high = max(0, start - EDGE), min(len(texts[k]), end + EDGE)
                    whole = at <= low and high <= at + size
                    if not _plausible(kind, texts[k][start:end], not whole):
                        continue
                    if whole:
                        out[k].append((score, (kind, start, end)))
                    elif not _shown(laid[k], low, high):
                        wider.append(_lay(laid[k], k, start, end))
        windows = wider
    return out


def _batches(windows: list[tuple[int, int, int]]) -> Iterable[tuple[int, list[tuple[int, int, int]]]]:
    """Windows (size, text, start) of one size at a time, of bounded total length unless one alone is longer."""
    windows, first = sorted(windows), 0
    while first < len(windows):
        size = windows[first][0]
        last = min(first + max(1, BATCH * WINDOW // size), bisect_left(windows, (size + 1,)))
        yield size, windows[first:last]
        first = last


def _shown(laid: list[tuple[int, int]], low: int, high: int) -> bool:
    k = bisect_left(laid, (low + 1,)) - 1
    return k >= 0 and laid[k][1] >= high


def _lay(laid: list[tuple[int, int]], text: int, start: int, end: int) -> tuple[int, int, int]:
    """A window around a span, added to ``laid`` in place of those within it."""
    size = WINDOW
    while size < end - start + 2 * MARGIN:
        size *= 2
    at = max(0, start - (size - (end - start)) // 2)
    first = last = bisect_left(laid, (at,))
    while last < len(laid) and laid[last][1] <= at + size:
        last += 1
    laid[first:last] = [(at, at + size)]
    return size, text, at


_SPANS = ArrayType(StructType([
    StructField("kind", IntegerType()), StructField("start", IntegerType()),
    StructField("end", IntegerType()), StructField("exact", BooleanType())]))


def find(docs: DataFrame, text: str = "text", spans: str = "spans", tagger: SpanTagger | None = None) -> DataFrame:
    """Add ``spans``: kind (index in ``KINDS``), start, end, and whether an exact pattern found it.
    NULL text has none."""
    model = docs.sparkSession.sparkContext.broadcast(tagger or default_tagger())
    place, arrow = docs.columns.index(text), pa.list_(pa.struct([
        ("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("exact", pa.bool_())]))

    def make(batch: pa.RecordBatch) -> pa.Array:
        texts = [t or "" for t in batch.column(place).to_pylist()]
        exact = [pattern_spans(t) for t in texts]
        rows = []
        for known, loose in zip(exact, _tagged(texts, model.value)):
            rows.append([dict(kind=k, start=s, end=e, exact=ok) for ok, group in (
                (True, known), (False, reconcile(loose, known))) for k, s, e in group])
        return pa.array(rows, arrow)

    return with_column(docs, spans, _SPANS, make)


def redact(docs: DataFrame, text: str = "text", tagger: SpanTagger | None = None) -> DataFrame:
    """``docs`` with each span of ``text`` replaced by its kind in brackets; overlapping spans become
    one. NULL text stays NULL."""
    found = find(OnePass(docs), text, "_p_spans", tagger)
    place, at = found.columns.index(text), found.columns.index("_p_spans")

    def make(batch: pa.RecordBatch) -> pa.Array:
        return pa.array([t if not spans else _masked(t, spans) for t, spans in zip(
            batch.column(place).to_pylist(), batch.column(at).to_pylist())], pa.string())

    return with_column(found, text, StringType(), make).select(*docs.columns)


def _masked(text: str, spans: list[dict]) -> str:
    out, done = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= done:
            out += [text[done:span["start"]], f"[{KINDS[span['kind']]}]"]
        done = max(done, span["end"])
    return "".join([*out, text[done:]])
