"""Personal data in texts: e-mail and IP addresses, payment cards and phone numbers.

Patterns find the usual spellings. A character tagger finds others, such as a phone number without its
country or an address with spaces in it. It is trained here, on passages of the corpus labelled by the
patterns, in which some finds are respelled; what it marks counts only if it passes the checks of its kind.

The tagger reads overlapping windows. Every character belongs to the window in which it lies most
centrally, and a find to the window that owns its first character, so a find near a border is neither cut
nor reported twice. Each kind holds a digit or an ``@``, so text far from any is not read.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm import tagger
from fleetpulse.llm.tables import table

KINDS = ("email", "ip", "card", "phone")
WINDOW = 192
STRIDE = 64
"""A window owns its middle third."""
LONGEST_WINDOW = 16 * WINDOW
"""The tagger reads further where a find reaches the end of its window, up to so many characters."""
PASSAGES = 800
PASSAGE = 120
"""Passages that the tagger is trained on, at most, chosen by a hash, and their characters."""
ROUNDS = 6
_WINDOWS_AT_ONCE = 512

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SIGN = re.compile("[0-9@]")
_DIGITS = re.compile("[0-9]+")


class Span(NamedTuple):
    """A find: its place in :data:`KINDS`, and characters from ``start`` up to ``end``."""

    kind: int
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    """The check sum of payment card numbers."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _is_ip(text: str) -> bool:
    parts = _DIGITS.findall(text)
    return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in parts)


def _is_card(text: str) -> bool:
    digits = "".join(_DIGITS.findall(text))
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(text: str) -> bool:
    return 9 <= sum(map(len, _DIGITS.findall(text))) <= 15


def _emails(text: str) -> Iterator[Span]:
    at, done = text.find("@"), 0
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield Span(0, start, done)
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> list[Span]:
    """Finds of the patterns, by kind and place."""
    if not _SIGN.search(text):
        return []
    found = list(_emails(text))
    for kind, (pattern, holds) in enumerate([(_IP, _is_ip), (_CARD, _is_card), (_PHONE, _is_phone)], 1):
        found += [Span(kind, *m.span()) for m in pattern.finditer(text) if holds(m[0])]
    return found


_CHECKS: tuple[Callable[[str], bool], ...] = (lambda t: bool(re.fullmatch(r"\S+ ?@ ?\S+\.\S+", t)), _is_ip, _is_card, _is_phone)


def _respelled(kind: int, text: str, draw: random.Random) -> str:
    """Another spelling of a find, as people write it."""
    if kind == 0:
        return text.replace("@", draw.choice([" @ ", " @", "@ "]))
    if kind == 1:
        return text.replace(".", draw.choice(["[.]", " . "]))
    digits = "".join(_DIGITS.findall(text))
    if kind == 2:
        return draw.choice([".", "/", "  "]).join(re.findall(".{1,4}", digits))
    own = digits[-10:]
    return draw.choice(["({}) {}-{}", "{}-{}-{}", "{}.{}.{}", "0{}/{} {}"]).format(own[:3], own[3:6], own[6:])


def labelled_windows(passages: list[str], seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Training windows and their tags (0, or two for each kind: first character, later ones). Every
    passage comes as it is and, if anything is found in it, once more with the finds respelled."""
    draw, codes, tags = random.Random(seed), [], []
    for passage in passages:
        spans = [s for s in pattern_spans(passage)]
        spans = [s for s in spans if not any(o != s and o.start <= s.start and s.end <= o.end for o in spans)]
        for respell in (False, True) if spans else (False,):
            text, row, at = "", [], 0
            for kind, start, end in sorted(spans, key=lambda s: s.start):
                if start < at:
                    continue
                find = _respelled(kind, passage[start:end], draw) if respell else passage[start:end]
                text += passage[at:start] + find
                row += [0] * (start - at) + [2 * kind + 1] + [2 * kind + 2] * (len(find) - 1)
                at = end
            text += passage[at:]
            row += [0] * (len(text) - len(row))
            codes.append(tagger.character_codes(text[:PASSAGE].ljust(PASSAGE)))
            tags.append((row + [0] * PASSAGE)[:PASSAGE])
    return np.array(codes, np.int64).reshape(-1, PASSAGE), np.array(tags, np.int64).reshape(-1, PASSAGE)


def train_tagger(documents: DataFrame, passages: int = PASSAGES) -> tagger.Weights | None:
    """Fit the tagger to passages around digits and ``@``. Without any there is no tagger."""
    around = F.regexp_extract_all("text", F.lit(r"(?s).{0,45}[0-9@].{0,74}"), F.lit(0))
    found = documents.where(F.col("text").rlike("[0-9@]")).select(F.explode(around).alias("passage")).distinct()
    rows = found.orderBy(F.xxhash64("passage"), "passage").limit(passages).collect()
    if not rows:
        return None
    codes, tags = labelled_windows([r.passage for r in rows])
    return tagger.train(codes, tags, 2 * len(KINDS) + 1, ROUNDS)


def _windows(text: str) -> list[int]:
    """Starts of the windows that own a place near a digit or ``@``; they may begin before the text."""
    near: set[int] = set()
    for sign in _SIGN.finditer(text):
        zone = sign.start() // STRIDE
        near.update((zone - 1, zone))
    return [STRIDE * (zone - 1) for zone in sorted(near) if zone >= 0]


def _long_end(text: str, start: int, begin: int, later: int, weights: tagger.Weights) -> int:
    """Where a find ends that reaches the end of the window from ``start``, told by ever longer windows.
    ``later`` is the tag of all its characters but the first."""
    width, end = WINDOW, WINDOW
    while end == width and start + width < len(text) and width < LONGEST_WINDOW:
        width *= 2
        part = (" " * -min(start, 0) + text[max(start, 0) : start + width]).ljust(width)
        line = tagger.decode(np.array([tagger.character_codes(part)]), weights)[0]
        end = begin + 1
        while end < width and line[end] == later:
            end += 1
    return end


def tagged_spans(texts: list[str], weights: tagger.Weights) -> list[list[Span]]:
    """Finds of the tagger in each text that pass the checks of their kind."""
    found: list[list[Span]] = [[] for _ in texts]
    places = [(k, start) for k, text in enumerate(texts) for start in _windows(text)]
    for first in range(0, len(places), _WINDOWS_AT_ONCE):
        some = places[first : first + _WINDOWS_AT_ONCE]
        parts = [(" " * -min(start, 0) + texts[k][max(start, 0) : start + WINDOW]).ljust(WINDOW) for k, start in some]
        tags = tagger.decode(np.array([tagger.character_codes(p) for p in parts]), weights)
        for row, place in zip(*np.nonzero(tags[:, STRIDE : 2 * STRIDE] % 2)):
            (k, start), line, begin = some[row], tags[row], int(place) + STRIDE
            end = begin + 1
            while end < WINDOW and line[end] == line[begin] + 1:
                end += 1
            if end == WINDOW and start + end < len(texts[k]):
                end = _long_end(texts[k], start, begin, int(line[begin]) + 1, weights)
            kind = int(line[begin]) // 2
            if start + end <= len(texts[k]) and _CHECKS[kind](texts[k][start + begin : start + end]):
                found[k].append(Span(kind, start + begin, start + end))
    return found


def find_spans(texts: list[str], weights: tagger.Weights | None) -> list[tuple[list[Span], list[Span]]]:
    """For each text the finds of the patterns, and all finds: those, and the tagger's that touch none."""
    base = [pattern_spans(text) for text in texts]
    added = tagged_spans(texts, weights) if weights else [[]] * len(texts)
    out = []
    for own, more in zip(base, added):
        every = sorted(own, key=lambda s: s.start)
        for span in sorted(more, key=lambda s: s.start):
            if not any(s.start < span.end and span.start < s.end for s in every):
                every.append(span)
        out.append((own, sorted(every)))
    return out


def masked(text: str, spans: list[Span]) -> str:
    """The text with each find replaced by its kind, as in ``<email>``. Of finds that overlap, the one that
    begins first names them all."""
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s.start, -s.end)):
        if start >= at:
            parts += [text[at:start], f"<{KINDS[kind]}>"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def mask_documents(documents: DataFrame, weights: tagger.Weights | None) -> DataFrame:
    """The same rows and columns with all finds in ``text`` masked. Null texts stay null."""
    place = documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(place).to_pylist()
            found = find_spans([t or "" for t in texts], weights)
            masks = [masked(t, every) if t else t for t, (_, every) in zip(texts, found)]
            yield batch.set_column(place, batch.schema.field(place), pa.array(masks, batch.schema.field(place).type))

    return documents.mapInArrow(run, documents.schema)


_REPORT = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"


def _line(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in spans)


def report_spans(documents: DataFrame, weights: tagger.Weights | None) -> DataFrame:
    """For each row the number of pattern finds of each kind, a digest of their places, and all finds as
    ``kind:start:end``. Null texts count as empty; ids may be null or repeated; other columns are not read."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = find_spans([t or "" for t in batch.column(1).to_pylist()], weights)
            counts = [pa.array([sum(s.kind == k for s in own) for own, _ in found], pa.int64()) for k in range(len(KINDS))]
            digests = pa.array([hashlib.sha256(_line(own).encode()).hexdigest() for own, _ in found], pa.string())
            every = pa.array([_line(e) for _, e in found], pa.string())
            names = ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"]
            yield pa.RecordBatch.from_arrays([batch.column(0), *counts, digests, every], names=names)

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, _REPORT)


def document_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents."""
    documents = table(spark, folder, "documents")
    return report_spans(documents, train_tagger(documents))
