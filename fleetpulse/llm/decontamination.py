"""Benchmark passages inside training documents, found with a positional inverted index.

The index is split by document: each row covers a few megabytes of texts and holds, for every word
in them, the ascending list of positions at which it stands. It is written once and can answer any
number of searches. A phrase is searched in a row by taking the positions of its rarest word,
shifted by that word's place in the phrase, and keeping those at which every other word stands too.
Nothing but the matches is shuffled. Words are compared by 64-bit hashes.

Copies with changed words are found by proximity: where the words of a short phrase of an item stand close
together, in any order, the rest of the item is looked for around them. Each word weighs the more, the
rarer it is in the whole index, so that common turns of phrase alone are no match.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.tables import kept, table
from fleetpulse.llm.wordhash import LETTER_OR_DIGIT, pack, text_slices, unpack, words

WINDOW_WORDS = 10
PHRASE_BLOCK_CHARS = 8_000_000
"""Characters of benchmark text searched for at once; more text is searched in several rounds."""
NEAR_WORDS = 4
NEAR_DISTANCE = 4
"""Proximity matches are made of phrases of so many words, which stand at most so far from their rarest one."""
NEAR_MOVES = range(-5, 3)
"""How far the other words of an item may be moved against the rarest word of such a phrase. Its first word may
stand up to three places before that one."""
_PLACES_AT_ONCE = 1 << 21
_INDEX = "ids binary, starts binary, terms binary, counts binary, positions binary"
_HITS = "doc_id long, n_words long, items array<string>, spans array<struct<start:long,end:long>>, near array<struct<item:string,found:long,words:long,share:double>>"
_NEAR = pa.list_(pa.struct([("item", pa.string()), ("found", pa.int64()), ("words", pa.int64()), ("share", pa.float64())]))


class Postings(NamedTuple):
    """One row of the index. Document ``i`` holds the words ``starts[i]`` to ``starts[i + 1]``;
    word ``terms[k]`` stands at ``positions[first[k]:first[k + 1]]``."""

    ids: np.ndarray
    starts: np.ndarray
    terms: np.ndarray
    first: np.ndarray
    positions: np.ndarray


class Items(NamedTuple):
    """All words of several texts in order, where each text begins (one more entry), and the words' weights."""

    terms: np.ndarray
    starts: np.ndarray
    weights: np.ndarray


class Phrases(NamedTuple):
    """Phrases of equal length, a row of word hashes each, the item each comes from and its first word there."""

    terms: np.ndarray
    items: np.ndarray
    first: np.ndarray


def _postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
        for first, texts in text_slices(batch.column(1)):
            found = words(texts, LETTER_OR_DIGIT)
            order = np.argsort(found.hashes, kind="stable")
            terms, counts = np.unique(found.hashes[order], return_counts=True)
            own = ids[first : first + len(texts)].view(np.uint64)
            row = (pack(own, 8), pack(found.starts, 8), pack(terms, 8), pack(counts, 4), pack(order, 4))
            yield pa.RecordBatch.from_arrays(
                [pa.array([x], pa.binary()) for x in row], names=["ids", "starts", "terms", "counts", "positions"]
            )


def build_index(documents: DataFrame) -> DataFrame:
    """Store the postings of all words of all texts. Rows without an id are left out, and a null
    text has no words."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    return kept(texts.mapInArrow(_postings, _INDEX), "postings")


def _read(batch: pa.RecordBatch) -> Iterator[Postings]:
    for ids, starts, terms, counts, positions in zip(*(c.to_pylist() for c in batch.columns)):
        first = np.concatenate([[0], np.cumsum(unpack(counts, 4).astype(np.int64))])
        yield Postings(
            unpack(ids, 8).view(np.int64),
            unpack(starts, 8).astype(np.int64),
            unpack(terms, 8),
            first,
            unpack(positions, 4).astype(np.int64),
        )


def _known(index: Postings, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of words in the index, and whether they are there."""
    if not len(index.terms):
        return np.zeros(terms.shape, np.int64), np.zeros(terms.shape, bool)
    place = np.minimum(np.searchsorted(index.terms, terms), len(index.terms) - 1)
    return place, index.terms[place] == terms


def _rarest_first(index: Postings, phrases: Phrases) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For phrases whose words all occur: their numbers, words by rising frequency as places in the
    index and in the phrase, and the positions of the rarest, in portions of bounded size."""
    place, there = _known(index, phrases.terms)
    rows = np.flatnonzero(there.all(axis=1))
    counts = np.diff(index.first)[place[rows]]
    order = np.argsort(counts, axis=1, kind="stable")
    place = np.take_along_axis(place[rows], order, axis=1)
    total = np.cumsum(np.take_along_axis(counts, order[:, :1], axis=1).ravel())
    start = 0
    while start < len(rows):
        done = total[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(total, done + _PLACES_AT_ONCE, side="right")))
        ends = total[start:stop] - done
        size = np.diff(ends, prepend=0)
        rarest = place[start:stop, 0]
        at = index.positions[np.arange(ends[-1]) + np.repeat(index.first[rarest] - (ends - size), size)]
        yield np.repeat(np.arange(start, stop), size), rows, place, order, at
        start = stop


def _word_at(index: Postings) -> np.ndarray:
    """The word at each position, as its place in the index."""
    word_at = np.empty(len(index.positions), np.int64)
    word_at[index.positions] = np.repeat(np.arange(len(index.terms)), np.diff(index.first))
    return word_at


def phrase_places(index: Postings, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Start positions of all exact occurrences inside one document, and the phrases' numbers."""
    length = phrases.terms.shape[1]
    word_at = _word_at(index)
    starts, numbers = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for which, rows, place, order, at in _rarest_first(index, phrases):
        at = at - order[which, 0]
        inside = (at >= 0) & (at + length <= len(word_at))
        at, which = at[inside], which[inside]
        same = np.searchsorted(index.starts, at, "right") == np.searchsorted(index.starts, at + length - 1, "right")
        at, which = at[same], which[same]
        for k in range(1, length):
            holds = word_at[at + order[which, k]] == place[which, k]
            at, which = at[holds], which[holds]
        starts.append(at)
        numbers.append(rows[which])
    return np.concatenate(starts), np.concatenate(numbers)


def near_places(index: Postings, phrases: Phrases, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of a phrase's rarest word that have all its other words, in any order, at most
    ``distance`` words away in the same document, and the phrases' numbers."""
    word_at = _word_at(index)
    starts, numbers = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for which, rows, place, _, at in _rarest_first(index, phrases):
        for k in range(phrases.terms.shape[1] - 1, 0, -1):
            owner = np.searchsorted(index.starts, at, "right")
            low, high, word = index.starts[owner - 1], index.starts[owner] - 1, place[which, k]
            near = np.zeros(len(at), bool)
            for step in range(-distance, distance + 1):
                near |= word_at[np.clip(at + step, low, high)] == word
            at, which = at[near], which[near]
        starts.append(at)
        numbers.append(rows[which])
    return np.concatenate(starts), np.concatenate(numbers)


def near_items(index: Postings, phrases: list[Phrases], items: Items) -> tuple[np.ndarray, ...]:
    """Documents and items with a proximity match, the most words of the item that stand in one place of the
    document, and the largest share of its weight."""
    places = [(np.searchsorted(index.starts, at, "right") - 1, group.items[number], at - group.first[number])
              for group in phrases for at, number in [near_places(index, group, NEAR_DISTANCE)]]
    owner, item, begin = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (zip(*places) if places else [[]] * 3))
    owner, item, begin = np.unique(np.stack([owner, item, begin]), axis=1)
    word_at, (term, there) = _word_at(index), _known(index, items.terms)
    sizes = np.diff(items.starts)
    found, weight = np.zeros(len(owner), np.int64), np.zeros(len(owner))
    upto, first = np.cumsum(sizes[item]), 0
    while first < len(owner):
        last = max(first + 1, int(np.searchsorted(upto, (upto[first - 1] if first else 0) + _PLACES_AT_ONCE, "right")))
        size = sizes[item[first:last]]
        which = np.repeat(np.arange(first, last), size)
        within = np.arange(len(which)) - np.repeat(np.cumsum(size) - size, size)
        word = items.starts[item[which]] + within
        low, high = index.starts[owner[which]], index.starts[owner[which] + 1] - 1
        near = np.zeros(len(which), bool)
        for step in NEAR_MOVES:
            at = begin[which] + within + step
            near |= (at >= low) & (at <= high) & (word_at[np.clip(at, low, high)] == term[word])
        near &= there[word]
        found += np.bincount(which[near], minlength=len(owner))
        weight += np.bincount(which[near], items.weights[word[near]], minlength=len(owner))
        first = last
    whole = np.diff(np.append(0, np.cumsum(items.weights))[items.starts])
    share = weight / np.maximum(whole[item], 1e-9)
    order = np.lexsort((found, share, item, owner))
    owner, item, found, share = owner[order], item[order], found[order], share[order]
    most = np.append((owner[1:] != owner[:-1]) | (item[1:] != item[:-1]), True)[: len(owner)]
    return owner[most], item[most], found[most], share[most]


def word_counts(index: DataFrame, terms: np.ndarray) -> tuple[dict[int, int], int]:
    """How often each of some words stands in the index, and the number of all words."""
    terms = np.unique(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, every = np.zeros(len(terms), np.int64), 0
        for batch in batches:
            for own, many in zip(*(c.to_pylist() for c in batch.columns)):
                own, many = unpack(own, 8), unpack(many, 4).astype(np.int64)
                every += int(many.sum())
                if len(own) and len(terms):
                    place = np.minimum(np.searchsorted(own, terms), len(own) - 1)
                    counts += np.where(own[place] == terms, many[place], 0)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(terms[seen].view(np.int64), 0)), pa.array(np.append(counts[seen], every)), pa.array([False] * len(seen) + [True])],
            names=["term", "n", "every"],
        )

    found = index.select("terms", "counts").mapInArrow(run, "term long, n long, every boolean").groupBy("term", "every").agg(F.sum("n").alias("n"))
    rows = found.collect()
    return {r.term % (1 << 64): r.n for r in rows if not r.every}, sum(r.n for r in rows if r.every)


def weighed_items(items: list[tuple[str, str]], counts: dict[int, int], every: int) -> Items:
    """The words of all items, weighed by the logarithm of their rarity."""
    found = [words(texts, LETTER_OR_DIGIT) for _, texts in text_slices(pa.array([t for _, t in items], pa.large_string()))]
    terms = np.concatenate([np.zeros(0, np.uint64), *(f.hashes for f in found)])
    sizes = np.concatenate([np.zeros(0, np.int64), *(np.diff(f.starts) for f in found)])
    often = np.array([counts.get(t, 0) for t in terms.tolist()], np.float64)
    return Items(terms, np.append(0, np.cumsum(sizes)), np.log((every + 2) / (often + 1)))


def phrases_of(items: list[tuple[str, str]], length: int) -> list[Phrases]:
    """All runs of ``length`` words of each text; a text of fewer words is one phrase."""
    by_length: dict[int, tuple[list[np.ndarray], list[int], list[int]]] = {}
    for first, texts in text_slices(pa.array([t for _, t in items], pa.large_string())):
        found = words(texts, LETTER_OR_DIGIT)
        for i in range(len(texts)):
            own = found.hashes[found.starts[i] : found.starts[i + 1]]
            if len(own):
                rows = np.lib.stride_tricks.sliding_window_view(own, min(length, len(own)))
                terms, numbers, places = by_length.setdefault(rows.shape[1], ([], [], []))
                terms.append(rows)
                numbers += [first + i] * len(rows)
                places += range(len(rows))
    return [Phrases(np.concatenate(terms), np.array(numbers), np.array(places)) for terms, numbers, places in by_length.values()]


def _merged(starts: np.ndarray, ends: np.ndarray) -> list[dict[str, int]]:
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.concatenate([[True], starts[1:] > ends[:-1]])
    last = np.concatenate([np.flatnonzero(new)[1:] - 1, [len(ends) - 1]])
    return [{"start": a, "end": b} for a, b in zip(starts[new].tolist(), ends[last].tolist())]


def _search(items: list[tuple[str, str]], weighed: Items, length: int, every: bool):
    """Search the index for the items' phrases. With ``every``, documents without a match are
    returned too."""
    phrases = phrases_of(items, length)
    short = phrases_of(items, NEAR_WORDS)
    names = [name for name, _ in items]
    sizes = np.diff(weighed.starts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in _read(batch):
                at, end, item = [], [], []
                for group in phrases:
                    starts, numbers = phrase_places(index, group)
                    at.append(starts)
                    end.append(starts + group.terms.shape[1])
                    item.append(group.items[numbers])
                at, end, item = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (at, end, item))
                owner = np.searchsorted(index.starts, at, "right") - 1
                order = np.argsort(owner, kind="stable")
                at, end, item, owner = at[order], end[order], item[order], owner[order]
                hit = np.unique(owner)
                cuts = np.searchsorted(owner, np.append(hit, len(index.ids)))
                near: dict[int, list[dict]] = {}
                for d, k, n, share in zip(*(x.tolist() for x in near_items(index, short, weighed))):
                    if 2 * share >= 1:
                        near.setdefault(d, []).append({"item": names[k], "found": n, "words": int(sizes[k]), "share": share})
                rows = np.arange(len(index.ids)) if every else np.union1d(hit, np.array(list(near), np.int64))
                found = {
                    int(d): ([names[k] for k in np.unique(item[i:j])], _merged(at[i:j] - index.starts[d], end[i:j] - index.starts[d]))
                    for d, i, j in zip(hit, cuts[:-1], cuts[1:])
                }
                none = ([], [])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(index.ids[rows]),
                        pa.array(np.diff(index.starts)[rows]),
                        pa.array([found.get(d, none)[0] for d in rows.tolist()], pa.list_(pa.string())),
                        pa.array(
                            [found.get(d, none)[1] for d in rows.tolist()],
                            pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])),
                        ),
                        pa.array([near.get(d, []) for d in rows.tolist()], _NEAR),
                    ],
                    names=["doc_id", "n_words", "items", "spans", "near"],
                )

    return run


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Find the documents that repeat benchmark texts.

    A match is a run of ``window_words`` consecutive words of an item, or the whole of a shorter
    item. Words are runs of ASCII letters and digits and of characters beyond ASCII, with A-Z as
    a-z. Returns for each ``doc_id`` its ``n_words``, the sorted ``items`` (``item_id`` as strings)
    that it repeats, and the ``spans`` of words inside matches, from ``start`` up to ``end``.
    ``near`` lists the proximity matches, whole copies among them: each ``item`` of whose ``words`` some are
    ``found`` close together in one place, and make up a ``share`` of at least half of its weight.
    Null texts have no words; rows without an id are left out on both sides; rows that share an id
    give one result. Other columns are not read.
    """
    index = build_index(documents)
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where(
        "item_id is not null and text is not null"
    )
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // PHRASE_BLOCK_CHARS + 1
    found = None
    for block in range(blocks):
        rows = items.where(F.expr(f"pmod(xxhash64(item_id, text), {blocks}) = {block}")).collect()
        texts = [(r.item_id, r.text) for r in rows]
        weighed = weighed_items(texts, *word_counts(index, weighed_items(texts, {}, 0).terms))
        part = index.mapInArrow(_search(texts, weighed, window_words, block == 0), _HITS)
        found = part if found is None else found.union(part)
    return found.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.sort_array(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("near")))).alias("near"),
    )


def without_benchmark_texts(documents: DataFrame, benchmark: DataFrame, near_words: int, near_percent: int) -> DataFrame:
    """Drop the documents that repeat a benchmark text, or hold at least ``near_words`` words and
    ``near_percent`` of the weight of one close together.

    Every row is judged by its own text, whatever its ``doc_id``, which may be null or repeated. Rows without
    a text stay.
    """
    rows = documents.select(F.struct("*").alias("document"), F.xxhash64("text").alias("doc_id"))
    nearly = F.exists("near", lambda m: (m["found"] >= near_words) & (m["share"] * 100 >= near_percent))
    found = benchmark_matches(rows.select("doc_id", "document.text"), benchmark)
    hit = found.where((F.size("items") > 0) | nearly).select("doc_id")
    return rows.join(hit, "doc_id", "left_anti").select("document.*")


def document_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in all documents, with the number of words inside them."""
    found = benchmark_matches(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    covered = """aggregate(spans, struct(0L as words, 0L as upto),
        (a, s) -> struct(a.words + greatest(0L, s.end - greatest(s.start, a.upto)) as words,
                         greatest(a.upto, s.end) as upto)).words"""
    return found.select(
        "doc_id",
        "n_words",
        F.expr(covered).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("items") > 0).alias("contaminated"),
    )
