"""Patterns against plain regular expressions, the tagger's gradient, and its finds in held-out texts.

All names, addresses and numbers here are made up."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetpulse.llm import personal as P
from fleetpulse.llm import tagger as T

PLAIN = [
    re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    re.compile(r"[0-9]([\x20-]?[0-9])+"),
    re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
]


def plain_spans(text):
    out = []
    for kind, pattern in enumerate(PLAIN):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            total = sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits)))
            good = [
                True,
                kind == 1 and all(int(p) <= 255 for p in m[0].split(".")),
                13 <= len(digits) <= 19 and total % 10 == 0,
                9 <= len(digits) <= 15,
            ]
            if good[kind]:
                out.append((kind, *m.span()))
    return out


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(["a", "@", ".", "1", "25", "0", "4111", "1111", " ", "-", "+", "(", ")", "é", "b.c", "@x.y"]), max_size=30))
def test_patterns(parts):
    text = "".join(parts)
    assert [tuple(s) for s in P.pattern_spans(text)] == plain_spans(text)


def test_long_runs_take_linear_time():
    assert P.pattern_spans("a" * 300_000 + "1" * 300_000 + "@" + "+(" * 100_000) == []


def test_gradient():
    weights = T.new_weights(3, 1)
    draw = np.random.default_rng(2)
    codes, tags = draw.integers(60, 64, (2, 5)), draw.integers(0, 3, (2, 5))
    _, gradient = T.loss_and_gradient(codes, tags, weights)
    for name, values in weights.items():
        for _ in range(4):
            at = tuple(draw.integers(0, n) for n in values.shape)
            at = (int(codes[0, 0]), *at[1:]) if name == "letters" else at
            kept, change = values[at], []
            for step in (1e-5, -1e-5):
                values[at] = kept + step
                change.append(T.loss_and_gradient(codes, tags, weights)[0])
            values[at] = kept
            assert (change[0] - change[1]) / 2e-5 == pytest.approx(gradient[name][at], abs=1e-6)


def made_up_passages(seed, count):
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice("aeinorst") for _ in range(draw.randint(2, 8)))
    number = lambda n: "".join(draw.choice("0123456789") for _ in range(n))
    finds = [
        lambda: f"{word()}.{number(2)}@{word()}.example.com",
        lambda: ".".join(str(draw.randint(1, 255)) for _ in range(4)),
        lambda: next(n for n in iter(lambda: number(16), None) if P.passes_luhn(n)),
        lambda: f"+1 ({draw.randint(200, 999)}) 555-{number(4)}",
        lambda: f"version {number(1)}.{number(1)}",
        lambda: f"order {number(16)}",
    ]
    return [" ".join([*(word() for _ in range(8)), draw.choice(finds)(), *(word() for _ in range(8))]) for _ in range(count)]


def test_tagger_adds_other_spellings(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(made_up_passages(1, 500))], "doc_id long, text string, spans int")
    weights = P.train_tagger(docs)
    draw, hits, wanted = random.Random(9), 0, 0
    for text in made_up_passages(2, 300):
        for span in P.pattern_spans(text):
            other = P._respelled(span.kind, text[span.start : span.end], draw)
            changed = "word " * 30 + text[: span.start] + other + text[span.end :]
            if P.pattern_spans(changed):
                continue
            wanted += 1
            hits += [(s.kind, changed[s.start : s.end]) for s in P.find_spans([changed], weights)[0][1]] == [(span.kind, other)]
    assert wanted > 60 and hits / wanted > 0.8
    clean = [t for t in made_up_passages(3, 300) if not P.pattern_spans(t)]
    assert sum(bool(every) for _, every in P.find_spans(clean, weights)) <= 0.02 * len(clean)

    rows = [(1, None, 1), (2, "", 1), (None, "a@b.cc x 1.2.3.4", 1), (4, "x " * 50_000 + "+49 30 1234567", 1)]
    odd = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    masked = {r.doc_id: r.text for r in P.mask_documents(odd, weights).collect()}
    assert masked == {1: None, 2: "", None: "<email> x <ip>", 4: "x " * 50_000 + "<phone>"}
    report = {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone, r.spans) for r in P.report_spans(odd, weights).collect()}
    assert report[None] == (1, 1, 0, 0, "email:0:6,ip:9:16") and report[1] == report[2] == (0, 0, 0, 0, "")


def test_long_finds_are_whole_wherever_they_stand(monkeypatch):
    def decode(codes, weights):
        inside = codes != ord(" ")
        starts = inside & ~np.pad(inside, ((0, 0), (1, 0)))[:, :-1]
        return np.where(starts, 1, np.where(inside, 2, 0))

    monkeypatch.setattr(P.tagger, "character_codes", lambda text: np.array([ord(c) for c in text]))
    monkeypatch.setattr(P.tagger, "decode", decode)
    for size in (30, 105, 700):
        find = "me@" + "x" * size + ".example"  # made up
        for before in range(0, 140, 3):
            text = " " * before + find + " and more"
            assert P.tagged_spans([text], {"any": 0}) == [[P.Span(0, before, before + len(find))]]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert P.train_tagger(docs) is None
    assert P.report_spans(docs.limit(0), None).count() == 0
