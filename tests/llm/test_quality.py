"""Quality measures against a plain computation, and template lines on a small made-up site."""

import random
import re

from fleetpulse.llm import quality as Q


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    inside = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(8)}
    failed = len(words) < 20 or 100 * len(inside) > 30 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside), failed


def made_up_texts(seed=11):
    rnd = random.Random(seed)
    word = lambda: rnd.choice(["a", "the", "#x", "é\U0001f600", "<b>", "of", "x\xa0y", "A"]) + rnd.choice(["", "", "1", "q"])
    texts = [None, "", " ", "\n\n", "\x0b a \x0c\r\n b", "a " * 8, "a " * 9, "a " * 7]
    for _ in range(60):
        parts = [word() for _ in range(rnd.randint(0, 90))]
        if parts and rnd.random() < 0.6:
            start = rnd.randrange(len(parts))
            parts += parts[start : start + rnd.randint(7, 20)]
        texts.append("".join(p + rnd.choice([" ", " ", "\n", " \n", "\t"]) for p in parts))
    return texts + [" ".join(str(i % 5000) for i in range(20000))]


def test_measures(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, None if i % 5 else "s", i) for i, t in enumerate(texts)], "doc_id long, text string, source string, kept int")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    found = {r[0]: tuple(r[1:]) for r in Q.quality_report(docs).select("document.doc_id", *names).collect()}
    for i, text in enumerate(texts[:-1]):
        assert found[i] == measures(text), repr(text)
    assert found[len(texts) - 1][4] == 20000


def test_template_lines_go_and_depleted_documents_are_rejected(spark):
    rnd = random.Random(1)
    prose = lambda n: " ".join("".join(rnd.choice("abcdefgh") for _ in range(6)) for _ in range(n))
    menu = "Home | News | Page 7 | About us and all of our many other sites | " + prose(12)
    rows = [(i, "one", f"{menu.replace('7', str(i))}\n{prose(40)}") for i in range(40)]
    rows += [(100, "one", f"{menu}\n{menu.upper()}\nall new"), (101, "two", f"{menu}\n{menu.upper()}\nall new")]
    copy = "\n".join(prose(15) for _ in range(4))
    rows += [(i, "one", copy) for i in range(200, 260)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    kept = {r.doc_id: r.text for r in Q.good_documents(docs).collect()}
    assert set(kept) == {r[0] for r in rows} - {100, 101} | ({101} if not measures(rows[41][2])[5] else set())
    assert kept[3] == rows[3][2].split("\n")[1]
    assert kept[200] == copy


def test_copies_do_not_hide_template_lines(spark):
    rnd = random.Random(5)
    prose = lambda n: " ".join("".join(rnd.choice("abcdefgh") for _ in range(6)) for _ in range(n))
    menu, copy = prose(12), prose(40)
    rows = [(i, "one", f"{menu}\n{prose(40)}") for i in range(40)] + [(i, "one", copy) for i in range(100, 5100)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    kept = {r.doc_id: r.text for r in Q.good_documents(docs).collect()}
    assert kept == {i: text.removeprefix(menu + "\n") for i, _, text in rows}


def test_long_notices_go_and_near_copies_stay(spark):
    rnd = random.Random(6)
    prose = lambda n: " ".join("".join(rnd.choice("abcdefgh") for _ in range(6)) for _ in range(n))
    notice, article = prose(45), [prose(12) for _ in range(10)]
    rows = [(i, "one", f"{prose(60)}\n{notice}") for i in range(40)]
    for i in range(100, 160):
        changed = rnd.randrange(10)
        rows.append((i, "one", "\n".join(prose(12) if k == changed else line for k, line in enumerate(article))))
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    kept = {r.doc_id: r.text for r in Q.good_documents(docs).collect()}
    assert kept == {i: text.removesuffix("\n" + notice) for i, _, text in rows}


def test_sites_made_of_template_pages(spark):
    rnd = random.Random(7)
    prose = lambda n: " ".join("".join(rnd.choice("abcdefgh") for _ in range(6)) for _ in range(n))
    menu = "\n".join(prose(10) for _ in range(6))
    rows = [(i, "one", f"{menu}\n{prose(6)}") for i in range(500)]
    rows += [(i, "one", f"{menu}\n{prose(200)}") for i in range(500, 510)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    kept = {r.doc_id: r.text for r in Q.good_documents(docs).collect()}
    assert kept == {i: text.removeprefix(menu + "\n") for i, _, text in rows[500:]}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert Q.quality_report(docs).count() == 0 and Q.good_documents(docs).columns == docs.columns
