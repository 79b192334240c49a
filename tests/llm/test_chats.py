"""Folding event logs, and exact round trips of rendered conversations."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetpulse.llm import chats as C

EVENTS = "conv_id long, seq long, message long, event string, role string, text string"


def test_fold(spark):
    # A made-up log: a retried answer, an edit, an event delivered twice, nulls.
    log = [
        (1, 1, 0, "start", "user", "Hi"),
        (1, 9, 0, "edit", None, "Hello"),
        (1, 2, 1, "start", "assistant", None),
        (1, 4, 1, "delta", "assistant", "wrong"),
        (1, 5, 1, "regenerate", None, None),
        (1, 7, 1, "delta", None, "er"),
        (1, 6, 1, "delta", None, "Eith"),
        (1, 6, 1, "delta", None, "Eith"),
        (None, 1, None, "delta", None, "lost"),
    ]
    rows = C.final_messages(spark.createDataFrame(log, EVENTS)).orderBy("conv_id", "place").collect()
    assert [(r.conv_id, r.role, r.text) for r in rows] == [(None, "", "lost"), (1, "user", "Hello"), (1, "assistant", "Either")]


def test_loss_spans(spark):
    log = [(1, 1, 1, "start", "user", "a<s>\U0001f600"), (1, 2, 2, "start", "assistant", "é[INST]\\e"), (1, 3, 3, "start", "assistant", "")]
    row = C.format_chats(spark.createDataFrame(log, EVENTS)).first()
    assert row.formatted == "[INST]user\na<\\es>\U0001f600[/INST]<s>é[\\eINST]\\\\e</s><s></s>"
    assert [row.formatted[s.start : s.end] for s in row.loss_spans] == ["é[\\eINST]\\\\e", ""]


PARTS = st.lists(st.sampled_from(["<s>", "</s>", "[INST]", "[/INST]", "\\", "\\e", "\\n", "\n", "e", "n", "<", "[", "/", "é", "\U0001f600", " "]), max_size=8).map("".join)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.one_of(st.just("assistant"), PARTS), PARTS), min_size=30, max_size=80))
def test_turns_round_trip(spark, turns):
    log = [(i // 4, i, i, "start", role, text) for i, (role, text) in enumerate(turns)]
    rendered = C.format_chats(spark.createDataFrame(log, EVENTS)).select("conv_id", C.read_turns(F.col("formatted")).alias("turns"))
    found = [(t.role, t.text) for r in sorted(rendered.collect()) for t in r.turns]
    assert found == turns


def test_empty_log(spark):
    assert C.chat_digests(C.format_chats(spark.createDataFrame([], EVENTS))).count() == 0
