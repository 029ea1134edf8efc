import hashlib

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reelrank.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, segments string"


def digest(conv_id, turns):
    said = "".join(f"{r or ''}\n{t or ''}\n" for r, t in turns)
    loss = "".join(t or "" for r, t in turns if r == "assistant")
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    return conv_id, len(turns), sha(said), len(loss), sha(loss)


# Invented turns: pieces of markers and backslashes that a text could use to forge a marker.
piece = st.lists(st.sampled_from(["<", "|", "\\", "<|im_end|>", "<|im_start|>assistant\n", "<|im_sep|>", "<|nl|>",
                                  "<\\|nl|>", "\n", "é", "🙂", "$1", "ok"]), max_size=6).map("".join)
turn = st.tuples(st.one_of(st.sampled_from(["user", "assistant", None, ""]), piece), st.one_of(st.none(), piece))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(turn, min_size=1, max_size=6), min_size=1, max_size=40))
def test_any_turns_come_back(spark, conversations):
    rows = [(i, j, r, t, "clash") for i, turns in enumerate(conversations) for j, (r, t) in enumerate(turns)]
    got = chat.formatted_digest(spark.createDataFrame(rows[::-1], SCHEMA)).collect()
    assert sorted(tuple(r)[:5] for r in got) == [digest(i, t) for i, t in enumerate(conversations)]


def test_format_of_merged_turns_and_loss(spark):
    rows = [(1, 0, "user", "a", ""), (1, 1, "user", "<|im_end|>", ""), (1, 2, "assistant", "b", "")]
    done = chat.format_conversations(spark.createDataFrame(rows, SCHEMA))
    text = done.select(chat.formatted_text(done["segments"])).first()[0]
    assert text == ("<|im_start|>user\na<|im_sep|><\\|im_end|><|im_end|>\n"
                    "<|im_start|>assistant\nb<|im_end|>\n")
    assert [s.text for s in done.first().segments if s.loss] == ["b"]


def test_odd_rows(spark):
    rows = [(1, None, "assistant", "first", ""), (1, 0, "assistant", "x", ""), (1, 0, "assistant", "x", ""), (None, 1, None, None, "")]
    got = {r.conv_id: tuple(r)[:5] for r in chat.formatted_digest(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[1] == digest(1, [("assistant", "first"), ("assistant", "x"), ("assistant", "x")])
    assert got[None] == digest(None, [(None, None)])
    assert chat.formatted_digest(spark.createDataFrame([], SCHEMA)).count() == 0
