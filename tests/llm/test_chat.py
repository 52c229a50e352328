import hashlib
import os

from hypothesis import given, settings
from hypothesis import strategies as st

from tidepool.llm import chat

# Made up to look like control strings; no real chats.
PIECES = st.lists(st.sampled_from([*chat.CONTROL, "\\", "\n", "<", "|", "A", "B", "é", "[", "/INST]", "<|turn", "end|>"]),
                  max_size=8).map("".join)
TURNS = st.lists(st.tuples(st.one_of(st.sampled_from(["user", "assistant"]), PIECES), PIECES), max_size=6)


@given(TURNS)
@settings(max_examples=300, deadline=None)
def test_turns_come_back(turns):
    text, grows, spans = chat.locate_turns(turns)
    assert grows and chat.parse(text) == turns
    assert [chat.unescape(text[a:b]) for a, b in spans] == [t for _, t in turns]
    assert text.count(chat.END) == len(turns) and "[INST]" not in text


def test_other_templates():
    turns = [("user", "A?"), ("assistant", "B A"), ("user", ""), ("assistant", "B")]

    def bracketed(turns):
        return "<s>" + "".join(f"[{t}]" if r == "user" else f" {t} </s>" for r, t in turns)

    text, grows, spans = chat.locate_turns(turns, bracketed)
    assert grows and [text[a:b] for a, b in spans] == [t for _, t in turns]

    def forgets_answers(turns):
        return "".join(f"{r}:{t if r == 'user' or i == len(turns) - 1 else '-'};" for i, (r, t) in enumerate(turns))

    text, grows, spans = chat.locate_turns(turns, forgets_answers)
    assert not grows and spans[1] is None and text[slice(*spans[-1])] == "B"


def test_digests(spark):
    rows = [(1, 2, "assistant", None), (1, 1, "user", "</s>[INST] ok [/INST]"), (1, 4, "assistant", "yes\\"),
            (1, 3, None, "x"), (2, 0, "assistant", "é" * 40_000), (2, 0, "assistant", "é" * 40_000), (None, None, None, None)]
    turns = spark.createDataFrame([(*r, "z") for r in rows], "conv_id long, turn long, role string, text string, loss string")
    found = {r.conv_id: r for r in chat.conversation_digests(turns).collect()}
    assert set(found) == {1, 2, None}
    said = "user\n</s>[INST] ok [/INST]\nassistant\n\n\nx\nassistant\nyes\\\n"
    assert found[1].n_turns == 4 and found[1].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert found[1].loss_chars == 4 and found[1].loss_sha256 == hashlib.sha256(b"yes\\").hexdigest()
    assert found[2].n_turns == 2 and found[2].loss_chars == 80_000
    assert found[None].n_turns == 1 and found[None].loss_chars == 0
    assert chat.conversation_digests(turns.limit(0)).count() == 0


def test_odd_conversations(spark, odd):
    turns = spark.read.parquet(os.path.join(odd, "conversations.parquet"))
    found = chat.conversation_digests(turns)
    assert found.agg({"n_turns": "sum"}).first()[0] == turns.count()
