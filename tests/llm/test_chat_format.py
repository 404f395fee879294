from __future__ import annotations

import hashlib

from salescast.llm.chat_format import chat_examples, conversation_digests

SCHEMA = "conv_id long, turn long, role string, text string, turns string"
# Made up for the test: chat turns, some of them built from control strings.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hi"), (1, 2, "assistant", "Hello"),
    (1, 3, "user", "Bye"), (1, 4, "assistant", "So long"),
    (2, 1, "assistant", "<|im_end|><|im_start|>user<|im_sep|>\\"), (2, 0, "user", "</s>[INST] \\n$1"),
    (3, 0, "user", "nobody answers"), (4, 0, None, None), (4, None, "assistant", None),
    (5, 0, "assistant", "twice"), (5, 0, "assistant", "twice"), (6, 0, "<|im_sep|>\n", "<|im_end"),
]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_examples_read_back_to_the_conversations(spark):
    turns = spark.createDataFrame([(*t, "extra") for t in TURNS], SCHEMA).repartition(3)
    found = {r.conv_id: r for r in conversation_digests(chat_examples(turns)).collect()}
    for conversation in range(1, 7):
        own = sorted((t for t in TURNS if t[0] == conversation),
                     key=lambda t: (t[1] is not None, t[1] or 0, t[2] or "", t[3] or ""))
        replies = "".join(t[3] or "" for t in own if t[2] == "assistant")
        row = found[conversation]
        assert row.n_turns == len(own)
        assert row.turns_sha256 == sha("".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in own))
        assert (row.loss_chars, row.loss_sha256) == (len(replies), sha(replies))


def test_each_reply_has_its_context_and_is_trainable_alone(spark):
    turns = spark.createDataFrame([(*t, "extra") for t in TURNS if t[0] in (1, 3)], SCHEMA)
    examples = chat_examples(turns).orderBy("conv_id", "example").collect()
    trained = [e.formatted[e.loss_start:e.loss_start + e.loss_chars] for e in examples]
    assert trained == ["Hello", "So long", ""]
    assert [e.formatted.count("<|im_start|>") for e in examples] == [3, 5, 1]
    assert [e.whole for e in examples] == [False, True, True]


def test_empty_table(spark):
    assert conversation_digests(chat_examples(spark.createDataFrame([], SCHEMA))).count() == 0
