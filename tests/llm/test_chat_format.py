import hashlib
import os
import random
from collections import defaultdict

from maplens.llm.chat_format import conversation_digests, escape, format_conversations, read_turn, render_turn, unescape

# All turns in this file are made up for the tests.
CONTROL = ["<|im_start|>", "<|im_end|>\n", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<\\s>", "[\\\\INST]", "\\", "<", "[", "a"]


def _expected(turns):
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    convs = defaultdict(list)
    for conv, turn, role, text in turns:
        convs[conv].append((-1 if turn is None else turn, role or "", text or ""))
    return {
        (c, len(t), sha("".join(f"{r}\n{x}\n" for _, r, x in sorted(t))),
         sum(len(x) for _, r, x in t if r == "assistant"), sha("".join(x for _, r, x in sorted(t) if r == "assistant")))
        for c, t in convs.items()
    }


def test_escaping_is_reversible_and_leaves_no_control_string():
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choice(CONTROL) for _ in range(rng.randrange(8)))
        safe = escape(text)
        assert unescape(safe) == text
        assert not any(c in safe for c in ("<|im_start|>", "<|im_end|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>"))


def test_digests_of_odd_conversations(spark):
    rng = random.Random(2)
    some_text = lambda: "".join(rng.choice(CONTROL) for _ in range(5))
    turns = [(c, t, rng.choice(["user", "assistant"]), some_text()) for c in range(30) for t in range(c % 6 + 1)]
    turns += [(50, 0, None, None), (50, 1, "assistant", None), (50, 1, "assistant", None), (51, None, "ro\\le\nx", "z"), (51, 1, "assistant", "y" * 200_000)]
    turns += [(60, t, "assistant" if t % 2 else "user", f"turn {t}") for t in range(300)]
    rows = conversation_digests(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert {tuple(r)[:5] for r in rows} == _expected(turns)


def test_conversations_table(spark, data_dir):
    table = spark.read.parquet(os.path.join(data_dir, "odd", "conversations.parquet"))
    turns = [tuple(r) for r in table.select("conv_id", "turn", "role", "text").collect()]
    assert {tuple(r)[:5] for r in conversation_digests(table).collect()} == _expected(turns)
    assert conversation_digests(table.limit(0)).collect() == []


def test_black_box_templates(spark):
    first_marked = lambda turns: "<s>" + "".join(f"[INST] {t} [/INST]" if r == "user" else f" {t}</s>" for r, t in turns)
    part, start, end, kept = render_turn(first_marked, [("user", "hi")], "assistant", "</s there")
    assert (part[start:end], part, kept) == ("</s there", " </s there</s>", True)
    part, start, end, kept = render_turn(first_marked, [], "user", "hi")
    assert (part[start:end], part, kept) == ("hi", "<s>[INST] hi [/INST]", True)
    # This template shortens every turn but the last.
    forgetful = lambda turns: "".join(t[:1] for _, t in turns[:-1]) + turns[-1][1]
    turns = spark.createDataFrame([(1, 0, "user", "long"), (1, 1, "user", "last")], "conv_id long, turn long, role string, text string")
    assert [r.history_kept for r in format_conversations(turns, forgetful).collect()] == [True, False]


def test_templates_see_all_turns_before(spark):
    turns = [("system" if i == 0 else "user" if i % 2 else "assistant", f"text {i}") for i in range(50)]
    table = spark.createDataFrame([(1, i, *t) for i, t in enumerate(turns)], "conv_id long, turn long, role string, text string")

    def reminding(turns):
        assert turns[0][0] == "system"
        return "".join(f"({turns[0][1]}) {t}\n" for _, t in turns)

    rows = format_conversations(table, reminding).collect()
    assert "".join(r.formatted for r in sorted(rows, key=lambda r: r.position)) == reminding(turns)
    assert all(r.history_kept for r in rows)
    # This template drops the opening turn once there are more than 40.
    rows = format_conversations(table, lambda turns: "".join(f"{t}\n" for _, t in turns[len(turns) > 40 :])).collect()
    assert [r.position for r in rows if not r.history_kept] == [40]


def test_read_turn_restores_the_role():
    assert read_turn("<|im_start|>a\\\\b\\nc\ntext\nmore<|im_end|>\n") == ("a\\b\nc", "text\nmore")
