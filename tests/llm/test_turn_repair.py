"""Repairs against a plain search over all edits.  All turns are made up for the tests."""

import hashlib
import random
import re

from maplens.llm import turn_repair

SOUND = re.compile(r"(s?(ua)+)?")
CHOICES = ["Hello.", "Hello.", "Why?", "It ends with", "", " \n", "漢字。", "Done!  "]


def fault(role, text, earlier):
    said = text.strip(" \t\n\x0b\x0c\r")
    if not said:
        return "blank"
    if (role, text) in earlier:
        return "duplicate"
    return None if said[-1] in ".!?" else "truncated"


def cheapest(turns):
    """(cost, edits, repaired turns) by trying every edit of every turn."""
    faults = [fault(r, t, turns[:i]) for i, (r, t) in enumerate(turns)]
    best = [(4 * len(turns), "D" * len(turns), [])]

    def search(i, cost, edits, kept):
        if cost > best[0][0]:
            return
        if i == len(turns) and SOUND.fullmatch("".join(r[:1] or "?" for r, _ in kept)):
            best[0] = min(best[0], (cost, edits, kept))
        for role in ("user", "assistant"):
            search(i, cost + 3, edits + "I", [*kept, (role, "")])
        if i == len(turns):
            return
        role, text = turns[i]
        search(i + 1, cost + 4, edits + "D", kept)
        if faults[i] not in ("blank", "duplicate"):
            extra = 3 * (faults[i] == "truncated")
            search(i + 1, cost + extra, edits + "K", [*kept, (role, text)])
            for other in ("user", "assistant"):
                search(i + 1, cost + extra + 3, edits + "R", [*kept, (other, text)])

    search(0, 0, "", [])
    return best[0]


def conversations(n, longest, seed):
    rng = random.Random(seed)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    return [[(rng.choice(roles), rng.choice(CHOICES)) for _ in range(rng.randint(1, longest))] for _ in range(n)]


def repaired(turns):
    current = turn_repair.Conversation(1)
    rows = [row for i, turn in enumerate(turns) for row in current.read(i, *turn)] + current.end()
    kept = [(r[4], r[5]) for r in rows if r[2] != "D"]
    return sum(r[8] for r in rows), "".join(r[2] for r in rows), kept


def test_equals_a_search_over_all_edits():
    for turns in conversations(250, 4, 1):
        assert repaired(turns) == cheapest(turns), turns


def test_turns_that_leave_early_are_the_same(monkeypatch):
    cases = conversations(200, 40, 2)
    whole = [repaired(turns) for turns in cases]
    monkeypatch.setattr(turn_repair, "WAITING", 2)
    assert [repaired(turns) for turns in cases] == whole


def test_long_conversations_do_not_wait():
    current = turn_repair.Conversation(1)
    most = 0
    for i in range(20_000):
        current.read(i, "user" if i % 7 < 4 else "assistant", f"Line {i}.")
        most = max(most, len(current.waiting))
    assert most <= 2 * turn_repair.WAITING
    current.end()


def test_summaries(spark):
    rows = [
        (1, 0, "user", "Hi.", 5), (1, 1, "assistant", "Hello.", 5),
        (2, 3, "user", "Hi.", 5), (2, 3, "user", "Hi.", 5), (2, 7, "assistant", "And then", 5),
        (3, None, None, None, 5), (3, None, "tool", "x", 5),
        (4, None, "system", "Be kind.", 5), (4, 2, "user", "a" * 2_000_000 + ".", 5),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost long")
    got = {r.conv_id: tuple(r)[1:] for r in turn_repair.repair_summaries(turns).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert got[1] == (0, 0, 0, 0, 0, 0, "KK", sha("user:Hi.\nassistant:Hello."))
    assert got[2] == (3, 0, 1, 1, 1, 7, "KDK", sha("user:Hi.\nassistant:And then"))
    assert got[3] == (0, 1, 0, 1, 1, 8, "DD", sha(""))
    assert got[4] == (0, 0, 0, 0, 0, 3, "KKI", sha("system:Be kind.\nuser:" + "a" * 2_000_000 + ".\nassistant:"))
    assert turn_repair.repair_summaries(turns.limit(0)).collect() == []
