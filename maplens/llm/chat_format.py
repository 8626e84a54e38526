"""Formatting of conversations with any chat template, with a loss mask.

The template is a black box: a function from turns to text.  Each turn's
part of the output is found by rendering the conversation with and without
the turn and comparing the two.  A template that changes earlier output when
a turn is added is noticed, since such a change would spoil the mask.
Conversations are read as sorted streams of turns.  A template sees all turns
so far, unless it is declared to format each turn alone: then even an endless
conversation needs no more memory than CONTEXT_TURNS turns.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import deque
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# (role, text) of each turn, in order.
Turns = list[tuple[str, str]]
Template = Callable[[Turns], str]

# Earlier turns that are rendered along with each new one by templates that format each turn alone.
CONTEXT_TURNS = 32
TRAINED_ROLE = "assistant"

# Strings with a meaning in common chat templates, without their first character.
_CONTROL = r"\|im_start\|>|\|im_end\|>|/?s>|</?SYS>>|/?INST\]"
_START, _END = "<|im_start|>", "<|im_end|>\n"


def escape(text: str) -> str:
    """Break up control strings; ``unescape`` restores the text exactly."""
    return re.sub(rf"([<\[])(\\*)(?={_CONTROL})", r"\1\2\\", text)


def unescape(text: str) -> str:
    return re.sub(rf"([<\[]\\*)\\(?={_CONTROL})", r"\1", text)


def each_turn_alone(template: Template) -> Template:
    """Declare that what ``template`` writes for a turn depends on no other turn."""
    template.each_turn_alone = True
    return template


@each_turn_alone
def marked_turns(turns: Turns) -> str:
    """Default template: role and text of each turn between start and end marks."""
    one_line = lambda role: escape(role).replace("\\", "\\\\").replace("\n", "\\n")
    return "".join(f"{_START}{one_line(role)}\n{escape(text)}{_END}" for role, text in turns)


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of one turn as the default template writes it."""
    head, text = formatted.removeprefix(_START).removesuffix(_END).split("\n", 1)
    role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], head)
    return unescape(role), unescape(text)


def render_turn(template: Template, context: Turns, role: str, text: str) -> tuple[str, int, int, bool]:
    """What the template adds for a turn, where the text lies in it, and whether earlier output stayed."""
    before = template(context) if context else ""
    after = template([*context, (role, text)])
    # Two texts without a common character show where any text starts and ends.
    one, other = (template([*context, (role, probe)]) for probe in ("\ue000", "\ue001"))
    head = len(os.path.commonprefix([one, other]))
    tail = len(os.path.commonprefix([one[::-1], other[::-1]]))
    kept = after.startswith(before)
    start = len(before) if kept else len(os.path.commonprefix([before, after]))
    return after[start:], max(head - start, 0), max(len(after) - tail - start, 0), kept


FORMATTED = "conv_id long, position long, formatted string, text_start long, text_end long, in_loss boolean, history_kept boolean"


def format_conversations(turns: DataFrame, template: Template = marked_turns) -> DataFrame:
    """Format conversations given as rows of ``conv_id``, ``turn``, ``role``, ``text``.

    Returns one row per turn in conversation order within each partition;
    the ``formatted`` parts of a conversation joined give its text.
    ``text_start`` and ``text_end`` bound the turn's own text in its part,
    and ``in_loss`` marks what a model is trained on.  Where
    ``history_kept`` is false the template rewrote earlier turns.

    Each turn is rendered with all turns before it, so time grows with the
    square of a conversation's length, except for templates declared with
    ``each_turn_alone``.

    NULL roles and texts count as empty.  Turns without a number come first;
    equal numbers are ordered by role and text, and repeated rows stay.
    """
    most = CONTEXT_TURNS if getattr(template, "each_turn_alone", False) else None

    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, position, context = object(), 0, deque(maxlen=most)
        for batch in batches:
            rows = []
            for conv, role, text in zip(batch["conv_id"], batch["role"], batch["text"]):
                conv = None if pd.isna(conv) else int(conv)
                if conv != current:
                    current, position = conv, 0
                    context.clear()
                role, text = role or "", text or ""
                part, start, end, kept = render_turn(template, list(context), role, text)
                rows.append((conv, position, part, start, end, role == TRAINED_ROLE, kept))
                context.append((role, text))
                position += 1
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in FORMATTED.split(", ")]).astype({"conv_id": "Int64"})

    ordered = (
        turns.select(F.col("conv_id").cast("long"), "turn", "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", "role", "text")
    )
    return ordered.mapInPandas(render, FORMATTED)


DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read turns and loss mask back from the output.

    One row per conversation: the number of turns, a digest of every role
    and text, the characters and digest of all text under the loss mask, and
    the length of the formatted conversation.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for batch in batches:
            done = []
            for conv, position, part, start, end, in_loss in zip(
                *(batch[c] for c in ("conv_id", "position", "formatted", "text_start", "text_end", "in_loss"))
            ):
                if position == 0:
                    done += [_row(current, state)] if state else []
                    current, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text = read_turn(part)
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                if in_loss:
                    masked = unescape(part[start:end])
                    state[2] += len(masked)
                    state[3].update(masked.encode())
                state[4] += len(part)
            yield _rows(done)
        if state:
            yield _rows([_row(current, state)])

    return format_conversations(turns).mapInPandas(read, DIGESTS)


def _row(conv, state) -> tuple:
    n, turns, chars, loss, formatted = state
    return None if pd.isna(conv) else int(conv), n, turns.hexdigest(), chars, loss.hexdigest(), formatted


def _rows(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=[c.split()[0] for c in DIGESTS.split(", ")]).astype({"conv_id": "Int64"})
