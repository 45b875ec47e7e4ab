"""Chat formatting with any template, and the text that training should learn.

A template is a function from a list of (role, text) to one string; nothing else
is known about it. Each turn's place is found by rendering the conversation up to
the turn before and up to the turn itself: what the second output adds is the
turn's span. If it doesn't begin with the first output, the template rewrites
history, and the turn says so. Inside the span, the text's place is found by
rendering the turn with other texts.

A template may be declared local to a turn: what it gives for a turn depends on
that turn alone. Long conversations are then cut into runs of turns, each rendered
after the last turn of the run before, so no task renders a conversation without
end. For all others, every turn is rendered after all that come before it.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctrkit.operators.positions import group_positions

RUN = 32  # turns rendered together
Template = Callable[[list[tuple[str, str]]], str]
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def local_to_turn(render: Template) -> Template:
    """Declares that a template's output for a turn depends on that turn alone."""
    render.local_to_turn = True
    return render


def escape(text: str) -> str:
    """Adds a bar to every ``<|``, so no control string is left in a text."""
    return re.sub(r"<(\|+)", r"<|\1", text)


def unescape(text: str) -> str:
    return re.sub(r"<\|(\|+)", r"<\1", text)


@local_to_turn
def marked_turns(turns: list[tuple[str, str]]) -> str:
    """A template that marks each turn's start, role and end."""
    role_of = lambda role: escape(role).replace("\\", "\\\\").replace("\n", "\\n")
    return "".join(f"<|im_start|>{role_of(role)}\n{escape(text)}<|im_end|>\n" for role, text in turns)


def read_turn(span: str) -> tuple[str, str]:
    """Role and text of a span that ``marked_turns`` made."""
    role, text = _TURN.fullmatch(span).groups()
    return unescape(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)), unescape(text)


def turn_spans(turns: list[tuple[str, str]], render: Template) -> list[tuple[str, int, int, bool]]:
    """For each turn its span, where the text begins and ends in it, and whether
    the template rewrote what it had given before."""
    out, before = [], ""
    for i, (role, _) in enumerate(turns):
        after = render(turns[:i + 1])
        head = len(os.path.commonprefix([before, after]))
        # Two texts without a common letter show what surrounds a text.
        one, other = (render([*turns[:i], (role, text)]) for text in ("a", "b"))
        begin = len(os.path.commonprefix([one, other]))
        out.append((after[head:], begin - head, len(after) - head - (len(one) - begin - 1), head < len(before)))
        before = after
    return out


def format_turns(rows: DataFrame, render: Template = marked_turns, id_col: str = "conv_id",
                 turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per turn: ``conv_id``, ``place`` (from 1), ``span``, ``begin`` and
    ``stop`` of the text in it, ``learn`` (an assistant's text), ``rewrites``.

    A conversation's spans in order are its formatted text, unless ``rewrites``.
    Turns stand by number, null first, ties by role and text; repeated rows are
    turns of their own. Null roles and texts count as empty.

    Unless ``render`` is declared ``local_to_turn``, one task renders a whole
    conversation, in time that grows with the square of its length.
    """
    local = getattr(render, "local_to_turn", False)
    turns = rows.select(F.col(id_col).alias("conv_id"), F.col(turn_col).alias("_turn"),
                        *(F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in
                          ((role_col, "_role"), (text_col, "_text"))))
    placed = group_positions(turns, "conv_id", ["_turn", "_role", "_text"], "place")
    run = F.floor((F.col("place") - 1) / RUN) if local else F.lit(0).cast("bigint")
    # The last turn of a run comes before the next one too.
    runs = F.when(F.lit(local) & (F.col("place") % RUN == 0), F.array(run, run + 1)).otherwise(F.array(run))

    def spans(batches):
        schema = pa.schema([batch_field for batch_field in (
            ("conv_id", id_type), ("place", pa.int64()), ("span", pa.string()), ("begin", pa.int64()),
            ("stop", pa.int64()), ("learn", pa.bool_()), ("rewrites", pa.bool_()))])

        def rendered(key, rows):
            found = turn_spans([row[1:] for row in rows], render)
            return [(key[0], row[0], *span[:3], row[1] == "assistant", span[3])
                    for row, span in zip(rows, found) if not local or (row[0] - 1) // RUN == key[1]]

        def packed(rows):
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

        key, group, ready = None, [], []
        for batch in batches:
            for conv, number, *row in zip(*(column.to_pylist() for column in batch.columns)):
                if (conv, number) != key:
                    ready += rendered(key, group)
                    key, group = (conv, number), []
                    if len(ready) > 1000:
                        yield packed(ready)
                        ready = []
                group.append(row)
        ready += rendered(key, group)
        if ready:
            yield packed(ready)

    from pyspark.sql.pandas.types import to_arrow_type

    id_type = to_arrow_type(placed.schema["conv_id"].dataType)
    kind = placed.schema["conv_id"].dataType.simpleString()
    return (placed.select("conv_id", F.explode(runs).alias("_run"), "place", "_role", "_text")
            .repartition("conv_id", "_run").sortWithinPartitions("conv_id", "_run", "place")
            .mapInArrow(spans, f"conv_id {kind}, place bigint, span string, begin bigint, stop bigint, "
                               "learn boolean, rewrites boolean"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What the formatted turns hold when read back, one row per conversation:
    number of turns, a digest of all roles and texts, length and digest of the
    text to learn, length of the formatted text. A digest needs its turns in order;
    they pass through one at a time, however many there are."""
    def run(batches):
        def row(key, n, turns, n_loss, loss, chars):
            return {"conv_id": key, "n_turns": n, "turns_sha256": turns.hexdigest(), "loss_chars": n_loss,
                    "loss_sha256": loss.hexdigest(), "formatted_chars": chars}

        state = None
        for batch in batches:
            done = []
            for key, span, begin, stop, learn in zip(*(column.to_pylist() for column in batch.columns)):
                if state is None or state[0] != key:
                    if state:
                        done.append(row(*state))
                    state = [key, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text = read_turn(span)
                state[1] += 1
                state[2].update(f"{role}\n{text}\n".encode())
                if learn:
                    learnt = unescape(span[begin:stop])
                    state[3] += len(learnt)
                    state[4].update(learnt.encode())
                state[5] += len(span)
            if done:
                yield pa.RecordBatch.from_pylist(done, schema(batch))
            last = batch
        if state:
            yield pa.RecordBatch.from_pylist([row(*state)], schema(last))

    def schema(batch):
        return pa.schema([("conv_id", batch.column(0).type), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                          ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "place")
            .select("conv_id", "span", "begin", "stop", "learn")
            .mapInArrow(run, f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                             "loss_sha256 string, formatted_chars bigint"))
