"""Chat formatting: conversations rendered by a compiled template, with the text to be learnt marked.

Turns are brought together by conversation and sorted, then rendered as a stream: a task holds one
turn at a time, however long the conversation. Control strings inside texts are escaped with a
backslash after their first character, and backslashes are doubled, so turns can be read back exactly.

Turns go by turn number, then role and text where that is tied. Null texts and roles count as empty.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from .templates import compile_template

CONTROLS = ["<s>", "</s>", "[INST]", "[/INST]", "[ROLE]", "[TEXT]", "[/ROLE]"]
CONTROL = re.compile("|".join(map(re.escape, CONTROLS)))
TEMPLATE = ("<s>{% for turn in turns %}"
            "{% if turn.role == 'user' %}[INST] {{ turn.text | escape }} [/INST]"
            "{% elif turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}</s>"
            "{% else %}[ROLE] {{ turn.role | escape }} [TEXT] {{ turn.text | escape }} [/ROLE]{% endif %}"
            "{% endfor %}")
TURN = re.compile(r"\[INST\] (.*?) \[/INST\]|\[ROLE\] (.*?) \[TEXT\] (.*?) \[/ROLE\]|(.*?)</s>", re.S)
CLOSING = ("[/INST]", "[/ROLE]", "</s>")
BATCH_CHARS = 1 << 20


def escape(text: str) -> str:
    """Break up control strings so that none can be taken for a mark; ``unescape`` restores the text."""
    return CONTROL.sub(lambda m: m[0][0] + "\\" + m[0][1:], text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(.?)", r"\1", text, flags=re.S)


FILTERS = {"escape": escape, "trim": str.strip, "upper": str.upper, "lower": str.lower}


def rows_of(batches) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def batched(rows: Iterator[tuple], schema: pa.Schema, text_at: int | None = None) -> Iterator[pa.RecordBatch]:
    """Gather rows into batches of bounded size."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 64 + (len(row[text_at]) if text_at is not None else 0)
        if size > BATCH_CHARS:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def formatted(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """Render ``turns`` (conv_id, turn, role, text) as pieces in order: conv_id, piece, text, generated.
    The text of a conversation is its pieces put together; ``generated`` marks what a model learns to say."""
    schema = pa.schema([("conv_id", pa.int64()), ("piece", pa.int64()), ("text", pa.string()), ("generated", pa.bool_())])

    def run(batches):
        render = compile_template(template, FILTERS)
        conversations = groupby(rows_of(batches), itemgetter(0))
        pieces = ((conv, i, text, generated) for conv, own in conversations for i, (text, generated) in enumerate(
            render({"turns": ({"role": role or "", "text": text or ""} for _, _, role, text in own)})))
        yield from batched(pieces, schema, 2)

    ordered = turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(run, "conv_id long, piece long, text string, generated boolean")


def turns_of(pieces: Iterator[str]) -> Iterator[tuple[str, str]]:
    """Read (role, text) back from a text in the form of ``TEMPLATE``, given in pieces."""
    held = ""
    for i, piece in enumerate(pieces):
        held += piece.removeprefix("<s>") if i == 0 else piece
        if held.endswith(CLOSING):
            at = 0
            while at < len(held) and (m := TURN.match(held, at)):
                user, role, other, assistant = m.groups()
                yield (("user", unescape(user)) if user is not None else
                       ("assistant", unescape(assistant)) if assistant is not None else (unescape(role), unescape(other)))
                at = m.end()
            held = held[at:]
    if held:
        raise ValueError("the text ends inside a turn")


def summaries(pieces: DataFrame) -> DataFrame:
    """Read formatted conversations back, as ``formatted`` returns them: per conversation the number of turns,
    digests of the turns and of the text to be learnt, and the lengths of that text and of the whole."""
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def summary(conv, own):
        turns, loss = hashlib.sha256(), hashlib.sha256()
        n = chars = learnt = 0

        def watched():
            nonlocal chars, learnt
            for _, _, text, generated in own:
                chars += len(text)
                if generated:
                    plain = unescape(text)
                    learnt += len(plain)
                    loss.update(plain.encode())
                yield text

        for role, text in turns_of(watched()):
            n += 1
            turns.update(f"{role}\n{text}\n".encode())
        return conv, n, turns.hexdigest(), learnt, loss.hexdigest(), chars

    def run(batches):
        yield from batched((summary(conv, own) for conv, own in groupby(rows_of(batches), itemgetter(0))), schema)

    return pieces.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
