"""Conversations as training text, with a mask over what the assistant says.

A template is a black box: a function from a list of (role, text) turns to one
string.  Successive prefixes of a conversation are rendered, and each output is
compared with the one before it: what was added is the new turn's span.  Two
probe texts in place of the turn's own show where in the span the text lies.  A
template whose later outputs change earlier ones is detected this way, and then
only the last turn's text is placed.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|turn|>", "<|end|>"
#: Strings that this template or other common ones give a meaning to.
CONTROL = (START, END, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>",
           "<|system|>", "<|user|>", "<|assistant|>", "<|endoftext|>")

_ESCAPED = re.compile(r"\\|" + "|".join(map(re.escape, CONTROL)))
_TURN = re.compile(re.escape(START) + r"((?:[^\\\n]|\\.)*)\n(.*?)" + re.escape(END) + "\n", re.DOTALL)

Turns = Sequence[tuple[str, str]]
RESULT = ("formatted string, append_only boolean, turns array<struct<role: string, start: bigint, stop: bigint>>, "
          "loss array<struct<start: bigint, stop: bigint>>")


def escape(text: str) -> str:
    """Put a backslash inside every control string and before every backslash."""
    return _ESCAPED.sub(lambda m: "\\\\" if m[0] == "\\" else m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def render(turns: Turns) -> str:
    """The default template: a marked header line with the role, the text and an end mark for each turn."""
    return "".join(f"{START}{escape(role).replace(chr(10), chr(92) + chr(10))}\n{escape(text)}{END}\n"
                   for role, text in turns)


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns that :func:`render` was given."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def _first_difference(a: str, b: str) -> int:
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


def locate_turns(turns: Turns, template: Callable[[Turns], str] = render
                 ) -> tuple[str, bool, list[tuple[int, int] | None]]:
    """Render ``turns`` and find each text: the output, whether it only ever grew, and text spans.

    A span is None where a later turn changed what the template had written.
    """
    before, spans, grows = template(turns[:0]), [], True
    for k, (role, _) in enumerate(turns):
        now = template(turns[:k + 1])
        if not now.startswith(before):
            grows, spans = False, [None] * k
        short, other = (template([*turns[:k], (role, probe)]) for probe in "AB")
        start = _first_difference(short, other)
        spans.append((start, start + len(now) - len(short) + 1))
        before = now
    return before, grows, spans


def format_conversations(turns: DataFrame, template: Callable[[Turns], str] = render,
                         learn_from: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: the formatted text, its turns' text spans and the loss mask.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; others are
    ignored.  Rows are ordered by turn, then role and text; each one is a turn,
    repeated rows too.  A null role or text counts as empty, and null ids form
    one conversation.  Spans count code points, ends are exclusive.  The mask
    covers the texts of role ``learn_from``.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for said in batch["said"]:
                own = [(x["role"], x["text"]) for x in said]
                text, grows, spans = locate_turns(own, template)
                found = [{"role": role, "start": s and s[0], "stop": s and s[1]}
                         for (role, _), s in zip(own, spans, strict=True)]
                mask = [{"start": x["start"], "stop": x["stop"]} for x in found
                        if x["role"] == learn_from and x["start"] is not None]
                out.append((text, grows, found, mask))
            result = pd.DataFrame(out, columns=["formatted", "append_only", "turns", "loss"])
            result.insert(0, "conv_id", batch["conv_id"].to_numpy())
            yield result

    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    gathered = turns.groupBy(F.col("conv_id").cast("bigint").alias("conv_id")).agg(
        F.sort_array(F.collect_list(said)).alias("said"))
    return gathered.mapInPandas(run, f"conv_id bigint, {RESULT}")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and report what can be read back from the formatted text.

    Per conversation: its number of turns and a digest of roles and texts, the
    length and digest of all text under the loss mask, and the formatted length.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            back = batch["formatted"].map(parse)
            learnt = [unescape("".join(text[x["start"]:x["stop"]] for x in mask))
                      for text, mask in zip(batch["formatted"], batch["loss"], strict=True)]
            yield pd.DataFrame({
                "conv_id": batch["conv_id"], "n_turns": back.map(len),
                "said": back.map(lambda turns: "".join(f"{role}\n{text}\n" for role, text in turns)),
                "learnt": learnt, "formatted_chars": batch["formatted"].str.len()})

    read = format_conversations(turns).mapInPandas(
        run, "conv_id bigint, n_turns bigint, said string, learnt string, formatted_chars bigint")
    return read.select("conv_id", "n_turns", F.sha2("said", 256).alias("turns_sha256"),
                       F.length("learnt").cast("bigint").alias("loss_chars"),
                       F.sha2("learnt", 256).alias("loss_sha256"), "formatted_chars")
