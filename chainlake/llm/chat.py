"""Chat formatting: conversations cut into windows of whole turns under a token budget.

A window starts with the conversation's system turn and some of the turns before it, repeated
as context; the loss mask covers assistant texts only where they are new, so each is learnt
once.  An assistant turn is always in one window with the turn before it, which it answers.

Long conversations are cut into stretches of a fixed number of turns first, so that no task
has to hold a whole one.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlake.llm.bpe import vocabulary
from chainlake.llm.running import running_totals
from chainlake.llm.text import map_texts, tokenizer_file

BEGIN, END = "<|im_start|>", "<|im_end|>"
TURN_TOKENS = 3  # the two marks of a turn and the line break after it
LEAST_TOKENS = TURN_TOKENS + 1  # a turn without role and text still has a line break between them
WINDOW_TOKENS, HISTORY_TOKENS = 1024, 256
STRETCH = 256  # turns

# Control strings of common chat templates.  Inside texts each gets a backslash after its first
# sign, and so does one that already has backslashes there: taking one away restores the text.
CONTROLS = ("|im_start|>", "|im_end|>", "|endoftext|>", "s>", "/s>", "<SYS>>", "</SYS>>", "INST]", "/INST]")
_REST = "|".join(map(re.escape, CONTROLS))
PLAIN = re.compile(rf"([<\[])(\\*)(?={_REST})")
ESCAPED = re.compile(rf"([<\[])\\(\\*)(?={_REST})")
TURN = re.compile(rf"{re.escape(BEGIN)}(.*?)\n(.*?){re.escape(END)}\n", re.DOTALL)


def escape(text: str) -> str:
    return PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


def escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def render(turns: list[dict]) -> tuple[str, list[dict]]:
    """The formatted turns and the spans of the new assistant texts among them."""
    parts, at, spans = [], 0, []
    for turn in turns:
        head, text = f"{BEGIN}{escape_role(turn['role'])}\n", escape(turn["text"])
        if turn["role"] == "assistant" and not turn["repeated"]:
            spans.append({"start": at + len(head), "end": at + len(head) + len(text)})
        parts += head, text, f"{END}\n"
        at += len(head) + len(text) + len(END) + 1
    return "".join(parts), spans


def cut_windows(turns: list[dict], system: dict | None, window_tokens: int, history_tokens: int) -> list[list[dict]]:
    """Windows of the turns that aren't marked as repeated, each with its context in front.

    Turns marked as repeated come first and serve as context only.  ``system``, the
    conversation's first turn, leads every window and is new in the first one.
    """
    if system and turns[0]["at"] == 0:
        turns = turns[1:]
        if not turns:
            return [[system | {"repeated": False}]]
    room = window_tokens - (system["tokens"] if system else 0)
    sizes = [turn["tokens"] for turn in turns]
    answers = [turn["role"] == "assistant" for turn in turns]
    start = sum(turn["repeated"] for turn in turns)
    windows = []
    while start < len(turns):
        # An answer at the start needs the turn before it, and a turn at the start its answer.
        context = start - 1 if start and answers[start] else start
        end = start + 1
        if end < len(turns) and answers[end] and not answers[start]:
            end += 1
        used, least = sum(sizes[context:end]), end
        while end < len(turns) and used + sizes[end] <= room:
            used += sizes[end]
            end += 1
        # Cut before a turn that isn't an answer, unless the window has none.
        if end < len(turns):
            end = next((i for i in range(end, least - 1, -1) if not answers[i]), end)
            used = sum(sizes[context:end])
        history = sum(sizes[context:start])
        while context and history + sizes[context - 1] <= history_tokens and used + sizes[context - 1] <= room:
            context -= 1
            history += sizes[context]
            used += sizes[context]
        first = turns[start]["at"] == (1 if system else 0)
        lead = [system | {"repeated": not first}] if system else []
        windows.append(lead + [t | {"repeated": i < start} for i, t in enumerate(turns[context:end], context)])
        start = end
    return windows


def format_conversations(
    turns: DataFrame,
    window_tokens: int = WINDOW_TOKENS,
    history_tokens: int = HISTORY_TOKENS,
    ranks_path: str | None = None,
) -> DataFrame:
    """Windows of conversations: ``conv_id``, ``part``, ``n_repeated``, ``formatted``, ``loss``.

    ``turns`` has ``conv_id``, ``turn``, ``role``, ``text``; null roles and texts count as
    empty, null turns come first, and equal turn numbers are ordered by role and text.
    ``part`` is the place of a window's first new turn, from 0.  The first ``n_repeated``
    turns of a window are context.  ``loss`` holds spans of code points, ends exclusive.  A
    window as formatted holds at most ``window_tokens``, unless the system turn, one turn and
    its answer are longer by themselves.
    """
    with open(ranks_path or tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()

    kind = turns.schema["conv_id"].dataType.simpleString()
    ordered = turns.select(
        "conv_id", F.col("turn").cast("long"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    ).withColumns({"one": F.lit(1).cast("long"), "block": F.coalesce(F.floor(F.col("turn") / 1024), F.lit(-(2**53)))})
    placed = running_totals(ordered, ["conv_id"], "block", ["turn", "role", "text"], {"at": "one"})
    turn = lambda repeated: F.struct("at", F.lit(repeated).alias("repeated"), "role", "text")
    shown = lambda stretch, repeated: F.struct(stretch.alias("stretch"), turn(repeated).alias("turn"))
    stretch = F.floor(F.col("at") / STRETCH)
    new, again = shown(stretch, False), shown(stretch + 1, True)
    # As many turns as the history can hold, and at least one, are there as context for the next stretch.
    reaches = F.col("at") % STRETCH >= STRETCH - max(1, min(STRETCH - 1, history_tokens // LEAST_TOKENS))
    stretches = (
        placed.select("conv_id", F.explode(F.when(reaches, F.array(new, again)).otherwise(F.array(new))).alias("shown"))
        .select("conv_id", "shown.*")
        .groupBy("conv_id", "stretch")
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
        .filter(F.exists("turns", lambda t: ~t["repeated"]))
    )
    systems = placed.filter("at = 0 AND role = 'system'").select("conv_id", turn(False).alias("system"))

    def rendered() -> Callable:
        encoding = vocabulary(ranks, special_tokens={})

        def sized(turn: dict) -> dict:
            shown = f"{escape_role(turn['role'])}\n{escape(turn['text'])}"
            return turn | {"tokens": TURN_TOKENS + len(encoding.encode_ordinary(shown))}

        def window(turns: list[dict]) -> dict:
            n_repeated = sum(t["repeated"] for t in turns)
            formatted, loss = render(turns)
            return {"part": turns[n_repeated]["at"], "n_repeated": n_repeated, "formatted": formatted, "loss": loss}

        def one(conv_id: object, turns: list[dict], system: dict | None) -> tuple:
            cut = cut_windows(list(map(sized, turns)), system and sized(system), window_tokens, history_tokens)
            return conv_id, list(map(window, cut))

        return lambda *columns: list(map(one, *columns))

    window = "part: bigint, n_repeated: int, formatted: string, loss: array<struct<start:bigint,end:bigint>>"
    return map_texts(
        stretches.join(systems, "conv_id", "left"),
        ["conv_id", "turns", "system"],
        rendered,
        f"conv_id {kind}, windows array<struct<{window}>>",
    ).select("conv_id", F.inline("windows"))


def read_back(formatted: str, n_repeated: int) -> list[tuple[str, str]]:
    """Role and text of a window's new turns."""
    return [(unescape_role(role), unescape(text)) for role, text in TURN.findall(formatted)[n_repeated:]]


SUMMARY = pa.schema(
    [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string())]
    + [("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
)


def summarize_windows(windows: DataFrame) -> DataFrame:
    """Counts and digests of each conversation, read back from its formatted windows.

    Windows stream through a task in order and only running digests are kept, so a
    conversation may have any number of them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None
        row = lambda: pa.RecordBatch.from_arrays(
            [pa.array([v], t) for v, t in zip((now[0], state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]), SUMMARY.types)],
            schema=SUMMARY,
        )
        for batch in batches:
            for window in batch.to_pylist():
                if now != (window["conv_id"],):
                    if now:
                        yield row()
                    now, state = (window["conv_id"],), [0, sha256(), 0, sha256(), 0]
                for role, text in read_back(window["formatted"], window["n_repeated"]):
                    state[0] += 1
                    state[1].update(f"{role}\n{text}\n".encode())
                for span in window["loss"]:
                    text = unescape(window["formatted"][span["start"] : span["end"]])
                    state[2] += len(text)
                    state[3].update(text.encode())
                state[4] += len(window["formatted"])
        if now:
            yield row()

    ordered = windows.withColumn("conv_id", F.col("conv_id").cast("long")).repartition("conv_id")
    return ordered.sortWithinPartitions("conv_id", "part").mapInArrow(
        run,
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint",
    )
