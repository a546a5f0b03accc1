"""Repair of damaged conversations at the least cost.

A sound conversation is an optional system turn, then pairs of a user and an assistant turn.  Each
row is kept, given another role or deleted, and turns without text may be inserted.  The edits
are found by dynamic programming over what the turns so far end with.  The audit is the string
of edit initials: K(eep), R(erole), D(elete), I(nsert).  Among equally cheap audits the least in
ASCII order is taken.

While rows are read, the best audit for every ending grows by a letter or two.  Audits are linked
nodes that share their beginnings.  Two of them are compared by their longest common prefix,
found with hashes of prefixes and ancestors at distances of powers of two.  Equal costs never
mean that one audit begins with the other, as every further insertion costs.

A conversation is cut into blocks of a fixed number of rows, so no task holds a whole one: for
each ending before a block, the block gives the cheapest edits to each ending after it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlake.llm.components import stored
from chainlake.llm.running import running_totals
from chainlake.llm.text import WORD, map_texts

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1  # costs; the last is added to a truncated row's
BLOCK = 1024  # rows

# What the turns so far end with: nothing yet, a system turn, a user turn, an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {NOTHING: "su", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
ENDING = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
CLOSING = {NOTHING: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}

Edits = tuple[int, str]  # cost, initials


@lru_cache(maxsize=None)
def row_edits(role: str, fault: str) -> dict[int, dict[int, Edits]]:
    """For each ending before and after a row, the cheapest edits of the row, insertions before it included."""
    dropped = fault in ("blank", "duplicate")
    extra = TRUNCATED if fault == "truncated" else 0
    table: dict[int, dict[int, Edits]] = {}
    for start in FOLLOWS:
        found = []
        before, ending = "", start
        for _ in range(3):
            cost = INSERT * len(before)
            found.append((ending, cost + DELETE, before + "D"))
            for turn in "" if dropped else FOLLOWS[ending]:
                if turn == role:
                    found.append((ENDING[turn], cost + KEEP + extra, before + "K"))
                if turn != "s":
                    found.append((ENDING[turn], cost + REROLE + extra, before + "R"))
            before, ending = before + "I", ENDING[FOLLOWS[ending][-1]]
        table[start] = {end: min(edits[1:] for edits in found if edits[0] == end) for end in {e[0] for e in found}}
    return table


class Audits:
    """Edit strings as linked nodes: each has a letter, a parent, and ancestors at powers of two above it."""

    def __init__(self) -> None:
        self.letters, self.depths, self.hashes = [""], [0], [0]
        self.above: list[list[int]] = [[]]

    def add(self, node: int, letters: str) -> int:
        """The node of a string with more letters."""
        for letter in letters:
            above = [node]
            while len(self.above[above[-1]]) >= len(above):
                above.append(self.above[above[-1]][len(above) - 1])
            self.letters.append(letter)
            self.depths.append(self.depths[node] + 1)
            self.hashes.append((self.hashes[node] * 1_000_003 + ord(letter)) % (2**61 - 1))
            self.above.append(above)
            node = len(self.letters) - 1
        return node

    def _cut(self, node: int, depth: int) -> int:
        """The node of a string's first letters."""
        while self.depths[node] > depth:
            far = (self.depths[node] - depth).bit_length() - 1
            node = self.above[node][far]
        return node

    def _first_difference(self, a: int, b: int) -> tuple[int, int] | None:
        """Nodes of the first letters that differ in two strings of one length; None if they are equal."""
        if self.hashes[a] != self.hashes[b]:
            for far in reversed(range(len(self.above[a]))):
                if far < len(self.above[a]) and self.hashes[self.above[a][far]] != self.hashes[self.above[b][far]]:
                    a, b = self.above[a][far], self.above[b][far]
        found = None
        # Equal hashes may come from different strings, so go on to the node that both share.
        while a != b:
            if self.letters[a] != self.letters[b]:
                found = a, b
            a, b = self.above[a][0], self.above[b][0]
        return found

    def less(self, a: int, b: int) -> bool:
        """Whether string a comes before b in ASCII order."""
        depth = min(self.depths[a], self.depths[b])
        apart = self._first_difference(self._cut(a, depth), self._cut(b, depth))
        if apart:
            return self.letters[apart[0]] < self.letters[apart[1]]
        return self.depths[a] < self.depths[b]

    def text(self, node: int) -> str:
        letters = []
        while node:
            letters.append(self.letters[node])
            node = self.above[node][0]
        return "".join(reversed(letters))


def block_edits(rows: list[tuple[str, str]], start: int) -> dict[int, Edits]:
    """The cheapest edits of rows (role initial, fault) from one ending to each ending."""
    audits = Audits()
    best = {start: (0, 0)}
    for role, fault in rows:
        table, following = row_edits(role, fault), {}
        for ending, (cost, node) in best.items():
            for end, (more, letters) in table[ending].items():
                total, now = cost + more, following.get(end)
                if now is None or total < now[0]:
                    following[end] = total, node, letters
                elif total == now[0] and audits.less(audits.add(node, letters), audits.add(*now[1:])):
                    following[end] = total, node, letters
        best = {end: (cost, audits.add(node, letters)) for end, (cost, node, letters) in following.items()}
    return {end: (cost, audits.text(node)) for end, (cost, node) in best.items()}


class Path:
    """Edits of the blocks so far; paths share the blocks that they have in common."""

    def __init__(self, before: Path | None, ending: int, edits: str) -> None:
        self.before, self.ending, self.edits = before, ending, edits

    def blocks(self) -> list[Path]:
        """The path's blocks, first to last."""
        path, found = self, []
        while path.before:
            found.append(path)
            path = path.before
        return found[::-1]


def _text_apart(a: Path, b: Path) -> tuple[str, str]:
    """What follows the last block that two paths over as many blocks share."""
    x, y, several = a, b, ([], [])
    while x is not y:
        several[0].append(x.edits)
        several[1].append(y.edits)
        x, y = x.before, y.before
    return "".join(reversed(several[0])), "".join(reversed(several[1]))


def join_blocks(blocks: list[dict[int, dict[int, Edits]]]) -> tuple[int, list[Path], str]:
    """Least cost of a conversation, the path through its blocks, and the insertions at its end."""
    best = {NOTHING: (0, Path(None, NOTHING, ""))}
    for table in blocks:
        following: dict[int, tuple[int, Path]] = {}
        for ending, (cost, path) in best.items():
            for end, (more, edits) in table[ending].items():
                new, now = (cost + more, Path(path, end, edits)), following.get(end)
                if now is None or new[0] < now[0] or new[0] == now[0] and _before(new[1], now[1]):
                    following[end] = new
        best = following
    closed = [(cost + INSERT * len(CLOSING[end]), path, CLOSING[end]) for end, (cost, path) in best.items()]
    least = min(cost for cost, _, _ in closed)
    cost, path, closing = closed[0]
    for other in closed[1:]:
        if other[0] < cost or other[0] == cost and _before(other[1], path, other[2], closing):
            cost, path, closing = other
    return cost, path.blocks(), closing


def _before(a: Path, b: Path, a_closing: str = "", b_closing: str = "") -> bool:
    x, y = _text_apart(a, b)
    return x + a_closing < y + b_closing


def find_faults(turns: DataFrame) -> DataFrame:
    """All rows with ``at``, their place in the conversation from 0, and ``fault``, the first that applies.

    A row is ``blank`` without words, a ``duplicate`` if an earlier row has its role and text, and
    ``truncated`` if its last sign isn't a full stop, an exclamation or a question mark; otherwise
    ``fault`` is empty.  Rows are in the order of ``turn``, nulls first, then of role and text.
    """
    ordered = turns.select(
        "conv_id", F.col("turn").cast("long"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    ).withColumns({"one": F.lit(1).cast("long"), "block": F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(-(2**53)))})
    placed = running_totals(ordered, ["conv_id"], "block", ["turn", "role", "text"], {"at": "one"}).drop("one", "block")
    placed = stored(placed)
    first = (
        placed.select("conv_id", "role", F.sha2("text", 256).alias("digest"), "at")
        .groupBy("conv_id", "role", "digest")
        .agg(F.min("at").alias("at"))
        .select("conv_id", "at", F.lit(True).alias("first"))
    )
    fault = (
        F.when(~F.col("text").rlike(WORD), "blank")
        .when(F.col("first").isNull(), "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
        .otherwise("")
    )
    return placed.join(first, ["conv_id", "at"], "left").withColumn("fault", fault).drop("first")


def _illegal(before: Column, after: Column) -> Column:
    return (~F.concat(before, after).isin("su", "ua", "au")).cast("long")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """An audit of each conversation, and the turns of the repaired ones.

    ``turns`` has ``conv_id``, ``turn``, ``role``, ``text``; a null role or text counts as empty.
    The first result has ``conv_id``, ``gaps`` (turn numbers missing between the lowest and the
    highest), ``blank``, ``duplicate``, ``truncated`` (rows by fault), ``illegal`` (neighbours whose
    roles can't follow each other), ``cost`` and ``audit``.  The second has ``conv_id``,
    ``place``, ``role``, ``text``, and may lack conversations of which nothing is left.
    Repeated rows are rows like others.  Rows without a ``conv_id`` are in no conversation and
    left out; an empty table gives empty results.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    rows = stored(find_faults(turns))
    initial = F.substring("role", 1, 1)
    blocks = (
        rows.withColumn("block", F.floor(F.col("at") / BLOCK))
        .groupBy("conv_id", "block")
        .agg(F.sort_array(F.collect_list(F.struct("at", initial.alias("role"), "fault"))).alias("rows"))
    )
    edits = "start: int, end: int, cost: bigint, edits: string"

    def prepare_blocks() -> Callable:
        def one(conv_id: object, block: int, rows: list[dict]) -> tuple:
            codes = [(row["role"], row["fault"]) for row in rows]
            starts = FOLLOWS if block else [NOTHING]
            found = [
                {"start": start, "end": end, "cost": cost, "edits": audit}
                for start in starts
                for end, (cost, audit) in block_edits(codes, start).items()
            ]
            pairs = [a[0] + b[0] for a, b in zip(codes, codes[1:])]
            illegal = sum(pair not in ("su", "ua", "au") for pair in pairs)
            return conv_id, block, codes[0][0], codes[-1][0], illegal, found

        return lambda *columns: list(map(one, *columns))

    tables = map_texts(
        blocks, ["conv_id", "block", "rows"], prepare_blocks,
        f"conv_id {kind}, block bigint, first string, last string, illegal bigint, tables array<struct<{edits}>>",
    )

    def prepare_joins() -> Callable:
        def one(conv_id: object, blocks: list[dict]) -> tuple:
            steps = []
            for block in blocks:
                table: dict[int, dict[int, Edits]] = {}
                for step in block["tables"]:
                    table.setdefault(step["start"], {})[step["end"]] = step["cost"], step["edits"]
                steps.append(table)
            cost, path, closing = join_blocks(steps)
            parts, place = [], 0
            for number, step in enumerate(path):
                letters = step.edits + (closing if number == len(path) - 1 else "")
                parts.append({"at": number * BLOCK, "place": place, "edits": letters})
                place += len(letters) - letters.count("D")
            return conv_id, cost, parts

        return lambda *columns: list(map(one, *columns))

    whole = tables.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("block", "first", "last", "illegal", "tables"))).alias("blocks"))
    whole = stored(whole)
    part = "at: bigint, place: bigint, edits: string"
    paths = stored(map_texts(whole, ["conv_id", "blocks"], prepare_joins, f"conv_id {kind}, cost bigint, parts array<struct<{part}>>"))

    number = F.col("turn")
    count = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    gaps = F.coalesce(F.max(number) - F.min(number) + 1 - F.count_distinct(number), F.lit(0)).alias("gaps")
    between = F.transform(
        F.sequence(F.lit(1), F.size("blocks") - 1),
        lambda i: _illegal(F.get("blocks", i - 1)["last"], F.get("blocks", i)["first"]),
    )
    borders = F.when(F.size("blocks") > 1, F.aggregate(between, F.lit(0).cast("long"), lambda x, y: x + y)).otherwise(0)
    within = F.aggregate("blocks", F.lit(0).cast("long"), lambda total, block: total + block["illegal"])
    audits = (
        rows.groupBy("conv_id").agg(gaps, *map(count, ("blank", "duplicate", "truncated")))
        .join(whole.select("conv_id", (within + borders).alias("illegal")), "conv_id")
        .join(paths.select("conv_id", "cost", F.array_join("parts.edits", "").alias("audit")), "conv_id")
    )
    return audits, _repaired(rows, paths)


def _repaired(rows: DataFrame, paths: DataFrame) -> DataFrame:
    """Turns that remain or are inserted, by the edits of each block."""
    parts = paths.select("conv_id", F.inline("parts")).select(
        "conv_id", "at", "place", "edits", F.posexplode(F.split("edits", "")).alias("i", "edit")
    )
    done = F.substring("edits", F.lit(1), F.col("i"))
    # How many letters before this one are of rows, and how many of turns that remain.
    of_rows = F.length(F.translate(done, "I", "")).cast("long")
    remaining = F.length(F.translate(done, "D", "")).cast("long")
    turns = parts.filter("edit IN ('K', 'R', 'I')").select(
        "conv_id",
        F.when(F.col("edit") != "I", F.col("at") + of_rows).alias("at"),
        (F.col("place") + remaining).alias("place"),
        "edit",
    )
    texts = rows.select("conv_id", "at", "role", "text")
    found = turns.join(texts, ["conv_id", "at"], "left")
    systems = found.filter("place = 0 AND edit = 'K' AND substring(role, 1, 1) = 's'").select("conv_id", F.lit(1).alias("system"))
    # After the system turn, users and assistants take turns.
    turn = F.when((F.col("place") - F.coalesce("system", F.lit(0))) % 2 == 0, "user").otherwise("assistant")
    return found.join(systems, "conv_id", "left").select(
        "conv_id",
        "place",
        F.when(F.col("edit") == "K", F.col("role")).otherwise(turn).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def digest_turns(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of its turns in order, as lines ``role:text``.

    Turns stream through a task and only a running digest is kept, so a conversation may be long.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, None
        row = lambda schema: pa.RecordBatch.from_arrays(
            [pa.array([now[0]], schema.field("conv_id").type), pa.array([digest.hexdigest()])], ["conv_id", "sha256"]
        )
        schema = None
        for batch in batches:
            schema = batch.schema
            for turn in batch.to_pylist():
                if now != (turn["conv_id"],):
                    if now:
                        yield row(schema)
                    now, digest = (turn["conv_id"],), sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{turn['role']}:{turn['text']}".encode())
        if now:
            yield row(schema)

    # By the hash: rows that already seem dealt by conv_id would not be dealt again, and adaptive
    # execution may have split those partitions.
    ordered = turns.select("conv_id", "place", "role", "text").repartition(F.hash("conv_id"))
    return ordered.sortWithinPartitions("conv_id", "place").mapInArrow(run, f"conv_id {kind}, sha256 string")
