"""Conversation repair against a search through all edits.  All turns here are made up."""

import random
from hashlib import sha256
from itertools import product

from chainlake.llm import repair

GOOD = ["user", "assistant", "system"]


def all_repairs(rows):
    """Cheapest (cost, audit, final turns) over every choice of edits with up to two insertions at each place."""
    best = None
    choices = []
    for role, text, fault in rows:
        own = [("D", 3, None)]
        if fault not in ("blank", "duplicate"):
            extra = fault == "truncated"
            own += [("K", extra, (role, text)), ("R", 2 + extra, ("user", text)), ("R", 2 + extra, ("assistant", text))]
        choices.append(own)
    inserts = [[(role, "") for role in turns] for n in range(3) for turns in product(["user", "assistant"], repeat=n)]
    for edits in product(*choices):
        for places in product(inserts, repeat=len(rows) + 1):
            turns, audit, cost = list(places[0]), "I" * len(places[0]), 2 * len(places[0])
            for (letter, price, turn), more in zip(edits, places[1:]):
                turns += ([turn] if turn else []) + more
                audit += letter + "I" * len(more)
                cost += price + 2 * len(more)
            initials = "".join(role[:1] or "-" for role, _ in turns)
            rest = initials.removeprefix("s")
            if initials and (not rest or rest != "ua" * (len(rest) // 2)):
                continue
            if best is None or (cost, audit) < best[:2]:
                best = cost, audit, turns
    return best


def faults(rows):
    seen, found = set(), []
    for role, text in rows:
        if not text.split():
            fault = "blank"
        elif (role, text) in seen:
            fault = "duplicate"
        else:
            fault = "" if text.split()[-1][-1] in ".!?" else "truncated"
        seen.add((role, text))
        found.append((role, text, fault))
    return found


def conversations(n, longest, seed):
    draw = random.Random(seed)
    texts = ["Yes.", "No?", "so", " ", "Well! \n", "End. x"]
    return [
        [(draw.choice([*GOOD, "user", "assistant", "", "tool"]), draw.choice(texts)) for _ in range(draw.randint(1, longest))]
        for _ in range(n)
    ]


def run(spark, rows):
    audits, repaired = repair.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    turns = {}
    for row in repaired.orderBy("place").collect():
        turns.setdefault(row.conv_id, []).append((row.role, row.text))
    found = repair.digest_turns(repaired).collect()
    digests = {row.conv_id: row.sha256 for row in found}
    assert len(found) == len(digests)
    return {row.conv_id: row for row in audits.collect()}, turns, digests


def test_equals_a_search_through_all_edits(spark):
    given = conversations(80, 3, 1)
    rows = [(i, turn, *row) for i, conversation in enumerate(given) for turn, row in enumerate(conversation)]
    audits, turns, digests = run(spark, rows)
    assert len(audits) == len(given)
    for i, conversation in enumerate(given):
        found = faults(conversation)
        cost, audit, expected = all_repairs(found)
        assert (audits[i].cost, audits[i].audit) == (cost, audit), conversation
        assert turns.get(i, []) == expected
        if expected:
            assert digests[i] == sha256("\n".join(f"{role}:{text}" for role, text in expected).encode()).hexdigest()
        for fault in ("blank", "duplicate", "truncated"):
            assert audits[i][fault] == sum(f == fault for _, _, f in found)
        initials = [role[:1] for role, _ in conversation]
        assert audits[i].illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def test_blocks_give_what_the_whole_gives():
    draw = random.Random(5)
    for length in range(1, 60):
        rows = [(draw.choice("suuaat"), draw.choice(["", "", "truncated", "blank", "duplicate"])) for _ in range(length)]
        whole = repair.join_blocks([{repair.NOTHING: repair.block_edits(rows, repair.NOTHING)}])
        cut = [rows[at : at + 7] for at in range(0, length, 7)]
        parts = repair.join_blocks([{start: repair.block_edits(part, start) for start in repair.FOLLOWS} for part in cut])
        text = lambda result: "".join(path.edits for path in result[1]) + result[2]
        assert (parts[0], text(parts)) == (whole[0], text(whole))


def test_long_conversations_span_blocks(spark):
    rows = [(7, i, GOOD[i % 2], f"Turn {i}.") for i in range(2_500) if i != 1_300]
    audits, turns, _ = run(spark, rows)
    assert audits[7].gaps == 1 and audits[7].illegal == 1 and audits[7].cost == 2
    assert [role for role, _ in turns[7]] == GOOD[:2] * (len(turns[7]) // 2)


def test_equal_hashes_of_different_audits_are_told_apart():
    audits = repair.Audits()
    one, two = audits.add(0, "KKDIKKKK"), audits.add(0, "KKIDKKKK")
    audits.hashes = [0] * len(audits.hashes)
    assert audits.less(one, two) and not audits.less(two, one)


def test_odd_rows(spark):
    rows = [
        (1, None, "user", "Hello."), (1, None, "user", "Hello."), (1, 3, None, None), (2, None, None, None),
        (3, 5, "user", "Same."), (3, 5, "user", "Same."), (3, 9, "assistant", "Fine."), (None, 1, "user", "Lost."),
    ]
    audits, turns, _ = run(spark, rows)
    assert set(audits) == {1, 2, 3}
    assert (audits[1].duplicate, audits[1].blank, audits[1].gaps) == (1, 1, 0)
    assert (audits[2].audit, audits[2].cost, audits[2].gaps) == ("D", 3, 0)
    assert audits[3].gaps == 3 and turns[3] == [("user", "Same."), ("assistant", "Fine.")]
    assert run(spark, []) == ({}, {}, {})


def test_conversations_have_one_digest_in_many_partitions(spark):
    """Enough rows and tasks that joins change their plan while they run."""
    rows = [(i, turn, GOOD[turn % 2], f"Turn {turn} of {i}.") for i in range(3_000) for turn in range(4)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(12)
    found = repair.digest_turns(repair.repair_conversations(turns)[1]).collect()
    assert len(found) == 3_000
    text = "\n".join(f"{role}:{text}" for i, _, role, text in rows if i == 77)
    assert {row.sha256 for row in found if row.conv_id == 77} == {sha256(text.encode()).hexdigest()}
