"""Program, balance, payer, reward and link reports against plain recounts of rows made for the tests."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from chainlake import config
from chainlake.plans import analytics as A
from chainlake.plans import balances as L
from chainlake.plans import programs as P

NOON = dt.datetime(2024, 9, 4, 12)
DEPLOYED = "deployment_block_id long, deployment_block_timestamp timestamp, tx_id string, program_id string, edition long, program string, verifying_keys string"


def deployments(spark, sources):
    rows = [(i, NOON + dt.timedelta(hours=i), f"t{i}", name, edition, text, None) for i, (name, edition, text) in enumerate(sources)]
    return spark.createDataFrame(rows, DEPLOYED)


def test_dependencies_follow_chains_and_circles(spark):
    chain = [(f"p{i}", 0, f"import p{i + 1};\n  import p{i + 1}; \r\nprogram p{i};") for i in range(20)]
    sources = [*chain, ("a", 0, "import b;"), ("b", 0, "import c;\nimport a;"), ("c", 0, "import a;\nimport gone;"),
               ("new", 0, "import old;"), ("new", 1, "// import x;\nimport p18;"), ("none", 0, None), (None, 0, "import a;")]
    found = {(r.program_id, r.dependency): (r.depth, r.is_deployed) for r in P.program_dependencies(deployments(spark, sources)).collect()}
    names = {name for name, _, _ in sources}
    imports = {f"p{i}": [f"p{i + 1}"] for i in range(20)} | {"a": ["b"], "b": ["c", "a"], "c": ["a", "gone"], "new": ["p18"]}
    expected = {}
    for start in imports:
        near, depth = imports[start], 1
        while near:
            near = [n for n in dict.fromkeys(near) if (start, n) not in expected]
            expected |= {(start, n): (depth, n in names) for n in near}
            near, depth = [m for n in near for m in imports.get(n, [])], depth + 1
    assert found == expected and found["a", "a"] == (2, True) and found["p0", "p20"] == (20, False)


def test_first_calls(spark):
    programs = deployments(spark, [("used", 0, ""), ("used", 1, ""), ("idle", 0, ""), (None, 0, "")])
    calls = [("used", NOON, "t2", True), ("used", NOON, "t1", False), ("used", None, "t0", True), ("Used", NOON, "t9", True), (None, NOON, "t8", True)]
    calls = spark.createDataFrame(calls, "program_id string, block_timestamp timestamp, tx_id string, succeeded boolean")
    idle, used = sorted(P.program_first_calls(programs, calls).collect())
    assert tuple(idle)[3:] == (0, 0, None, None, None)
    assert tuple(used) == ("used", 2, NOON, 3, 2, NOON, NOON, "t1")


def test_balances_equal_a_recount_in_whole_numbers(spark):
    draw = random.Random(6)
    huge = Decimal("9" * 32 + ".999999")
    amounts = [huge, huge, Decimal("0.000001"), Decimal("12.5"), Decimal("77777777777777777777.123456")]
    people, tokens = ["x", "y", "z", None], [config.NATIVE_TOKEN_ID, "7field", "unknown"]
    transfers = [
        (NOON + dt.timedelta(days=draw.randint(0, 20)), draw.random() < 0.8, draw.choice(people), draw.choice(people),
         draw.choice(amounts) if draw.random() < 0.99 else None, draw.choice(tokens)) for _ in range(300)
    ]
    fees = [(NOON + dt.timedelta(days=draw.randint(0, 20)), draw.choice(people), draw.choice(amounts[2:4])) for _ in range(60)]
    last = NOON.date() + dt.timedelta(days=25)
    units = lambda amount: int(f"{amount:.6f}".replace(".", ""))
    moves = {}
    for when, good, sender, receiver, amount, token in transfers:
        for who, sign in ((sender, -1), (receiver, 1)):
            if good and who:
                moves.setdefault((who, token), []).append((when.date(), amount if amount is None else sign * units(amount)))
    for when, payer, fee in fees:
        if payer:
            moves.setdefault((payer, tokens[0]), []).append((when.date(), -units(fee)))
    expected = {}
    for pair, moved in moves.items():
        day = min(d for d, _ in moved)
        while day <= last:
            so_far = [m for d, m in moved if d <= day]
            total = None if None in so_far else sum(so_far)
            expected[day, *pair] = total if total is not None and abs(total) < 10**38 else None
            day += dt.timedelta(days=1)
    found = L.token_holder_balances_daily(
        spark.createDataFrame(transfers, "block_timestamp timestamp, tx_succeeded boolean, sender string, receiver string, amount decimal(38,6), token_address string"),
        spark.createDataFrame(fees, "block_timestamp timestamp, fee_payer string, fee decimal(38,6)"),
        spark.createDataFrame([(NOON + dt.timedelta(days=25),)], "block_timestamp timestamp"),
        spark.createDataFrame([(tokens[0], "ALEO", 6), ("7field", "SEV", 0)], "token_id string, symbol string, decimals int"),
    ).collect()
    assert {(r.balance_date, r.address, r.token_address): None if r.balance_raw is None else int(r.balance_raw) for r in found} == expected
    assert len(found) == len(expected) and None in expected.values() and any(v and abs(v) > 10**37 for v in expected.values())
    for r in found:
        known = r.balance_raw is not None and r.decimals is not None
        assert (r.balance == pytest.approx(float(r.balance_raw) / 10**r.decimals)) if known else r.balance is None


def test_retention_laws(spark):
    draw = random.Random(7)
    rows = [(f"p{draw.randint(0, 40)}", NOON + dt.timedelta(days=draw.randint(0, 60))) for _ in range(200)] + [(None, NOON), ("late", None)]
    txs = spark.createDataFrame(rows + rows[:20], "fee_payer string, block_timestamp timestamp")
    found = A.payer_retention_weekly(txs).collect()
    monday = lambda t: t.date() - dt.timedelta(days=t.weekday())
    weeks = {}
    for payer, when in rows:
        if payer and when:
            weeks.setdefault(payer, set()).add(monday(when))
    assert all(r.retention == 1 for r in found if r.active_week == r.cohort_week)
    for week in {w for several in weeks.values() for w in several}:
        assert sum(r.payers for r in found if r.active_week == week) == sum(week in several for several in weeks.values())
    for r in found:
        cohort = [several for several in weeks.values() if min(several) == r.cohort_week]
        assert (r.cohort_size, r.payers) == (len(cohort), sum(r.active_week in several for several in cohort))


def test_reward_shares(spark):
    rows = [(NOON, "a", Decimal(3), 10), (NOON, "b", Decimal(1), 10), (NOON, None, None, None), (NOON + dt.timedelta(days=1), "a", None, 5)]
    solutions = spark.createDataFrame(rows, "block_timestamp timestamp, address string, reward decimal(38,12), target int")
    found = {(r.block_date.day, r.address): tuple(r)[5:] for r in A.solution_reward_share_daily(solutions).collect()}
    assert found == {(4, "a"): (0.75, 0.5, 1.5), (4, "b"): (0.25, 0.5, 0.5), (4, None): (0, 0, None), (5, "a"): (None, 1, None)}


def test_token_volumes_may_pass_what_a_column_holds(spark):
    huge, less, back = (Decimal(text) for text in ("9" * 32 + ".999999", "9" * 31 + "4.999999", "-" + "9" * 32 + ".999999"))
    amounts = {"long": [huge, huge, Decimal(3), None], "fits": [less, Decimal("5.000000")], "back": [huge, huge, back], "private": [None]}
    rows = [(NOON, True, token, "a", "b", amount) for token, values in amounts.items() for amount in values]
    transfers = spark.createDataFrame(
        rows, "block_timestamp timestamp, tx_succeeded boolean, token_address string, sender string, receiver string, amount decimal(38,6)")
    tokens = spark.createDataFrame([("fits", "F")], "token_id string, symbol string")
    found = {r.token_address: (r.symbol, r.transfers, r.volume, r.private_transfers) for r in A.token_transfer_volume_daily(transfers, tokens).collect()}
    assert found == {"long": (None, 4, None, 1), "fits": ("F", 2, huge, 0), "back": (None, 3, huge, 0),
                     "private": (None, 1, None, 1)}


def test_balances_are_named_before_days_are_filled_in(spark):
    transfers = spark.createDataFrame([(NOON, True, "a", "b", Decimal(1), "t")],
                                      "block_timestamp timestamp, tx_succeeded boolean, sender string, receiver string, amount decimal(38,6), token_address string")
    fees = spark.createDataFrame([], "block_timestamp timestamp, fee_payer string, fee decimal(38,6)")
    blocks = spark.createDataFrame([(NOON + dt.timedelta(days=3),)], "block_timestamp timestamp")
    tokens = spark.createDataFrame([("t", "T", 6)], "token_id string, symbol string, decimals int")
    daily = L.token_holder_balances_daily(transfers, fees, blocks, tokens)
    plan = daily._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("explode(sequence") < plan.index("Join LeftOuter")
    assert daily.where("symbol = 'T' AND abs(balance) = 1").count() == 8
