import pytest
from pyspark.sql import functions as F

from chainlake.functions.chain import call_arguments, chain_integer
from chainlake.functions.packed import packed_text


def _pack(text: str) -> str:
    return str(int.from_bytes(text.encode("utf-8"), "big"))


@pytest.mark.parametrize(
    "encoded, expected",
    [
        ("5526356", "TST"),
        ("116236733777231302542717840567694487401", "Wrapped Test Coi"),
        (str(2**128 - 1), None),
        (_pack("Ünïcode"), "Ünïcode"),
        ("12ab", None),
        (None, None),
    ],
)
def test_packed_text(spark, encoded, expected):
    df = spark.createDataFrame([(encoded,)], "e string")
    assert df.select(packed_text("e")).first()[0] == expected


def test_packed_text_round_trip(spark):
    names = ["A", "Token", "ZZZZZZZZZZZZZZZZ", "x y", "Aleo Credits 2", "été"]
    df = spark.createDataFrame([(_pack(n), n) for n in names], "e string, n string")
    assert all(r[0] == r[1] for r in df.select(packed_text("e"), "n").collect())


@pytest.mark.parametrize(
    "value, expected",
    [
        ("{\n arguments: [\n a1,\n a2,\n 2500000u64\n ]\n}", ["a1", "a2", "2500000"]),
        ("{ ARGUMENTS: [ a3, 1000000u64 ] }", ["a3", "1000000"]),
        ("{ arguments: [ x, [ y, z ], 5u64 ] }", ["x", "y", "z"]),
        ("record1", None),
        (None, None),
    ],
)
def test_call_arguments(spark, value, expected):
    df = spark.createDataFrame([(value,)], "v string")
    assert df.select(call_arguments(F.col("v"))).first()[0] == expected


def test_chain_integer(spark):
    df = spark.createDataFrame(
        [("18446744073709551615u64",), ("7u128",), ("1.5u64",), ("1" * 39,), ("abc",)], "v string"
    )
    got = [r[0] for r in df.select(chain_integer(F.col("v"), "u64")).collect()]
    assert got[0] == 18446744073709551615
    assert got[2] is None and got[3] is None and got[4] is None
    got128 = df.select(chain_integer(F.col("v"), "u128")).collect()[1][0]
    assert got128 == 7
