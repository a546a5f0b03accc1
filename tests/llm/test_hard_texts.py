"""Single texts that are easy to choke on, each under a time limit.  All are made up for the tests."""

import os
import random
import re
import signal

import pytest
from tokenizers import Tokenizer

from chainlake.llm import bpe, chat, pii, secret_scan


@pytest.fixture(autouse=True)
def time_limit():
    def stop(*_):
        raise TimeoutError

    signal.signal(signal.SIGALRM, stop)
    signal.alarm(60)
    yield
    signal.alarm(0)


@pytest.fixture(scope="module")
def ranks():
    with open(bpe.tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def test_runs_of_capitals_end_soon(ranks):
    encoding = bpe.vocabulary(ranks, special_tokens={})
    for word in ("ABCDEFGHIJKLMNOPQRSTUVWXYZ" * 4 + "7a", "ACGT" * 250_000 + "7a", "Ab" * 100_000 + "1", "1" * 100_000 + "a"):
        secret_scan.scan(f"see {word} there", encoding)


def test_words_and_numbers_are_told_from_single_letters():
    """Against a search for a cut in which every part is a word or a number."""
    part = re.compile("[A-Z]?[a-z]{2,}|[A-Z]{2,}|[0-9]+|[+/_=-]+")

    def cut(word, at=0):
        ends = [end for end in range(at + 1, len(word) + 1) if part.fullmatch(word, at, end)]
        # A word may only end before a capital, a number or a separator.
        return at == len(word) or any(
            not (word[end - 1].isalnum() and word[end : end + 1].islower()) and cut(word, end) for end in ends
        )

    draw = random.Random(4)
    for _ in range(3_000):
        word = "".join(draw.choices("AAaaa1-", k=draw.randint(1, 9)))
        assert secret_scan.is_worded(word) == cut(word), word


@pytest.mark.parametrize("after", ["", "end", "\nend", "<|endoftext|>", "<|endof", " "])
def test_long_white_space_is_encoded_as_by_the_tokenizer(spark, after):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [f"start{unit * n}{after}" for unit, n in ((" ", 1_000_000), ("\n", 20_000), ("\t 　", 10_000))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for row in bpe.encode_texts(docs, with_decoded=True).collect():
        assert row.decoded == texts[row.doc_id]
        assert row.ids == tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids


def test_long_white_space_in_a_turn(spark):
    turns = [(1, 0, "user", "so" + " " * 1_000_000), (1, 1, "assistant", "\n" * 1_000_000 + "yes")]
    turns = spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")
    row = chat.summarize_windows(chat.format_conversations(turns)).first()
    assert (row.n_turns, row.loss_chars) == (2, 1_000_003)


def test_addresses_with_long_zeros():
    text = "0" * 5_000 + ".0.0.0 and 0000000255.1.1.1 but " + "9" * 5_000 + ".0.0.0"
    assert [text[start:end][-9:] for kind, start, end in pii.pattern_spans(text) if kind == "ip"] == ["000.0.0.0", "255.1.1.1"]


def test_long_words_have_whole_shapes():
    assert pii.shape("a-" * 100 + "12@b") == "x-" * 100 + "d2@x"
