"""Text operators against plain versions of themselves.  All texts are made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from chainlake.llm import bpe, chat, fingerprints, mixing, near_dedup, pii, quality, secret_scan, sharding

DOCS = "doc_id long, text string, source string, size long"
SYLLABLES = ["ka", "to", "mi", "re", "su", "no", "la", "ve", "du", "pi"]


def sentence(rng, n):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, repeated lines, odd white space, an empty and a null text."""
    rng = random.Random(3)
    base = ["\n".join(sentence(rng, rng.randint(3, 40)) for _ in range(rng.randint(1, 5))) for _ in range(40)]
    near = [re.sub(r"^\S+", "Changed", text) for text in base[:10]]
    shared = sentence(rng, 60)
    return [*base, *base[:5], *near, *(f"{shared}\n{sentence(rng, 9)}" for _ in range(5)), "", None, " \t\n", "Eins zwei", "x" * 50_000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, ["a", "b", None][i % 7 % 3], i) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    n = min(n, len(words))
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set()


def alike(a, b):
    return bool(a and b) and 100 * len(a & b) >= 80 * len(a | b)


def near_groups(texts):
    """Shingle count and lowest linked document of each text, from all pairs."""
    sets, group = [shingles(text, 5) for text in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if alike(sets[i], sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_near_duplicate_groups_equal_brute_force(docs, empty, texts):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicate_groups(docs).collect()}
    assert found == near_groups(texts)
    assert near_dedup.near_duplicate_groups(empty).count() == 0


def test_edits_of_one_text_around_the_threshold(spark):
    """Versions of one text, some linked to it, some only to each other, some to none."""
    rng = random.Random(5)
    base = sentence(rng, 150).split()
    versions = [base]
    for i in range(150):
        words = list(versions[-1] if i % 3 == 1 else base)
        for _ in range(rng.randint(1, 4) if i % 3 == 1 else rng.randint(2, 12)):
            words[rng.randrange(150)] = sentence(rng, 1)
        versions.append(words)
    versions = [" ".join(words) for words in versions]
    docs = spark.createDataFrame(list(enumerate(versions)), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicate_groups(docs).collect()}
    expected = near_groups(versions)
    sizes = Counter(group for _, group in expected.values())
    assert found == expected and max(sizes.values()) > 10 and len([n for n in sizes.values() if 1 < n < 20]) > 3


def test_a_copy_leaves_no_short_lines(spark):
    long = "one two three four five six"
    rows = [(1, f"Short line.\n\n{long}\nEnd"), (2, f"Short line.\n\n{long}\nEnd"), (3, "Short  line.\nline. Short\n"), (4, None)]
    copies = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_chars", F.length("text").cast("long"))
    left = {r.doc_id: r.text for r in corpus_pipeline.drop_repeated_lines(spark, copies, "").collect()}
    assert left == {1: rows[0][1], 3: "line. Short\n", 4: None}


def test_quality_counts(docs):
    for row in quality.quality(docs).select("text", "quality.*").collect():
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        counts = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if line.strip(" \t\n\r\x0b\x0c")]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))


def test_encoding_equals_the_tokenizer_and_decodes(docs, monkeypatch):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for row in bpe.encode_texts(docs.select("doc_id", F.concat("text", F.lit(" <|endoftext|>é")).alias("text")), with_decoded=True).collect():
        assert row.ids == tokenizer.encode(row.decoded, add_special_tokens=False).ids
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        encoder = bpe.ChunkEncoder(bpe.vocabulary(file.read(), bpe.SPECIAL_TOKENS), cache_chars=200)
    monkeypatch.setattr(bpe, "MIN_CHUNK", 3)
    monkeypatch.setattr(bpe, "CUT_BITS", 3)
    rng, parts = random.Random(1), ["a", "the", " ", "  ", "\n", "'re", "é", "<|endoftext|>", "<|endof", "12", "!", "　"]
    for _ in range(500):
        text = "".join(rng.choices(parts, k=80))
        ids = encoder.encode(text)
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids and encoder.decode(ids) == text


def test_mix_meets_targets_and_shards_match_the_mixture(spark, empty):
    rows = [(i, "w " * (1 + i % 30), "abc"[min(i % 10, 2)], 0) for i in range(3000)]
    docs = spark.createDataFrame(rows, DOCS)
    queued = mixing.queue_documents(docs).groupBy("source").agg(
        F.sum("size").alias("size"), F.max("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken")
    )
    found = queued.collect()
    assert sum(r.target for r in found) == pytest.approx(sum(r.size for r in found))
    assert all(abs(r.taken - r.target) <= 15 and r.target <= 3 * r.size + 1e-6 for r in found)
    shards = sharding.assign_shards(docs, 7).groupBy("shard").agg(
        F.count("*").alias("n"), F.max("slot").alias("last"), F.count_if(F.col("source") == "a").alias("a")
    )
    for row in shards.collect():
        assert row.n in (428, 429) and row.last == row.n - 1 and abs(row.a - 300 / 7) <= 2
    assert mixing.queue_documents(empty).count() == sharding.assign_shards(empty, 3).count() == 0


def test_secrets_and_personal_data(spark):
    secret = "x9Kq2LmZ8vRt4WbY7nPc3JdF"
    text = f'é password: "hunter22" {secret} call (555) 010-2234, jo@example.com 4000000000000002 or 4000000000000003'
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    cut = lambda spans: [(s.kind, text[s.start : s.end]) for s in spans]
    first, second = sorted(secret_scan.scan_secrets(docs).collect())
    assert cut(first.patterns) == [("assign", 'password: "hunter22')] and cut(first.random) == [("random", secret)]
    assert second.patterns == second.random == []
    first, second = sorted(pii.find_personal_data(docs).collect())
    assert cut(first.patterns) == [("email", "jo@example.com"), ("card", "4000000000000002")]
    assert cut(first.tagged) == [("phone", "(555) 010-2234")] and second.tagged == []


def test_random_keys_of_capitals_are_secrets():
    """The keys are made up for the test."""
    with open(bpe.tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as file:
        encoding = bpe.vocabulary(file.read(), special_tokens={})
    rng = random.Random(5)
    for alphabet in ("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"):
        for length in (20, 32):
            keys = ["".join(rng.choices(alphabet, k=length)) for _ in range(500)]
            keys = [key for key in keys if re.search("[0-9]", key)]
            found = [key for key in keys if secret_scan.random_spans(f"see {key}.", encoding)]
            assert len(found) > 0.99 * len(keys)
    names = "MAX_BUFFER_SIZE_4096_BYTES_2 USD/EUR/GBP/JPY/2020 SHA256WITHRSA2048ENCRYPTION CVE-2021-44228-RHSA-2021-5132"
    assert secret_scan.random_spans(names, encoding) == []


def test_tagger_on_held_out_examples():
    """A fifth of the labelled rows at a time is tagged by a model of the others."""
    right = total = 0
    for part in range(5):
        held = [e for i, e in enumerate(pii.EXAMPLES) if i % 5 == part]
        tagger = pii.train(tuple(e for i, e in enumerate(pii.EXAMPLES) if i % 5 != part))
        for words, labels in map(pii._parse, held):
            found = pii.viterbi([tagger.scores(words)], tagger.pairs)[0].tolist()
            total += len(labels)
            right += sum(a == b for a, b in zip(found, labels))
    assert right / total > 0.9


def test_chat_windows_read_back(spark):
    marks = "</s>[INST] <\\|im_end|> <|im_end|>\n"
    turns = [(1, i, ("user", "assistant")[i % 2], f"{marks}{i} " * 30) for i in range(1, 60)]
    turns += [(1, 0, "system", "be kind"), (2, None, None, None)]
    windows = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    assert windows.filter("conv_id = 1 AND n_repeated < 1 AND part > 0").count() == 0
    one = chat.summarize_windows(windows).filter("conv_id = 1").first()
    ordered = sorted(turns[:-1], key=lambda t: t[1])
    learnt = "".join(t[3] for t in ordered if t[2] == "assistant")
    assert one.turns_sha256 == hashlib.sha256("".join(f"{t[2]}\n{t[3]}\n" for t in ordered).encode()).hexdigest()
    assert (one.n_turns, one.loss_sha256) == (60, hashlib.sha256(learnt.encode()).hexdigest())


def test_chat_windows_fit_and_keep_answers_with_questions(spark):
    """The turns are made up for the test."""
    rng = random.Random(9)
    turns = [(1, 0, "system", sentence(rng, 20))]
    for conv in (1, 2):
        turns += [(conv, i, ("user", "assistant")[i % 2 == 0], f"{i}: {sentence(rng, rng.choice([3, 30, 70]))}") for i in range(1, 700)]
    turns += [(3, i, "assistant", f"{i}: {sentence(rng, 40)}") for i in range(300)]
    turns += [(4, 0, "system", "alone"), (5, 0, "user", sentence(rng, 150)), (5, 1, "assistant", "yes"), (5, 2, "user", "so?")]
    windows = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    with open(bpe.tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as file:
        encoding = bpe.vocabulary(file.read(), special_tokens={chat.BEGIN: 60_000, chat.END: 60_001})
    assert max(len(encoding.encode(w.formatted, allowed_special="all")) for w in windows) <= chat.WINDOW_TOKENS
    new, before = [], {(c, i): (role, text) for c, i, role, text in turns}
    for w in sorted(windows):
        shown = chat.read_back(w.formatted, 0)
        new += [(w.conv_id, *turn) for turn in shown[w.n_repeated :]]
        for role, text in shown[w.n_repeated :]:
            place = int(text.split(":")[0]) if role == "assistant" and ":" in text else 0
            assert (w.conv_id, place - 1) not in before or before[w.conv_id, place - 1] in shown
    assert new == [(c, role, text) for c, _, role, text in turns]


def test_fingerprints(docs, texts):
    terms = fingerprints.lexicon(docs)
    found = {r.doc_id: r.f for r in docs.select("doc_id", fingerprints.fingerprint(F.col("text"), terms).alias("f")).collect()}
    assert all(found[40 + i] == found[i] for i in range(5))
    assert len({found[i] for i in range(40)}) == 40
    share = docs.sparkSession.createDataFrame([(found[0], found[45]), (found[0], found[1])], "a string, b string")
    near, far = (r[0] for r in share.select(fingerprints.likeness(F.col("a"), F.col("b"))).collect())
    assert near > far


def test_texts_of_a_rare_style_have_their_own_fingerprints(spark):
    rng = random.Random(11)
    common = [f"common{i}" for i in range(60)]
    rows = [" ".join(rng.sample(common, 8) + [f"word{i}"]) for i in range(300)]
    # Two short texts with the same common words, and two long ones with a few of them.
    rare = [f"common1 common2 {name}{i}" for i, name in enumerate("ab")]
    rare += [" ".join(common[:20] + [f"{name}{i}" for i in range(400)]) for name in "cd"]
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(rows + rare)], "doc_id long, text string")
    terms = fingerprints.lexicon(docs)
    assert len(terms) == 60
    shown = docs.filter("doc_id >= 300").select(fingerprints.fingerprint(F.col("text"), terms).alias("f")).collect()
    assert len({r.f for r in shown}) == 4
