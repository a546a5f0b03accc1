"""The corpus preparation as a whole, on made-up documents."""

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, quality string, n_removed string, size string, target string, finish string"
COMMON = "the of and to in that is it was for".split()


def documents(spark, rows, folder):
    docs = spark.createDataFrame(rows, COLUMNS)
    docs.write.parquet(f"{folder}/documents.parquet")
    return docs


def test_stages_keep_clean_documents_and_the_columns_they_came_with(spark, tmp_path):
    draw = random.Random(5)
    word = lambda: draw.choice(COMMON) if draw.random() < 0.3 else "".join(draw.choices("abcdefghijklmnop", k=6))
    texts = ["\n".join(" ".join(word() for _ in range(12)) + "." for _ in range(8)) for _ in range(12)]
    lines = texts[1].split("\n")
    changed = " ".join(word() for _ in range(12)) + "."
    near = "\n".join([*lines[:-1], changed])
    texts = [*texts, texts[0], near, None, "", "### $$$ %%%", "too short"]
    own = ["mine"] * 5
    rows = [(i, text, "en", "only", len(text or ""), *own) for i, text in enumerate(texts)]
    docs = documents(spark, rows, tmp_path)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == before.columns
    found = docs.collect()
    assert all([r.quality, r.n_removed, r.size, r.target, r.finish] == own for r in found)
    # Of a near copy only the line that is new stays.
    kept = {r.doc_id: r.text.strip() for r in found}
    assert kept == {**{i: texts[i] for i in range(12)}, 13: changed}
    encoded = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in encoded) == sorted(r.doc_id for r in found)
    assert all(r.n_tokens == len(r.ids) > 0 for r in encoded)


def test_an_empty_table_passes_all_stages(spark, tmp_path):
    documents(spark, [], tmp_path)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
