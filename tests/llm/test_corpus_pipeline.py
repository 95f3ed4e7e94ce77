"""The whole chain from documents to packed sequences, on small tables that the test makes up."""

import numpy as np
import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars int, positions int, component long, score double"


def prose(seed: int, n: int) -> str:
    """Made-up sentences of the test, each on a line of its own."""
    rng = np.random.default_rng(seed)
    names = ["".join(rng.choice(list("abcdefghij"), 5)) for _ in range(n)]
    return "\n".join(" ".join(names[k : k + 20]) for k in range(0, n, 20))


@pytest.fixture()
def folder(spark, tmp_root):
    def write(texts: list, labels: list) -> str:
        rows = [(k, t, "en", "made up", None, 1, 2, 0.5) for k, t in enumerate(texts)]
        spark.createDataFrame(rows, DOCS).write.parquet(f"{tmp_root}/documents.parquet")
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_root}/labels.parquet")
        return tmp_root
    return write


def test_each_stage_takes_effect(spark, folder):
    # Shouted text is poor and one word marks toxic text.
    poor, toxic = range(0, 60), range(60, 120)
    texts = [prose(k, 200).upper() if k in poor else prose(k, 200).replace(" ", " vile ", 40) if k in toxic else prose(k, 200) for k in range(300)]
    near = texts[200].split(" ")
    near[50] = "other"
    texts += [texts[201], " ".join(near), None, "", prose(900, 30_000)]
    labels = [(k, int(k not in poor), int(k in toxic)) for k in range(300)]
    packed = corpus_pipeline.run(spark, folder(texts, labels)).toPandas()
    kept = set(packed.doc_id)
    assert len(kept & set(poor)) <= 3 and len(kept & set(toxic)) <= 3
    assert len(kept & set(range(120, 300))) >= 177 and 304 in kept
    assert not {200, 301} <= kept or packed[packed.doc_id == 301].length.sum() < packed[packed.doc_id == 200].length.sum() / 4
    assert packed[packed.doc_id == 300].length.sum() <= 1
    assert packed.groupby("sequence_id").length.sum().max() <= 2048
    assert packed[packed.doc_id == 304].length.sum() > 30_000


def test_similar_lines_of_one_template_all_fall_together(spark):
    def line(*parts: tuple[int, int]) -> str:
        return " ".join(prose(*part).replace("\n", " ") for part in parts)

    texts = [line((20, 50), (2000 + k, 7), (1000 * version + k, 3)) for k in range(200) for version in (3, 4)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in corpus_pipeline.lines(spark, docs, "").collect()}
    assert found == {k: "" if k % 2 else text for k, text in enumerate(texts)}


def test_empty_tables(spark, folder):
    assert corpus_pipeline.run(spark, folder([], [])).count() == 0
