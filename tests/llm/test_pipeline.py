"""Every stage of the corpus pipeline on rows made up here: NULLs, repeated rows, columns with clashing names, no rows."""

import random

import numpy as np
import pytest

import corpus_pipeline
from tollgate.llm.quality_cnn import train

WORDS = "river stone letter garden window market summer paper silver bridge".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, kept boolean, mix string, row_key int"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labelled documents, poor ones full of signs."""
    rng, folder = random.Random(2), str(tmp_path_factory.mktemp("tables"))
    texts = [(i, " ".join(rng.choice(WORDS) + ("" if i % 3 else "###") for _ in range(rng.randrange(20, 90)))) for i in range(150)]
    rows = [(i, t, "en", f"s{i % 2}", len(t), True, "m", 1) for i, t in texts]
    rows += [(200 + i, texts[i + 1][1], None, None, None, None, None, None) for i in range(0, 30, 3)]
    rows += [(300, None, None, None, None, None, None, None), (301, "", "en", "s0", 0, False, "", 2), rows[4], rows[4]]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(120)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_one_after_another(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, folder)
        if stage is not corpus_pipeline.encode:
            assert docs.columns == before.columns, name
            assert docs.exceptAll(before).isEmpty(), name
        docs = corpus_pipeline.stored(docs, "tested-stage")
        counts.append(docs.count())
        if stage is corpus_pipeline.reject_poor:
            kept = {r["doc_id"] for r in docs.collect()}
            assert all((i in kept) == (i % 3 > 0) for i in range(120, 150))
        if stage is corpus_pipeline.drop_copies:
            texts = [r["text"] or "" for r in docs.collect()]
            assert len(texts) == len(set(texts))
    assert counts[0] > counts[1] > counts[2] >= counts[3] > counts[4] == counts[5]
    assert docs.where("NOT decodes OR n_tokens = 0").isEmpty()


def test_stages_on_no_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0, name


def test_scores_do_not_depend_on_the_neighbours():
    rng = random.Random(3)
    texts = [bytes(rng.choices(b"abc #\n", k=rng.choice([0, 3, 251, 252, 256, 700, 300_000]))) for _ in range(60)]
    net = train(texts, np.arange(60) % 2.0, 0.5, epochs=2)
    alone = [net.probabilities([t])[0] for t in texts]
    assert net.probabilities(texts).tolist() == alone == net.probabilities(texts[::-1]).tolist()[::-1]
    assert net.probabilities(texts, at_once=1000).tolist() == alone
