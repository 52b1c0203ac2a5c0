"""The stages of the corpus pipeline on odd rows, made up for the test, and on an empty table."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from casetrail.llm.quality import learn_quality, score_quality

COLUMNS = "doc_id bigint, text string, lang string, source string, " \
          "key string, row string, mix string, severity string, size string, token_ids string"
CLASHING = ("k", "r", "m", None, "s", "t")
PROSE = " ".join(f"word{k}" for k in range(400))


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """A folder with labels of which documents -1 to -60 know both kinds, toxic ones being rare."""
    folder = str(tmp_path_factory.mktemp("labels"))
    labels = [(-k, int(k % 6 == 0), k % 2) for k in range(1, 61)]
    spark.createDataFrame(labels, "doc_id bigint, toxic int, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


def through_stages(spark, docs, root, folder):
    """Rows after each stage, by its name; each stage reads what the one before wrote."""
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
        kept[name] = docs.collect()
    return kept


def test_stages_on_odd_rows(spark, root, tmp_path):
    labelled = [(-k, f"{'vile slur' if k % 6 == 0 else 'kind greeting'} number {k} " * 5, "en", "web")
                for k in range(1, 61)]
    odd = [
        (1, PROSE, "en", "books"),
        (1, PROSE, "en", "books"),
        (2, PROSE.replace(" ", "\n"), None, None),
        (3, PROSE + " end", "en", "web"),
        (4, None, None, None),
        (5, "", "en", "web"),
        (None, " \t ", "en", "web"),
        (6, "long " * 300_000, "en", "books"),
    ]
    kept = through_stages(spark, spark.createDataFrame([(*r, *CLASHING) for r in labelled + odd], COLUMNS), root, str(tmp_path))
    for rows in list(kept.values())[:-1]:
        assert {tuple(r)[4:] for r in rows} == {CLASHING}
    clean = [r.doc_id for r in kept["toxicity"]]
    assert all(k % 6 for k in clean if k is not None and k < 0)
    assert len(clean) == 50 + len(odd)
    exact = [r for r in kept["exact_dedup"] if r.doc_id is None or r.doc_id > 0]
    assert sorted(len((r.text or "").split()) for r in exact) == [0, 400, 401, 300_000]
    near = [r for r in kept["near_dedup"] if r.text and r.text.startswith("word0")]
    assert len(near) == 1
    assert {r.doc_id for r in kept["mixing"]} <= {r.doc_id for r in kept["near_dedup"]}
    assert len(kept["encoding"]) == len(kept["mixing"]) and all(r.lossless for r in kept["encoding"])


def test_stages_on_an_empty_table(spark, root, tmp_path):
    kept = through_stages(spark, spark.createDataFrame([], COLUMNS), root, str(tmp_path))
    assert set(map(len, kept.values())) == {0}


def test_quality_without_labelled_documents(spark, root):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id bigint, text string")
    model = learn_quality(docs, spark.read.parquet(f"{root}/labels.parquet"))
    assert [r.score for r in score_quality(docs, model).collect()] == [0.5, 0.5]


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies])
def test_no_text_is_lost_when_the_number_of_cores_changes(spark, root, tmp_path, stage):
    rows = [(k, f"{k % 3000} " * 9) for k in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(2)
    docs.write.option("parquet.block.size", 8192).option("parquet.page.row.count.limit", 100).parquet(f"{tmp_path}/docs")
    settings = {"spark.sql.files.openCostInBytes": "1", "spark.sql.leafNodeDefaultParallelism": "2"}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        docs = spark.read.parquet(f"{tmp_path}/docs")
        before, kept = docs.rdd.getNumPartitions(), stage(spark, docs, root)
        spark.conf.set("spark.sql.leafNodeDefaultParallelism", "40")
        assert spark.read.parquet(f"{tmp_path}/docs").rdd.getNumPartitions() > before
        texts = [r.text for r in kept.select("text").collect()]
        assert len(texts) == len(set(texts)) and (stage is corpus_pipeline.drop_near_copies or len(texts) == 3000)
    finally:
        for name in settings:
            spark.conf.unset(name)
