from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import functions as F

import corpus_pipeline
from cabmetrics.llm.storage import shared_folder
from tests.llm.conftest import prose, sentences


def test_each_stage_takes_effect(spark, as_documents, tmp_path):
    clean = [sentences(i, 4 + i % 9) for i in range(300)]
    item = prose(1000, 30)
    near = clean[8].split()
    near[20] = "changed"
    texts = [*clean, clean[0].replace(" ", "  ", 3), " ".join(near), f"{sentences(1001, 3)} {item}.", *["@@ ## " * 40 + str(i) for i in range(60)]]
    docs = as_documents(texts, ["a"] * len(texts))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(0, 300, 2)], "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    tables = Path(urlparse(shared_folder(docs)).path) / "tables"
    before = set(tables.glob("*"))
    kept = corpus_pipeline.run(spark, str(tmp_path))
    # One table for each stage but the last, and what the last one computes the mix from.
    assert len(set(tables.glob("*")) - before) == len(corpus_pipeline.STAGES) - 1 + 3
    assert kept.columns == docs.columns
    assert [r.doc_id for r in kept.orderBy("doc_id").collect()] == list(range(300))


def test_odd_documents_pass_through(spark, as_documents, odd_texts, tmp_path):
    docs = as_documents([*odd_texts, *[sentences(i, 5) for i in range(20)]])
    docs = docs.unionByName(docs.where("doc_id in (3, 20)")).unionByName(docs.where("doc_id = 21").withColumn("doc_id", F.lit(None).cast("long")))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, None)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.run(spark, str(tmp_path))
    ids = [r.doc_id for r in kept.collect()]
    # Of copies and near copies one stays; a row without an id does in any case.
    assert kept.columns == docs.columns and set(ids) == {0, 2, 3, 5, 7, 9, 11, 12, 13, *range(14, 34), None}
    assert ids.count(3) == ids.count(20) == 2

    docs.where("false").write.parquet(f"{tmp_path}/none/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{tmp_path}/{name}.parquet").write.parquet(f"{tmp_path}/none/{name}.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").collect() == []


def test_documents_stay_where_no_label_tells_what_is_good(spark, as_documents, tmp_path):
    docs = as_documents([sentences(i, 4) for i in range(20)])
    spark.createDataFrame([], "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.keep_good_documents(spark, docs, str(tmp_path)).count() == 20
