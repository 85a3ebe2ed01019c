"""All stages on a small made-up corpus with one case for each of them."""

import corpus_pipeline


def test_stages_keep_clean_documents(spark, documents, prose, tmp_path):
    folder = str(tmp_path)
    item, passage = prose(40, 900), prose(60, 901)
    texts = [prose(80, k) + (" grunk" if k < 20 else "") for k in range(60)]  # "grunk" stands for an insult
    texts += [texts[30] + " more", prose(50, 70) + passage, prose(50, 71) + passage, prose(50, 72) + " " + item, None, "", passage]
    documents(texts).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, 1, int(k < 20)) for k in range(40)], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        before = docs
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == before.columns
        left.append({r.doc_id for r in docs.select("doc_id").collect()})
    clean = set(range(20, 60)) | {61, 62, 64, 65}
    assert left[0] == clean | {60, 63, 66}
    assert left[1] == clean | {63, 66}
    assert left[2] == clean | {63}  # nothing was left of the lone passage
    assert left[3] == left[4] == clean
    second = spark.read.parquet(f"{folder}/suffix_array_dedup").where("doc_id = 62").first()
    assert passage not in second.text and second.n_chars == len(second.text)
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == clean
