"""The pipeline from raw documents to packed sequences on a small odd table."""

import random

import corpus_pipeline


def test_each_stage_does_its_work(spark, scratch_dir):
    rng = random.Random(8)
    good = "the market report shows that prices of bonds and shares rose while rates fell in spring".split()
    junk = "click here free win now cheap offer best deal xxx buy online bonus cash".split()
    # Made-up documents: good ones, junk, copies, a phone number, missing and empty texts.
    texts = [" ".join(rng.choices(good if k % 2 else junk, k=60)) for k in range(400)]
    texts += [texts[1], texts[3] + " more", "Call +1 974 555 1234. " + " ".join(rng.choices(good, k=60)), None, ""]
    folder = f"{scratch_dir}/in"
    docs = spark.createDataFrame([(k, t, "en", "s", len(t or ""), "own", "own") for k, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long, "
                                 "score string, spans string")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, k % 2, 0) for k in range(300)], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")

    kept = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        before, kept = kept.count(), stage(spark, kept, folder)
        assert kept.columns == docs.columns and kept.where("score != 'own' or spans != 'own'").isEmpty()
        assert 150 < kept.count() <= before
    rows = {r.doc_id: r.text for r in kept.collect()}
    assert not {k for k in rows if k < 400 and k % 2 == 0}
    assert {1, 3, 5, 399} <= rows.keys() and not {400, 401} & rows.keys()
    assert rows[402].startswith("Call [phone]. ")
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == rows.keys()
