"""The whole corpus pipeline on made-up documents."""

import random

import corpus_pipeline


def test_clean_texts_come_out_encoded_and_copies_go(spark, tmp_path):
    rng = random.Random(9)
    texts = [" ".join(f"w{rng.randrange(5000)}" for _ in range(60)) for _ in range(30)]
    near = texts[1].split()
    near[30] = "other"
    texts += [texts[0], texts[0].replace(" ", "\n"), " ".join(near), None, "", " \n", "too short", " ".join(["same words"] * 500)]
    rows = [(i, text, "en" if i % 2 else None, "ab"[i % 3 == 0], len(text or "")) for i, text in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    labels = spark.createDataFrame([(i, 1, None) for i in range(10)], "doc_id long, quality int, toxic int")
    for name, docs in (("some", rows), ("none", [])):
        spark.createDataFrame(docs, schema).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        labels.write.parquet(f"{tmp_path}/{name}/labels.parquet")
    encoded = corpus_pipeline.run(spark, f"{tmp_path}/some").collect()
    kept = {r.doc_id: r for r in encoded}
    # The copy with line breaks is as long as the first, so the smaller id stays.
    assert set(kept) == set(range(30))
    assert all(r.text == texts[r.doc_id] and r.piece_ids for r in encoded)
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
