"""All stages over a small made-up corpus: what should go goes, all else stays."""

import random

import corpus_pipeline
from pyspark.sql import functions as F

SECRET = "password = made0up9for8this7test"  # invented for this test


def test_stages_remove_and_mask_what_they_should(spark, tmp_path):
    draw = random.Random(11)
    words = ["".join(draw.choice("abcdefghijklmnoprstuvw") for _ in range(draw.randint(2, 9))) for _ in range(3000)]
    prose = lambda n: " ".join(draw.choice(words) for _ in range(n)) + "."
    texts = {i: prose(60) for i in range(40)}
    item = prose(30)
    texts |= {50: texts[7], 51: f"{prose(30)} {item} {prose(30)}", 52: f"{prose(40)} {SECRET} {prose(20)}", 53: "too short", 54: None, 55: "same words " * 60}
    rows = [(i, t, "en", "a", len(t or "")) for i, t in texts.items()] + [(3, texts[3], "en", "a", len(texts[3]))]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path))
    kept = {r.doc_id: r for r in found.collect()}
    assert found.count() == len(kept) and sorted(kept) == [*range(40), 52]
    assert all(kept[i].text == texts[i] for i in range(40))
    assert "made0up9" not in kept[52].text and kept[52].n_chars == len(kept[52].text)
    assert found.filter(F.col("decoded_sha256") != F.sha2("text", 256)).count() == 0


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
