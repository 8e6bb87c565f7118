"""The corpus pipeline keeps clean documents and runs on odd and empty tables."""

from corpus_pipeline import STAGES, drop_unreadable, run


def test_stages_on_odd_rows(spark, odd_docs, no_docs, tmp_path):
    for docs in (odd_docs, no_docs):
        for k, (_, stage) in enumerate(STAGES):
            columns = docs.columns
            path = f"{tmp_path}/{len(columns)}-{k}"
            stage(spark, docs, "").write.parquet(path)
            docs = spark.read.parquet(path)
            assert k == len(STAGES) - 1 or docs.columns == columns
        assert docs.where("not round_trip").count() == 0


def test_run(spark, small):
    found = run(spark, small)
    assert found.count() > 150 and found.where("n_tokens = 0 or not round_trip").count() == 0


def test_texts_in_many_languages_stay(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet").where("lang is not null and length(text) > 1500")
    parts = {r.lang: r.text[:1500] for r in docs.orderBy("doc_id").collect()}
    assert len(parts) == 4
    noise = " ".join(chr(97 + i * i % 26) + chr(97 + i * 7 % 26) + chr(97 + i * i * i % 23) + "qxz"[i % 3] for i in range(800))
    mixed = [(-1, "\n".join(parts.values())), (-2, noise), (-3, "1 2 3 " * 100), (-4, "жщы " * 300)]
    rows = docs.select("doc_id", "text", "lang").union(spark.createDataFrame([(*r, None) for r in mixed], "doc_id long, text string, lang string"))
    kept = {r.doc_id for r in drop_unreadable(spark, rows, "").select("doc_id").collect()}
    assert kept == {r.doc_id for r in docs.select("doc_id").collect()} | {-1}
