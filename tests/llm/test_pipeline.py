"""The stages of the corpus pipeline, one after the other, on made-up and on given documents."""

import shutil

import corpus_pipeline as pipeline


def test_stages_keep_their_promises(spark, data_root, tmp_path):
    """Given documents with invented ones: copies, an empty and a NULL text, and a very long one."""
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    clean = docs.join(spark.read.parquet(f"{data_root}/sf0.001/labels.parquet").where("quality = 1 and toxic = 0"), "doc_id").orderBy("doc_id").first()
    long = " ".join(f"{clean.text} {k}" for k in range(3 * (1 << 20) // len(clean.text)))
    texts = [long, clean.text, clean.text + " end", "", None]
    extra = spark.createDataFrame([(10_000 + k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    docs.unionByName(extra, allowMissingColumns=True).write.parquet(str(tmp_path / "documents.parquet"))
    for name in ("labels", "benchmark"):
        shutil.copy(data_root / "sf0.001" / f"{name}.parquet", tmp_path)
    kept = spark.read.parquet(str(tmp_path / "documents.parquet"))
    counts = [kept.count()]
    for name, step in pipeline.STAGES[:-1]:
        before = {r.doc_id for r in kept.select("doc_id").collect()}
        kept = pipeline.stage(step(spark, kept, str(tmp_path)), "test-stage")
        after = {r.doc_id for r in kept.select("doc_id").collect()}
        assert kept.columns == docs.columns and after <= before
        if name == "near duplicates":
            assert not {10_001, 10_002} & after  # copies of an earlier document
        counts.append(len(after))
    assert counts[0] > counts[1] > counts[-1] > 100
    packed = pipeline.packing(spark, kept, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {r.doc_id for r in kept.select("doc_id").collect()}
    fill = {}
    for r in packed:
        fill[r.sequence_id] = fill.get(r.sequence_id, 0) + r.length
    assert max(fill.values()) <= 2048
