"""The whole pipeline on a small corpus made up for the test."""

import corpus_pipeline
from boardlens.llm import byte_bpe


def test_stages_take_effect(spark, tmp_path):
    calm = [f"document {i} tells of " + " ".join(f"thing{i * 31 + k}" for k in range(40))
            for i in range(300)]
    rows = [(i, t + (" you are a blockhead. blockhead!" if i % 6 == 0 else ""), f"s{i % 2}")
            for i, t in enumerate(calm)]
    rows += [(400 + i, calm[i], "s1") for i in range(1, 6)]
    rows += [(500 + i, calm[i] + " and more", "s0") for i in range(1, 6)]
    rows += [(600, None, "s0"), (601, "", None)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i % 6 == 0)) for i in range(0, 300)],
                          "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    texts = {r.text for r in out}
    assert not any("blockhead" in (t or "") for t in texts)
    # One of each text and its near copy is left, and it may be taken several times.
    for i in range(1, 6):
        assert len({r.doc_id for r in out if r.doc_id in (i, 400 + i, 500 + i)}) <= 1
    assert len({r.doc_id for r in out}) > 120
    bpe = byte_bpe.ByteBpe(byte_bpe.read_ranks(byte_bpe.default_vocabulary()))
    lengths = {r.text: len(r.token_ids) for r in out}
    assert all(bool(t) == bool(n) for t, n in lengths.items()) and bpe.pad > max(
        x for r in out for x in r.token_ids)
