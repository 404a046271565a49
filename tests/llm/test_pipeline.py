"""The corpus pipeline on the smallest tables."""

import pytest

import corpus_pipeline


def test_stages_keep_columns_and_pack_everything(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001).checkpoint()
        assert docs.columns == columns, name
        if name != "mixing":
            assert 0.5 * before < docs.count() <= before
            assert docs.count() == docs.select("doc_id").distinct().count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    written = corpus_pipeline.run(spark, sf0001)
    assert written.count() == packed.count()
    assert written.where("octet_length(ids) = 4 * length").count() == packed.count()


@pytest.mark.parametrize("rows", [0, 60])
def test_odd_columns_and_rows(spark, scratch_dir, rows):
    names = ["digest", "slot", "size", "place", "of", "at", "pass", "end", "full", "pace", "kind", "id", "salt", "row", "length", "a.b"]
    docs = spark.range(rows).selectExpr(
        "id AS doc_id", "CASE WHEN id % 5 = 0 THEN NULL WHEN id % 5 = 1 THEN '' ELSE concat('some words of text ', id) END AS text",
        "CASE WHEN id % 3 > 0 THEN 'web' END AS source", *[f"CASE WHEN id % 2 = 0 THEN 'x' END AS `{n}`" for n in names])
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.range(0).selectExpr("id AS doc_id", "0 AS quality", "0 AS toxic").write.parquet(f"{scratch_dir}/labels.parquet")
    packed = corpus_pipeline.run(spark, scratch_dir)
    found = {r["doc_id"] for r in packed.collect()}
    # One of the empty texts stays; a source over its target gives only some of its documents.
    assert rows // 2 <= len(found) <= (rows and rows * 3 // 5 + 1)
    assert not rows or len({n for n in found if n % 5 < 2}) == 1
