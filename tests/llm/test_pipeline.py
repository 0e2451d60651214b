"""The whole chain of stages on the small test tables, and single stages on texts made up for the tests."""

from __future__ import annotations

import corpus_pipeline
from yardline.llm import common
from yardline.llm.common import stored


def test_each_stage_keeps_columns_and_clean_documents(spark, sf_odd):
    docs = spark.read.parquet(f"{sf_odd}/documents.parquet")
    total = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs.columns, stored(stage(spark, docs, sf_odd), "stage")
        assert docs.columns == before, name
    assert 0.8 * total < docs.count() < total
    packed = corpus_pipeline.packed(spark, docs, sf_odd)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_near_duplicates_go_by_row_and_not_by_id(spark):
    words = [" ".join(f"{topic}{i}" for i in range(40)) for topic in ("sea", "hill", "town", "wood")]
    sea, hill, town, wood = words
    docs = spark.createDataFrame(
        [(5, sea), (5, hill), (5, hill), (2, sea), (None, town), (None, wood), (None, wood), (None, hill)],
        "doc_id long, text string")
    kept = corpus_pipeline.one_of_each(spark, docs, "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(2, sea), (5, hill), (None, town), (None, wood)], key=str)


def test_benchmark_passages_go_by_row_and_not_by_id(spark, scratch_dir):
    passage = "one two three four five six seven eight nine ten"
    spark.createDataFrame([(7, passage)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = spark.createDataFrame([(None, f"see {passage}"), (None, "clean"), (3, passage), (3, "clean too")],
                                 "doc_id long, text string")
    kept = corpus_pipeline.without_benchmarks(spark, docs, scratch_dir)
    assert sorted(r.text for r in kept.collect()) == ["clean", "clean too"]


def test_texts_without_letters_go_where_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "", None), (3, "12 ½ _!", None), (4, "7 é", None), (5, "語", None)],
                                 "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert sorted(map(tuple, kept.collect())) == [(4, "7 é", None), (5, "語", None)]


def test_rows_are_picked_with_and_without_bitmaps(spark, monkeypatch):
    """A column that is named as the row number stays as it is."""
    docs = spark.range(0, 70_000, 1, 3).selectExpr("id", "id * 2 as _row", "'x' as marks")
    rows = common.numbered(docs, "rows", common.free_name(docs))
    chosen = rows.where("id % 7 = 3")
    for size in (common.BITMAP_BYTES, 0):
        monkeypatch.setattr(common, "BITMAP_BYTES", size)
        kept, left = (common.pick_rows(rows, chosen, "_row_", keep) for keep in (True, False))
        assert kept.columns == [*docs.columns, "_row_"]
        assert kept.where("id % 7 = 3 and _row = id * 2").count() == kept.count() == 10_000
        assert left.where("id % 7 != 3").count() == left.count() == 60_000


def test_a_column_named_like_row_numbers_survives_the_pipeline(spark, scratch_dir):
    words = [" ".join(f"{topic}{i}" for i in range(40)) for topic in ("sea", "hill")]
    docs = spark.createDataFrame([(2, words[0], 7), (1, words[0], 8), (3, words[1], 9)], "doc_id long, text string, _row int")
    assert sorted(map(tuple, corpus_pipeline.one_of_each(spark, docs, "").collect())) == [(1, words[0], 8), (3, words[1], 9)]
