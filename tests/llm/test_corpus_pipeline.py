"""Each stage of the pipeline on small made-up documents with planted defects, and ids that are null or shared."""

import os
import tempfile

import corpus_pipeline
from tests.llm.helpers import SCHEMA, documents, prose


def _tables(spark, docs, labels=(), items=()):
    folder = tempfile.mkdtemp(prefix="corpus-", dir="/tmp")
    docs.write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame(list(labels), "doc_id long, quality int").write.parquet(os.path.join(folder, "labels.parquet"))
    spark.createDataFrame(list(items), "item_id long, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))
    return folder


def _kept(stage, spark, docs, **tables):
    left = stage(spark, docs, _tables(spark, docs, **tables))
    assert left.columns == docs.columns
    return sorted((r.doc_id is None, r.doc_id or 0, r.text or "") for r in left.collect())


def _named(*rows):
    return sorted((k is None, k or 0, t or "") for k, t in rows)


def test_one_row_of_each_group_stays_and_shared_or_null_ids_lose_no_other_text(spark):
    a, b, c, d = (prose(k, 80) for k in range(4))
    docs = documents(spark, [(5, a), (3, a + " end"), (3, b), (None, c), (None, c), (None, b), (7, d), (7, d), (8, ""), (9, None)])
    assert _kept(corpus_pipeline.one_of_each_group, spark, docs) == _named((3, a + " end"), (3, b), (None, c), (7, d), (8, ""), (9, None))


def test_only_the_row_that_holds_a_benchmark_item_goes(spark):
    item, a, b = prose(1, 30), prose(2, 60), prose(3, 60)
    docs = documents(spark, [(1, f"{a} {item} {b}"), (1, a), (None, f"{item} {b}"), (None, b), (2, None)])
    assert _kept(corpus_pipeline.without_benchmark_items, spark, docs, items=[(1, item), (2, None), (3, "")]) == _named((1, a), (None, b), (2, None))


def test_only_the_row_of_low_quality_goes(spark):
    good = [(k, prose(k, 90).capitalize() + ".") for k in range(60)]
    bad = [(k, "!!! $$$ 111 " * 30) for k in range(60, 120)]  # made up for the test
    shared = [(500, good[0][1] + " More."), (500, bad[0][1] + "$$$")]
    docs = documents(spark, good + bad + shared)
    kept = _kept(corpus_pipeline.good_documents, spark, docs, labels=[(k, int(k < 60)) for k in range(120)])
    assert kept == _named(*good, shared[0])


def test_a_passage_of_over_fifty_words_in_two_documents_is_cut_from_both(spark):
    passage, ends = prose(1, 60), [prose(k, 30) for k in range(2, 6)]
    docs = documents(spark, [(1, f"{ends[0]} {passage} {ends[1]}"), (2, f"{ends[2]} {passage} {ends[3]}"), (3, ends[0]), (4, None)])
    left = dict((k, t) for _, k, t in _kept(corpus_pipeline.without_repeated_passages, spark, docs))
    assert all(passage[10:-10] not in left[k] and ends[2 * k - 2][:-8] in left[k] for k in (1, 2))
    assert left[3] == ends[0] and left[4] == ""


def test_a_whole_run_packs_every_clean_document_and_an_empty_table_gives_no_batches(spark):
    item = prose(99, 30)
    good = [(k, prose(k, 90)) for k in range(30)]
    bad = [(k, "!!! $$$ 111 " * 30 + str(k)) for k in range(30, 60)]  # made up for the test
    docs = documents(spark, good + bad + [(70, good[4][1]), (71, f"{prose(71, 60)} {item}")])
    folder = _tables(spark, docs, [(k, int(k < 30)) for k in range(60)], [(1, item)])
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").collect()} == {k for k, _ in good}
    assert corpus_pipeline.run(spark, _tables(spark, spark.createDataFrame([], SCHEMA))).count() == 0
