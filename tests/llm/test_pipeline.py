"""The stages of the corpus pipeline on a small corpus."""

from corpus_pipeline import STAGES, run

from saleslake.llm.queries import table


def test_stages_keep_columns_and_feed_each_other(spark, sf001):
    docs = table(spark, sf001, "documents")
    sizes = [docs.count()]
    for _, stage in STAGES[:-1]:
        docs, before = stage(spark, docs, sf001), docs
        assert docs.schema == before.schema
        assert not docs.join(before, "doc_id", "left_anti").count()
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] >= sizes[3] > 0
    assert run(spark, sf001).count() == sizes[-1]


def test_whole_pipeline_on_odd_tables(spark, odd_dir):
    rows = sorted(run(spark, odd_dir).select("start", "n_tokens").collect())
    assert all(a.start + a.n_tokens == b.start for a, b in zip(rows, rows[1:])) and rows
