"""The whole corpus pipeline on a small table with odd rows."""

import corpus_pipeline
from churnlab.llm.tables import read_table


def test_every_stage_works_on_what_the_one_before_kept(spark, odd):
    docs = read_table(spark, odd, "documents")
    kept, columns = docs, docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        done = stage(spark, kept, odd)
        assert done.columns == columns, name
        ids = {r.doc_id for r in done.select("doc_id").collect()}
        assert ids and ids <= {r.doc_id for r in kept.select("doc_id").collect()}, name
        kept = done
    encoded = corpus_pipeline.run(spark, odd)
    assert encoded.count() > 0
