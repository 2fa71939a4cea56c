import pytest

import corpus_pipeline
from playerpulse.sources.store import TableStore


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stages_keep_the_columns_and_pass_on_fewer_documents(spark, request, scratch, folder):
    data_dir = request.getfixturevalue(folder)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns, left, store = docs.columns, docs.count(), TableStore(spark, f"{scratch}/stages-{folder}")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        store.write(name.replace(" ", "-"), stage(spark, docs, data_dir))
        docs = store.read(name.replace(" ", "-"))
        assert docs.columns == columns and 0 < docs.count() <= left
        left = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert packed.select("doc_id").distinct().count() == left
    assert packed.where("length(ids) = 4 * length").count() == packed.count()
