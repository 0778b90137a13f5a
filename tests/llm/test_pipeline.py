import corpus_pipeline
from tests.llm.support import data_dir
from wattpath.llm.queries import read_table
from wattpath.workspace import stage


def test_each_stage_drops_its_injected_bad_documents(spark, odd):
    sf_dir = data_dir("sf0.01")
    corpus_df = read_table(spark, sf_dir, "documents")
    high_quality_df = corpus_df.join(
        read_table(spark, sf_dir, "labels").filter("quality = 1"), "doc_id"
    )
    original = high_quality_df.orderBy("n_chars").tail(1)[0]
    # Synthetic corruptions and duplicates of one high-quality text, keyed by the stage that drops them.
    injected_by_stage = {
        "quality_classifier": {5001: original.text.replace(" ", "$$$ ")},
        "quality_rules": {5002: original.text[:90]},
        "simhash_near_dedup": {5003: original.text, 5004: original.text + " indeed"},
    }
    rows = [
        row for texts_by_id in injected_by_stage.values() for row in texts_by_id.items()
    ]
    injected_df = spark.createDataFrame(rows, "doc_id long, text string")
    docs_df = odd.withColumn("doc_id", odd.doc_id - 100)
    for df in (corpus_df, injected_df):
        docs_df = docs_df.unionByName(df, allowMissingColumns=True)

    columns = docs_df.columns
    remaining_injected_ids = {doc_id for doc_id, _ in rows}
    for name, stage_fn in corpus_pipeline.STAGES[:-1]:
        docs_df = stage(stage_fn(spark, docs_df, sf_dir))
        ids = {row.doc_id for row in docs_df.select("doc_id").collect()}
        assert docs_df.columns == columns and original.doc_id in ids
        assert remaining_injected_ids - ids == set(injected_by_stage[name])
        remaining_injected_ids &= ids
    assert len(ids) > 750 and docs_df.filter("text IS NULL OR text = ''").isEmpty()
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs_df, sf_dir).collect()
    assert {piece.doc_id for piece in pieces} == ids


def test_empty_input_returns_no_pieces(spark, tmp_path):
    for name in ("documents", "labels"):
        df = read_table(spark, data_dir("sf0.001"), name)
        df.limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
