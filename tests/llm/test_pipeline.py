"""End-to-end test that each corpus pipeline stage removes exactly the expected content."""

import corpus_pipeline
from tests.llm.texts import EDGE_CASE_ROWS, documents, make_text, replace_words
from tests.support import make_df, rows


def test_each_stage_removes_only_expected_content(spark, tmp_path, monkeypatch):
    # "grobnak" is a synthetic toxic term used only for testing.
    toxic = {
        n: " grobnak ".join(make_text(10 * n + k, 9) for k in range(5))
        for n in range(100, 130)
    }
    clean = {n: make_text(n, 80) for n in range(60)}
    footer = make_text(70, 20)
    question = make_text(71, 30)
    injected = {
        200: f"{make_text(72, 50)}\n{footer}",
        201: f"{make_text(73, 50)}\n{footer}",
        202: clean[0],
        203: replace_words(clean[1], [40]),
        204: f"{make_text(74, 50)} {replace_words(question, range(0, 30, 5))}",
    }
    data = [*(clean | toxic | injected).items(), *EDGE_CASE_ROWS]
    labels = [(n, int(n in toxic)) for n in (clean | toxic) if n != 129]
    tables = {
        "documents": documents(spark, data).selectExpr(
            "*", "bigint(length(text)) AS n_chars"
        ),
        "labels": make_df(spark, "doc_id long, toxic int", labels),
        "benchmark": make_df(spark, "item_id long, text string", [(1, question)]),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))

    stage_inputs = []

    def capture_input(stage):
        def wrapper(session, docs_df, data_dir):
            assert docs_df.dtypes == tables["documents"].dtypes
            stage_inputs.append(rows(docs_df, "doc_id", "text", "n_chars"))
            return stage(session, docs_df, data_dir)

        return wrapper

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    packed_df = corpus_pipeline.run(spark, str(tmp_path))

    ids = [{row[0] for row in docs} for docs in stage_inputs]
    assert [ids[i] - ids[i + 1] for i in range(4)] == [set(toxic), {202}, {203}, {204}]
    assert (201, make_text(73, 50), len(make_text(73, 50))) in stage_inputs[2]
    assert [
        row[:2] for row in stage_inputs[4][-len(EDGE_CASE_ROWS) :]
    ] == EDGE_CASE_ROWS
    assert rows(packed_df.filter("piece = 0"), "doc_id") == [
        row[:1] for row in stage_inputs[4]
    ]
