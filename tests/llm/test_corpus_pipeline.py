"""End-to-end tests for the corpus pipeline. The toxic texts and credentials are synthetic."""

import corpus_pipeline
from clickloom.llm.corpus import read_table, stored
from clickloom.llm.sentence_pieces import Tokenizer
from tests.comparing import collect_records
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    generate_text,
    with_clashing_columns,
    apply_edits,
    write_tables,
)
from tests.llm.test_toxicity import generate_toxic_text


def test_each_stage_removes_exactly_its_target_content(spark, tmp_path):
    benchmark_text = generate_text(30, seed=1)
    clean = EDGE_CASE_TEXTS | {n: generate_text(100, n) for n in range(100, 400)}
    toxic = {n: generate_toxic_text(n) for n in range(400, 450)}
    duplicates = {500: clean[100], 501: apply_edits(clean[101], 1, seed=1)}
    contaminated = {600: f"{generate_text(50, seed=2)} {benchmark_text}"}
    with_secrets = {700: f"{generate_text(50, seed=3)} password=hunter2hunter2"}
    texts = clean | toxic | duplicates | contaminated | with_secrets
    labels = [(n, int(n in toxic)) for n in range(100, 440)]
    rows = [*texts.items(), (102, texts[102]), (None, "nameless")]
    data_dir = write_tables(tmp_path, rows, [(1, benchmark_text)], labels)

    docs = with_clashing_columns(read_table(spark, data_dir, "documents"))
    expected_dtypes = docs.dtypes
    expected_ids = {*texts, None}
    *filters, (_, tokenize) = corpus_pipeline.STAGES
    for (name, stage), dropped_ids in zip(
        filters, [toxic, [*duplicates, None], contaminated, []], strict=True
    ):
        docs, expected_ids = stored(
            stage(spark, docs, data_dir), name
        ), expected_ids - set(dropped_ids)
        assert docs.dtypes == expected_dtypes
        assert {row["doc_id"] for row in collect_records(docs)} == expected_ids

    masked_text = with_secrets[700].replace("hunter2hunter2", "[SECRET]")
    assert collect_by_doc_id(docs, "n_chars")[700] == len(masked_text)
    decoded = collect_by_doc_id(
        Tokenizer().decode(tokenize(spark, docs, data_dir)), "text"
    )
    assert decoded == {doc_id: text or "" for doc_id, text in clean.items()} | {
        700: masked_text
    }


def test_empty_tables_produce_empty_result(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_tables(tmp_path))
    assert result_df.isEmpty() and result_df.columns == [
        "doc_id",
        "token_ids",
        "round_trip",
    ]
