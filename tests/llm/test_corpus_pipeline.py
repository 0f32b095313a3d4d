from collections import Counter

import corpus_pipeline
from shoptrail.llm import bpe, queries
from shoptrail.llm.definitions import (
    EXACT_DUPLICATES_SQL,
    JACCARD_COMPONENTS_SQL,
    QUALITY_VERDICTS_SQL,
)
from tests.compare import read_input_records, to_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    random_text,
    run_sql,
    write_documents,
)
from tests.llm.test_bpe import make_reference_encoder


def test_each_stage_matches_reference_on_previous_stage_output(
    spark, sample_dir, tmp_path_factory
):
    def make_sql_reference(query, condition):
        return lambda input_dir: run_sql(
            input_dir, f"SELECT doc_id FROM ({query}) WHERE {condition}"
        )

    references = [
        make_sql_reference(QUALITY_VERDICTS_SQL, "kept"),
        make_sql_reference(EXACT_DUPLICATES_SQL, "kept"),
        make_sql_reference(JACCARD_COMPONENTS_SQL, "doc_id = component_id"),
        lambda input_dir: queries.source_mixture(spark, input_dir),
    ]
    originals, input_dir = {
        doc["doc_id"]: doc for doc in read_input_records(sample_dir, "documents")
    }, sample_dir
    for (name, stage), reference in zip(corpus_pipeline.STAGES, references):
        docs_df = queries.documents(spark, input_dir)
        output_docs = to_records(stage(spark, docs_df, sample_dir))
        assert Counter(doc["doc_id"] for doc in output_docs) == Counter(
            row["doc_id"] for row in to_records(reference(input_dir))
        )
        assert (
            all(doc == originals[doc["doc_id"]] for doc in output_docs)
            and 0 < len(output_docs) < docs_df.count()
        )
        input_dir = write_documents(
            tmp_path_factory.mktemp(name), (tuple(doc.values()) for doc in output_docs)
        )

    encode = make_reference_encoder(bpe.Vocabulary.read(queries.VOCABULARY_FILE))
    tokens_df = corpus_pipeline.STAGES[-1][1](
        spark, queries.documents(spark, input_dir), sample_dir
    )
    assert sorted(row[:2] for row in tokens_df.collect()) == sorted(
        (doc["doc_id"], encode(doc["text"])) for doc in output_docs
    )


def test_pipeline_handles_edge_case_rows_end_to_end(spark, tmp_path):
    valid_text = random_text("good", 200)
    long_text = random_text("long", 30_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (1, valid_text),
        (2, valid_text),
        (2, valid_text),
        (3, apply_random_edits(valid_text, 0, 2) + " end"),
    ]
    rows += [
        (None, random_text("nameless", 80), "en", None),
        (4, long_text, None, "src1"),
    ]
    assert {
        row.doc_id
        for row in corpus_pipeline.run(spark, write_documents(tmp_path, rows)).collect()
    } == {None, 2, 4}


def test_empty_input_returns_no_tokens(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).collect() == []
