"""End-to-end pipeline tests on synthetic documents, and empty-input tests for every job."""

import pytest

import corpus_pipeline
from dewline.folders import resolve_read_path
from dewline.llm import jobs
from tests.llm.support import collect_by_id, generate_text, write_corpus
from tests.llm.test_classifiers import insulting, junk
from tests.llm.test_tokens import reference_token_ids


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    clean = {doc_id: generate_text(doc_id, 5 + doc_id % 120) for doc_id in range(300)}
    low_quality = {doc_id: junk(doc_id) for doc_id in range(300, 400)}
    toxic = {doc_id: insulting(doc_id) for doc_id in range(400, 520)}
    duplicates = {600: clean[110], 601: f"{clean[111]} more"}
    # This is a dummy password, not a real credential.
    with_secret = {700: f"{generate_text(700, 900)} password = hunter22"}
    texts = clean | low_quality | toxic | duplicates | with_secret
    data_dir = write_corpus(
        tmp_path,
        documents=[
            (doc_id, text, "en", None, len(text)) for doc_id, text in texts.items()
        ],
        labels=[
            (doc_id, int(doc_id not in low_quality), int(doc_id in toxic))
            for doc_id in range(510)
        ],
    )
    pieces_df = corpus_pipeline.run(spark, data_dir, output_dir=f"{data_dir}/out")

    def read_stage_output(stage: str) -> dict:
        stage_df = spark.read.parquet(
            resolve_read_path(spark, f"{data_dir}/out/{stage}")
        )
        assert (
            stage_df.dtypes
            == spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
        )
        return collect_by_id(stage_df, "text")

    assert read_stage_output("quality") == clean | toxic | duplicates | with_secret
    assert read_stage_output("toxicity") == clean | duplicates | with_secret
    assert read_stage_output("near_duplicates") == clean | with_secret
    redacted = clean | {700: f"{generate_text(700, 900)} [SECRET]"}
    assert read_stage_output("secrets") == redacted
    token_counts = dict(zip(redacted, map(len, reference_token_ids(redacted.values()))))
    assert dict(pieces_df.groupBy("doc_id").sum("length").collect()) == token_counts


@pytest.mark.parametrize(
    "job",
    [
        jobs.scan_secrets,
        jobs.score_quality,
        jobs.score_toxicity,
        jobs.export_token_files,
        jobs.group_near_duplicates,
        jobs.round_trip_sentence_pieces,
        jobs.search_binary_codes,
        jobs.pack_documents,
        jobs.fingerprint_documents,
        jobs.extract_pages,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize(
    ("job", "predicted"), [(jobs.score_quality, 1), (jobs.score_toxicity, 0)]
)
def test_classifiers_accept_all_documents_when_labels_are_missing(
    spark, tmp_path, job, predicted
):
    data_dir = write_corpus(tmp_path, documents=[(1, "some text"), (2, None)])
    assert collect_by_id(job(spark, data_dir), "predicted") == {
        1: predicted,
        2: predicted,
    }
