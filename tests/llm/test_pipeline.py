"""Tests for each stage of the corpus pipeline. The documents are synthetic and the credential is fake."""

import os
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from netloft.sources.tables import store
from tests.llm.texts import generate_text, with_clashing_columns, words
from tests.support import collect_rows, table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_transforms_documents_and_handles_edge_cases(spark, tmp_path):
    clean = {doc_id: generate_text(doc_id, 400) for doc_id in range(300)} | {
        300: generate_text(300, 60_000)
    }
    clean[301] = (
        f'{generate_text(301, 200)} password = "madeup12345" {generate_text(302, 50)}'
    )
    duplicates = {400: clean[1], 401: f"{clean[2]} One more line."}
    low_quality = {500 + seed: " | ".join(words(seed, 200)) for seed in range(20)} | {
        600: None,
        601: "",
    }
    rows = [
        (
            doc_id,
            text,
            None,
            ["hot", "hot", "hot", "cold", None][doc_id % 5],
            len(text or ""),
        )
        for doc_id, text in (clean | duplicates | low_quality).items()
    ]
    docs_df = with_clashing_columns(table(spark, DOCUMENTS_SCHEMA, [*rows, rows[3]]))
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_columns = docs_df.columns
        docs_df = store(stage(spark, docs_df, str(tmp_path)), f"{tmp_path}/{name}")
        assert (
            docs_df.columns == input_columns
            and docs_df.filter("n_chars != length(text)").isEmpty()
        )
        stage_outputs.append(dict(collect_rows(docs_df.select("doc_id", "text"))))
    redacted = clean | {301: clean[301].replace("madeup12345", "<SECRET>")}
    assert stage_outputs[:3] == [clean | duplicates, clean, redacted]
    assert stage_outputs[3].items() < redacted.items()
    assert sum(
        doc_id % 5 < 3 for doc_id in redacted.keys() - stage_outputs[3].keys()
    ) > 0.9 * (len(redacted) - len(stage_outputs[3]))

    segments = sorted(
        collect_rows(corpus_pipeline.pack_sequences(spark, docs_df, str(tmp_path)))
    )
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    )
    assert {segment[0] for segment in segments} == set(stage_outputs[3])
    token_ids = np.frombuffer(
        b"".join(segment[-1] for segment in segments if segment[0] == 4), "<u4"
    )
    assert token_ids.tolist() == [
        *tokenizer.encode(clean[4], add_special_tokens=False).ids,
        1,
    ]


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    table(spark, DOCUMENTS_SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
