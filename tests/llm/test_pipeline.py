"""End-to-end pipeline tests on a synthetic corpus with injected test cases."""

from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from reelmill.llm import queries
from reelmill.llm.pretokens import vocabulary_path
from tests.llm.support import make_documents, replace_random_words, make_random_text
from tests.support import create_df, collect_sorted_rows


def write_corpus(spark, data_dir, texts: list[tuple], labels: list[tuple]) -> str:
    make_documents(spark, *texts).write.parquet(f"{data_dir}/documents.parquet")
    labels_df = create_df(spark, "doc_id long, quality int, toxic int", *labels)
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_removes_only_its_target_cases(spark, tmp_path):
    texts = {
        doc_id: make_random_text(100, doc_id) + " blärg" * (doc_id % 4 == 0)
        for doc_id in range(120)
    }
    labels = [(doc_id, 1, int(doc_id % 4 == 0)) for doc_id in range(80)] + [
        (81, None, None)
    ]
    texts |= {
        200: texts[1],
        201: replace_random_words(texts[2], 1, 1),
        202: None,
        203: "",
        None: make_random_text(9, 300),
    }
    texts |= {204: "write to ann@mill.example soon", 205: make_random_text(20_000, 301)}
    data_dir = write_corpus(spark, tmp_path, [*texts.items(), (3, texts[3])], labels)

    ids_by_doc: dict = {}
    for doc_id, _, ids in collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir), "doc_id", "start", "ids"
    ):
        ids_by_doc.setdefault(doc_id, []).extend(np.frombuffer(ids, "<u4").tolist())

    texts[204] = "write to [EMAIL] soon"
    expected_doc_ids = texts.keys() - {*range(0, 120, 4), 1, 201, 202}
    tokenizer = Tokenizer.from_file(vocabulary_path(queries.WORD_VOCABULARY))
    assert ids_by_doc == {
        doc_id: [*tokenizer.encode(texts[doc_id]).ids, queries.END_ID]
        for doc_id in expected_doc_ids
    }


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert (
        collect_sorted_rows(
            corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], []))
        )
        == []
    )
