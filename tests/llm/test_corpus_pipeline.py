import random

import pytest

import corpus_pipeline
from lanewise.llm.queries import read_table
from tests.llm.samples import DOCUMENT_SCHEMA, documents, frame, sentence


def corpus(spark, rows):
    return spark.createDataFrame([(*row, len(row[1] or "")) for row in rows], f"{DOCUMENT_SCHEMA}, n_chars long")


def test_documents_without_language_labels_stay(spark):
    docs = corpus(spark, [(1, "Some words.", None, ""), (2, "été", None, ""), (3, "12 + 3_4", None, ""), (4, None, None, ""), (5, "", None, "")])
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2] and kept.columns == docs.columns


def test_cuts_drop_only_the_characters_they_went_through(spark):
    # Made-up texts with deliberately odd characters; the last bytes of "é" and "ĩ" are equal.
    passage = " a passage of more than fifty bytes that both of the documents have"
    docs = corpus(spark, [(1, f"First é{passage}", "en", ""), (2, f"Odd \ufffd and \x1a and \x1ab stay ĩ{passage}", "en", "")])
    kept = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_text(spark, docs, "").collect()}
    assert kept == {1: f"First é{passage}", 2: "Odd \ufffd and \x1a and \x1ab stay "}


@pytest.fixture(scope="module")
def folder(spark, scratch):
    """Documents with columns that clash with the operators' own, and a benchmark."""
    folder = f"{scratch}/pipeline"
    rng = random.Random(12)
    leaked = sentence(rng, 15)
    rows = [*documents(4, 40), (501, f"{sentence(rng, 30)} {leaked}", "en", "leak"), (503, f"only here {sentence(rng, 40)}", "en", "clean")]
    wide = frame(spark, rows).selectExpr("*", "length(text) as n_chars", "concat('u', doc_id) as url", "doc_id * 0.5 as score", "'mine' as kept", "array(doc_id) as spans")
    wide.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stages_keep_all_columns(spark, folder, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = read_table(spark, folder, "documents")
    before = {r.doc_id: r for r in docs.collect()}
    kept = stage(spark, docs, folder)
    assert kept.columns == docs.columns
    found = kept.collect()
    assert 0 < len(found) <= len(before) and 503 in {r.doc_id for r in found}
    for r in found:
        own = before[r.doc_id]
        assert (r.lang, r.source, r.url, r.score, r.kept, r.spans) == (own.lang, own.source, own.url, own.score, own.kept, own.spans)
        assert r.n_chars == (None if own.text is None and r.text is None else len(r.text))
    assert stage(spark, docs.where("false"), folder).count() == 0


def test_whole_pipeline(spark, folder):
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    docs = {r.doc_id: r.text for r in read_table(spark, folder, "documents").collect()}
    assert 501 not in found and found[503].text == docs[503]
    texts = [r.text for r in found.values() if r.text]
    assert len(texts) == len(set(texts)) and all(r.n_tokens * 4 == len(r.token_ids) for r in found.values())
