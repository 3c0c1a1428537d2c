import random

import pytest

import corpus_pipeline
from leadloom.session import materialize
from tests.llm.support import random_text
from tests.support import table, collect_sorted

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, n_lines string"


def write_tables(spark, folder, documents, labels, benchmark) -> str:
    table(spark, DOCUMENTS_SCHEMA, documents).write.parquet(
        f"{folder}/documents.parquet"
    )
    table(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    table(spark, "item_id long, text string", benchmark).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(0)
    question = random_text(rng, 30)
    original = random_text(rng, 3000)
    texts = {doc_id: random_text(rng, 100) for doc_id in range(120)}
    # The toxic examples are synthetic test data.
    texts |= {doc_id: f"{texts[doc_id]} blockhead" for doc_id in range(30)}
    texts |= {doc_id: f"Follow us\n{texts[doc_id]}" for doc_id in range(60, 100)}
    texts |= {
        120: original,
        121: original,
        122: f"{original} indeed",
        123: f"{random_text(rng, 90)} {question}",
    }
    long_text = random_text(rng, 150_000)
    texts |= {
        124: None,
        125: "",
        126: f"{long_text} blockhead",
        127: f"{long_text}\nFollow us",
        128: long_text,
    }
    documents = [
        (
            doc_id,
            text,
            "en" if doc_id % 3 else None,
            f"site{doc_id % 2}",
            len(text or ""),
            "mine",
            "too",
        )
        for doc_id, text in [*texts.items(), (40, texts[40])]
    ]
    labels = [(doc_id, int(doc_id < 30)) for doc_id in range(5, 100)]
    folder = write_tables(spark, tmp_path, documents, labels, [(1, question)])
    docs, expected_ids = spark.read.parquet(f"{folder}/documents.parquet"), sorted(
        row[0] for row in documents
    )
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [[*range(30), 126], [], [40, 121, 122, 125, 128], [123]]
    ):
        result = materialize(stage(spark, docs, folder))
        for doc_id in removed_ids:
            expected_ids.remove(doc_id)
        assert result.dtypes == docs.dtypes
        assert collect_sorted(docs := result, "doc_id", "score", "n_lines") == [
            (doc_id, "mine", "too") for doc_id in expected_ids
        ]
    assert (
        docs.filter("contains(text, 'Follow us') or n_chars != length(text)").count()
        == 0
    )
    sampled_ids = {
        row.doc_id
        for row in corpus_pipeline.mix_sources(
            spark, docs.filter("doc_id != 127"), folder
        ).collect()
    }
    assert sampled_ids < set(expected_ids) and len(sampled_ids) == pytest.approx(
        len(expected_ids) / 2, rel=0.3
    )


def test_keeps_one_intact_copy_when_duplicates_are_a_third_of_source(spark):
    rng = random.Random(1)
    texts = [f"{random_text(rng, 40)}\n{random_text(rng, 40)}" for _ in range(40)]
    rows = [
        (doc_id, text, "en", "site", len(text), None, None)
        for doc_id, text in enumerate(texts + texts[:1] * 20)
    ]
    docs = corpus_pipeline.remove_boilerplate(
        spark, table(spark, DOCUMENTS_SCHEMA, rows), ""
    )
    deduplicated = corpus_pipeline.remove_near_duplicates(spark, materialize(docs), "")
    assert collect_sorted(deduplicated, "doc_id", "text") == list(enumerate(texts))


def test_near_duplicates_reduce_to_one_intact_article_without_fragments(spark):
    rng = random.Random(2)
    texts, article = [random_text(rng, 60) for _ in range(40)], "\n".join(
        random_text(rng, 300) for _ in range(8)
    )
    texts += [f"{article}\nviewed {count} times" for count in range(4)]
    rows = [
        (doc_id, f"Menu\n{text}", "en", "site", 0, None, None)
        for doc_id, text in enumerate(texts)
    ]
    docs = corpus_pipeline.remove_boilerplate(
        spark, table(spark, DOCUMENTS_SCHEMA, rows), ""
    )
    deduplicated = corpus_pipeline.remove_near_duplicates(spark, materialize(docs), "")
    assert collect_sorted(deduplicated, "doc_id", "text") == list(enumerate(texts[:41]))


def test_mixing_uses_existing_topic_and_preserves_conflicting_columns_and_long_texts(
    spark,
):
    docs = spark.range(20).selectExpr(
        "id as doc_id",
        "repeat('word ', if(id < 19, 100000, 10)) as text",
        "'en' as lang",
        "'site' as source",
        "if(id < 19, 'common', 'rare') as topic",
        "'mine' as sampled",
        "'too' as whole",
    )
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    distinct_rows = mixed.selectExpr(
        "topic", "round(probability, 3)", "sampled", "whole"
    ).distinct()
    assert collect_sorted(distinct_rows) == [
        ("common", 0.5, "mine", "too"),
        ("rare", 1.0, "mine", "too"),
    ]


def test_empty_tables_produce_empty_mixture(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], [])).count()
        == 0
    )
