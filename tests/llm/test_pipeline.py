"""End-to-end tests for the five pipeline stages, using a synthetic corpus with a test case for each."""

import hashlib

from pyspark.sql import functions as F

import corpus_pipeline
from quotemill.sources.folders import materialize
from tests.llm.samples import make_corpus, replace_words, prose


def write_input_tables(spark, input_dir, texts):
    extra_columns = dict.fromkeys(
        ["kept", "score", "class_id", "item_id", "row"], F.lit("mine")
    )
    documents = (
        make_corpus(spark, texts)
        .withColumn("n_chars", F.length("text").cast("long"))
        .withColumns(extra_columns)
    )
    tables = {
        "documents": documents.union(documents.filter("doc_id = 3")),
        "labels": documents.filter("doc_id % 2 = 0").selectExpr(
            "doc_id", "int(doc_id DIV 10 != 4) AS quality"
        ),
        "benchmark": make_corpus(spark, [prose("item", 30)]).withColumnRenamed(
            "doc_id", "item_id"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(input_dir / f"{name}.parquet"))
    return tables["documents"]


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    clean_texts = {doc_id: prose(doc_id, 100 + doc_id) for doc_id in range(30)}
    rejects_by_stage = {
        "quality_rules": {30: None, 31: "too short", 32: "round and " * 50},
        "quality_classifier": {
            doc_id: " | ".join(prose(doc_id).split()) for doc_id in range(40, 50)
        },
        "near_dedup": {50: clean_texts[0], 51: clean_texts[1] + " more"},
        "decontamination": {60: f"{prose(60)} {replace_words(prose('item', 30), 12)}"},
    }
    texts = {
        doc_id: f"{text}\nAll rights reserved." for doc_id, text in clean_texts.items()
    }
    input_df = documents = write_input_tables(
        spark,
        tmp_path,
        texts
        | {
            doc_id: text
            for rejects in rejects_by_stage.values()
            for doc_id, text in rejects.items()
        },
    )

    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, input_df, str(tmp_path)), name)
        assert output_df.dtypes == documents.dtypes
        assert {
            row.doc_id
            for row in input_df.join(output_df, "doc_id", "left_anti").collect()
        } == set(rejects_by_stage[name])
        input_df = output_df
    actual = sorted(
        (row.doc_id, row.text, row.n_chars, *row[4:]) for row in input_df.collect()
    )
    assert actual == [
        (doc_id, text, len(text), *["mine"] * 5) for doc_id, text in clean_texts.items()
    ]

    digests = (
        corpus_pipeline.run_pipeline(spark, str(tmp_path))
        .select("doc_id", "decoded_sha256")
        .collect()
    )
    assert sorted(digests) == [
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in clean_texts.items()
    ]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_input_tables(spark, tmp_path, [])
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).isEmpty()
