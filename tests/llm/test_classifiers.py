"""Held-out accuracy tests for the quality, toxicity and URL models. All junk text, insults and URLs are synthetic."""

import itertools
import random
import zlib

import pytest
from pyspark.sql import functions as F

from quotemill.llm import queries
from quotemill.llm.quality_ranking import QualityRanker
from quotemill.llm.toxicity import ToxicityModel
from quotemill.llm.url_filter import UrlModel, UrlRule, classify_urls
from tests.llm.samples import (
    SYLLABLES,
    assert_input_preserved,
    make_corpus,
    make_edge_case_corpus,
    prose,
)

INSULTS = ["blockhead", "nitwit", "scoundrel", "twerp"]


def make_low_quality_text(number):
    words = prose(number).split()
    return [" | ".join(words), "!! ".join(words).upper(), f"{words[0]} " * 90][
        number % 3
    ]


def abusive(number, n_words=120, insults=INSULTS):
    rng = random.Random(number)
    words = prose(number, n_words).split()
    for _ in range(2 + n_words // 100):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


def make_labels(spark, label_column, labels):
    return spark.createDataFrame(
        list(labels.items()), f"doc_id BIGINT, {label_column} INT"
    )


@pytest.fixture(scope="module")
def mixed_quality(spark):
    return make_corpus(
        spark,
        [
            (
                make_low_quality_text(doc_id)
                if doc_id % 5 == 0
                else prose(doc_id, 30 + doc_id)
            )
            for doc_id in range(200)
        ],
    )


@pytest.fixture(scope="module")
def ranker(spark, mixed_quality):
    labels = {doc_id: int(doc_id % 5 > 0) for doc_id in range(100)} | {
        100: None,
        999: 1,
    }
    return QualityRanker.from_labels(
        mixed_quality, make_labels(spark, "quality", labels)
    )


@pytest.fixture(scope="module")
def url_model(spark):
    words = prose("hosts", 60).replace(".", "").split()
    rows = [(f"https://{word}-casino.test/", 1) for word in words[:10]]
    rows += [(f"https://{word}.test/buy-pills", 1) for word in words[10:20]]
    rows += [
        (f"https://{word}.test/{word * (index % 2)}", 0)
        for index, word in enumerate(words)
    ]
    return UrlModel.train(
        spark.createDataFrame(
            [*rows, (None, 0), ("x", None)], "url STRING, blocked INT"
        )
    )


def test_ranker_rejects_exactly_the_low_quality_held_out_documents(
    ranker, mixed_quality
):
    rows = ranker.classify(mixed_quality).where("doc_id >= 100").collect()
    assert [row.doc_id for row in rows if not row.kept] == list(range(100, 200, 5))
    assert all(row.kept == (row.score >= 0.5) for row in rows)


def test_quantile_threshold_does_not_split_ties(spark, ranker, mixed_quality):
    for reject_share, expected_count in ((0, 0), (0.3, 60), (1, 200)):
        assert ranker.classify(mixed_quality, reject_share).where(
            "NOT kept"
        ).count() == pytest.approx(expected_count, abs=1)
    assert (
        ranker.classify(make_corpus(spark, [prose(1)] * 10), 0.5)
        .where("NOT kept")
        .isEmpty()
    )


def test_ranker_learns_from_preference_pairs_alone(spark, mixed_quality):
    pairs_df = spark.createDataFrame(
        [(prose(-n), make_low_quality_text(-n)) for n in range(1, 20)],
        "better STRING, worse STRING",
    )
    rows = (
        QualityRanker.from_pairs(pairs_df)
        .classify(mixed_quality, reject_share=0.2)
        .collect()
    )
    assert [row.doc_id for row in rows if not row.kept] == list(range(0, 200, 5))
    assert not QualityRanker.from_pairs(pairs_df.limit(0)).weights.any()


def test_ranker_handles_edge_cases_and_missing_labels(spark, ranker):
    assert all(
        0 <= row.score <= 1
        for row in assert_input_preserved(ranker.classify(make_edge_case_corpus(spark)))
    )
    assert ranker.classify(make_corpus(spark, [])).isEmpty()
    for labels in ({}, {3: 1, 50: 1}):
        untrained_ranker = QualityRanker.from_labels(
            make_edge_case_corpus(spark), make_labels(spark, "quality", labels)
        )
        assert (
            untrained_ranker.classify(make_edge_case_corpus(spark))
            .where("NOT kept")
            .isEmpty()
        )


@pytest.mark.parametrize(("window_words", "mistakes"), [(1, 0), (3, 2)])
def test_detects_held_out_toxic_documents(spark, window_words, mistakes):
    texts = [
        (abusive if doc_id % 4 == 0 else prose)(doc_id, 40 + doc_id)
        for doc_id in range(200)
    ]
    documents_df = make_corpus(
        spark, [*texts, abusive("long", 20_000), prose("long", 20_000)]
    )
    labels_df = make_labels(
        spark, "toxic", {doc_id: int(doc_id % 4 == 0) for doc_id in range(140)}
    )
    scored_df = ToxicityModel.train(
        documents_df, labels_df, window_words=window_words
    ).score(documents_df)
    flagged_ids = {
        row.doc_id
        for row in scored_df.where("doc_id >= 140 AND score >= 0.3").collect()
    }
    assert len(flagged_ids ^ set(range(140, 201, 4))) <= mistakes


def test_stemming_generalizes_to_rare_insult_variants(spark):
    # Each variant appears in only one or two labelled documents.
    variants = itertools.cycle(f"twerp{syllable}" for syllable in SYLLABLES)
    texts = [
        (
            abusive(doc_id, 300, [next(variants)])
            if doc_id % 5 == 0
            else prose(doc_id, 300)
        )
        for doc_id in range(300)
    ]
    documents_df = make_corpus(spark, texts)
    labels_df = make_labels(
        spark, "toxic", {doc_id: int(doc_id % 5 == 0) for doc_id in range(100)}
    )

    def count_misclassified(**train_kwargs):
        scored_df = ToxicityModel.train(documents_df, labels_df, **train_kwargs).score(
            documents_df
        )
        return scored_df.where(
            "doc_id >= 100 AND (score >= 0.3) != (doc_id % 5 = 0)"
        ).count()

    assert count_misclassified() <= 2
    assert count_misclassified(stem_letters=20) > 10


def test_toxicity_model_handles_edge_cases_and_missing_labels(spark):
    for labels in ({}, {0: 0, 1: 0, 5: 0, 50: None}):
        model = ToxicityModel.train(
            make_edge_case_corpus(spark), make_labels(spark, "toxic", labels)
        )
        assert all(
            0 <= row.score < 0.3
            for row in assert_input_preserved(model.score(make_edge_case_corpus(spark)))
        )
    assert model.score(make_corpus(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold", "threshold"),
    [
        (queries.quality_scores, "quality", 3, 1, 0.5),
        (queries.toxicity_scores, "toxic", 4, 2, 0.3),
    ],
)
def test_queries_are_accurate_on_held_out_fold_without_label_leakage(
    spark, small_dir, tmp_path, query, label, folds, fold, threshold
):
    data_dir = small_dir.replace("sf0.001", "sf0.1")
    labels_df = queries.read_table(spark, data_dir, "labels")
    result_pdf = query(spark, data_dir).orderBy("doc_id").toPandas()
    assert result_pdf.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % folds == fold for doc_id in result_pdf.doc_id
    ]
    assert (result_pdf.predicted == (result_pdf.score >= threshold)).all()
    held_out_pdf = result_pdf[result_pdf.held_out].merge(labels_df.toPandas())
    assert (held_out_pdf.predicted == held_out_pdf[label]).groupby(
        held_out_pdf[label]
    ).mean().min() > 0.9

    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    flipped_label = F.when(queries.in_fold(folds, fold), 1 - F.col(label)).otherwise(
        F.col(label)
    )
    labels_df.withColumn(label, flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert query(spark, str(tmp_path)).orderBy("doc_id").toPandas().equals(result_pdf)


def test_unseen_urls_are_blocked_by_host_or_path(spark, url_model):
    urls = [
        "http://grand-casino.example/",
        "http://shop.example/buy-pills/2",
        "http://library.example/hours",
    ]
    rows = classify_urls(
        make_corpus(spark, urls), url_model, url_column="text"
    ).collect()
    assert [(row.rule, row.verdict) for row in rows] == [
        (None, "block"),
        (None, "block"),
        (None, "allow"),
    ]


def test_longest_matching_rule_takes_precedence(spark, url_model):
    rules = [UrlRule("allow", "org"), UrlRule("block", "a.org", "/x")]
    rules += [UrlRule("allow", "b.net"), UrlRule("block", "b.net")]
    expected = {
        "HTTP://Casino.A.ORG/xy?q=/z#f": ("casino.a.org", "/xy", "a.org/x", "block"),
        "http://best-casino.a.org/X": ("best-casino.a.org", "/X", "org/", "allow"),
        "http://ba.org/x": ("ba.org", "/x", "org/", "allow"),
        "http://a.org?next=http://a.org/x": ("a.org", "", None, "allow"),
        "http://b.net/": ("b.net", "/", "b.net/", "block"),
        "x://Ü.net/a\nb#/c": ("Ü.net", "/a\nb", None, "allow"),
        "a.org/x": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified_df = classify_urls(
        make_corpus(spark, list(expected)), url_model, rules, url_column="text"
    )
    assert {
        row.text: (row.host, row.path, row.rule, row.verdict)
        for row in classified_df.collect()
    } == expected


def test_url_filter_handles_edge_cases_and_missing_labels(spark, url_model):
    pages_df = make_edge_case_corpus(spark).withColumn(
        "url", F.concat(F.lit("http://"), "text")
    )
    assert all(
        0 <= row.block_score <= 1
        for row in assert_input_preserved(classify_urls(pages_df, url_model))
    )
    assert classify_urls(pages_df.limit(0), url_model).isEmpty()
    untrained_model = UrlModel.train(
        spark.createDataFrame([], "url STRING, blocked INT")
    )
    assert classify_urls(pages_df, untrained_model).where("verdict = 'block'").isEmpty()
