"""Test the classifier chain's accuracy on held-out documents. The abusive texts are synthetic test data."""

import numpy as np
from pyspark.sql import functions as F

from sparksieve.llm.classifier_chain import (
    Examples,
    fit_chain,
    fit_classifier,
    predict_out_of_fold,
    predict_chain,
)
from sparksieve.llm.corpus import load_table
from sparksieve.llm.toxicity import ToxicityModel, fit_toxicity
from tests.llm.support import EDGE_CASE_ROWS, create_texts_df, with_conflicting_columns
from tests.support.tables import assert_same_rows, create_df, collect_rows


def build_examples(feature_matrix):
    row_indices, feature_indices = np.nonzero(feature_matrix)
    return Examples(
        len(feature_matrix), row_indices, feature_indices, np.ones(len(row_indices))
    )


def test_classifies_held_out_documents_accurately(spark, data_dir):
    docs, labels = (
        load_table(spark, str(data_dir / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    model = fit_toxicity(docs, labels.filter("doc_id % 4 != 0"))
    scored = model.score(docs.join(labels.filter("doc_id % 4 = 0"), "doc_id"))
    rejection_rates = dict(
        collect_rows(scored.groupBy("toxic").agg(F.avg(F.col("is_toxic").cast("int"))))
    )
    assert rejection_rates[1] > 0.88 and rejection_rates[0] < 0.01


def test_out_of_fold_predictions_do_not_leak_labels():
    rng = np.random.default_rng(0)
    examples = build_examples(rng.random((200, 2000)) < 0.05)
    random_labels = rng.integers(2, size=200).astype(float)
    empty_features = np.zeros((200, 0))
    assert (
        np.mean(
            fit_classifier(examples, empty_features, random_labels)
            .predict(examples, empty_features)
            .round()
            == random_labels
        )
        > 0.95
    )
    assert (
        np.mean(
            predict_out_of_fold(
                examples, empty_features, random_labels, np.arange(200) % 3
            ).round()
            == random_labels
        )
        < 0.65
    )


def test_chain_learns_xor_from_earlier_classifier_predictions():
    feature_matrix = np.random.default_rng(1).random((1200, 2)) < 0.4
    feature_matrix = np.column_stack([feature_matrix, np.ones(1200)])
    and_labels, xor_labels = (
        feature_matrix[:, :2].sum(axis=1) == count for count in (2, 1)
    )
    examples = build_examples(feature_matrix)
    folds = np.arange(1200) % 3

    def compute_accuracy(*category_labels):
        classifiers = fit_chain(
            examples, [labels.astype(float) for labels in category_labels], folds
        )
        return np.mean(
            predict_chain(classifiers, examples)[:, -1].round() == xor_labels
        )

    assert (
        compute_accuracy(and_labels, xor_labels) == 1
        and compute_accuracy(xor_labels) < 0.9
    )


def test_handles_edge_case_rows_and_labels(spark):
    endings = ("fine", "by an IDIOT!", "quite fine", "a “grubnik”")
    training_rows = [(100 + n, f"note {n} is {endings[n % 4]}") for n in range(80)]
    labels = [(100 + n, n % 2) for n in range(80)] + [
        (None, 1),
        (0, 0),
        (1, None),
        (101, 0),
        (999, 1),
    ]
    docs = with_conflicting_columns(
        create_texts_df(
            spark,
            [
                *EDGE_CASE_ROWS,
                *training_rows,
                (None, "by an idiot"),
                (7, "by a grubnik"),
            ],
        )
    )
    labels = with_conflicting_columns(
        create_df(spark, labels, "doc_id long, toxic int")
    )
    model = fit_toxicity(docs, labels, max_examples=70)
    scored = model.score(docs)
    assert scored.columns == [
        *docs.columns,
        "insult_score",
        "veiled_score",
        "toxic_score",
        "is_toxic",
    ]
    assert scored.filter("toxic_score BETWEEN 0 AND 1").count() == docs.count()
    toxic_ids = {
        doc_id
        for (doc_id,) in collect_rows(
            scored.filter("is_toxic AND doc_id >= 100").select("doc_id")
        )
    }
    assert toxic_ids == set(range(101, 180, 2))
    assert (
        scored.filter(
            "text = 'by an idiot' AND is_toxic AND insult_score > veiled_score"
        ).count()
        == 1
    )
    assert scored.filter("is_toxic AND trim(coalesce(text, '')) = ''").isEmpty()
    assert_same_rows(
        model.drop_toxic(docs),
        [row[:-4] for row in collect_rows(scored.filter("NOT is_toxic"))],
    )
    assert fit_toxicity(docs, labels.limit(0)).drop_toxic(docs).count() == docs.count()


def test_duplicate_rows_do_not_dominate_training_sample(spark):
    rows = [(n, f"note {n} is {('fine', 'a grubnik')[n % 2]}") for n in range(40)]
    docs = create_texts_df(spark, rows + rows[::2] * 200)
    labels = create_df(spark, [(n, n % 2) for n in range(40)], "doc_id long, toxic int")
    toxic_docs = (
        fit_toxicity(docs, labels, max_entries=500).score(docs).filter("is_toxic")
    )
    assert_same_rows(toxic_docs.select("doc_id", "text"), rows[1::2])


def test_model_save_and_load_preserves_scores(spark, tmp_path):
    # No text contains a listed insult, so the first classifier has no features and an infinite bias.
    docs = create_texts_df(
        spark, [(n, f"note {n} is {('fine', 'a grubnik')[n % 2]}") for n in range(40)]
    )
    model = fit_toxicity(docs, docs.selectExpr("doc_id", "doc_id % 2 AS toxic"))
    model.save(spark, str(tmp_path / "model"))
    assert_same_rows(
        ToxicityModel.load(spark, str(tmp_path / "model")).score(docs),
        collect_rows(model.score(docs)),
    )
