"""Test the Pitman-Yor model against exact seating probabilities, a reference sampler, and held-out likelihood."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparksieve.llm import queries
from sparksieve.llm.language_model import PitmanYorModel
from sparksieve.llm.parcels import decode_blobs, encode_blobs
from sparksieve.llm.seating import PitmanYorParams
from tests.llm.support import (
    EDGE_CASE_ROWS,
    sample_texts,
    create_texts_df,
    with_conflicting_columns,
    split_words,
)
from tests.support.tables import assert_same_rows, collect_rows

COUNT_COLUMNS = [
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
]


def bigrams(text):
    tokens = ["", *split_words(text), ""]
    return list(zip(tokens, tokens[1:]))


def assert_counts_match(scores_df, docs, is_held_out):
    counts = Counter(
        word
        for doc_id, text in docs
        if not is_held_out(doc_id)
        for _, word in bigrams(text)
    )
    total, expected = counts.total(), []
    for doc_id, text in docs:
        frequencies = [counts[word] for _, word in bigrams(text)]
        base_score = sum(
            math.log10((count + 1) / (total + len(counts) + 1)) for count in frequencies
        )
        expected.append(
            (
                doc_id,
                is_held_out(doc_id),
                len(frequencies),
                np.count_nonzero(frequencies),
                total,
                base_score,
            )
        )
    actual, expected = (
        sorted(rows, key=lambda row: (str(row[0]), row[2]))
        for rows in (collect_rows(scores_df[COUNT_COLUMNS]), expected)
    )
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-1] for row in expected], rel=1e-10
    )


class ReferenceRestaurant:
    """Chinese restaurant process with explicit table sizes, for Gibbs sampling one customer (token) at a time."""

    def __init__(self, params, parent, rng):
        self.discount = params.discount
        self.strength = params.strength
        self.parent = parent
        self.rng = rng
        self.tables = defaultdict(list)
        self.customers = 0
        self.table_count = 0

    def weights(self, word):
        parent_prob = (
            self.parent
            if isinstance(self.parent, float)
            else self.parent.probability(word)
        )
        new_table_weight = (
            self.strength + self.discount * self.table_count
        ) * parent_prob
        return [*[size - self.discount for size in self.tables[word]], new_table_weight]

    def probability(self, word):
        return sum(self.weights(word)) / (self.strength + self.customers)

    def move(self, word, delta):
        tables = self.tables[word]
        weights = self.weights(word) if delta > 0 else tables
        (table_index,) = self.rng.choices(range(len(weights)), weights)
        sizes = [
            size + delta * (i == table_index) for i, size in enumerate([*tables, 0])
        ]
        self.tables[word] = [size for size in sizes if size]
        self.customers += delta
        if len(self.tables[word]) != len(tables):
            self.table_count += delta
            if not isinstance(self.parent, float):
                self.parent.move(word, delta)


def reference_scores(train_texts, texts, params, sweeps=60):
    rng = random.Random(0)
    train_bigrams = [pair for text in train_texts for pair in bigrams(text)]
    parent = ReferenceRestaurant(
        params, 1 / (len({word for _, word in train_bigrams}) + 1), rng
    )
    restaurants = defaultdict(lambda: ReferenceRestaurant(params, parent, rng))
    mean_probs = Counter()
    for sweep in range(-10, sweeps):
        for context, word in train_bigrams:
            for delta in (-1, 1)[sweep == -10 :]:
                restaurants[context].move(word, delta)
        for context, word in (
            {pair for text in texts for pair in bigrams(text)} if sweep >= 0 else ()
        ):
            mean_probs[context, word] += restaurants[context].probability(word) / sweeps
    return [
        sum(math.log10(mean_probs[pair]) for pair in bigrams(text)) for text in texts
    ]


def generate_markov_texts(count):
    rng = random.Random(1)
    for _ in range(count):
        word_ids = [0]
        while len(word_ids) < 2 or rng.random() < 0.9:
            word_ids.append(
                (word_ids[-1] * 7 + 1) % 25
                if rng.random() < 0.5
                else int(rng.paretovariate(0.7)) % 60
            )
        yield " ".join(f"w{word_id}" for word_id in word_ids[1:])


def test_stirling_numbers_match_summed_seating_weights():
    discount = 0.3
    expected = [(1 - discount) * (2 - discount), 3 * (1 - discount), 1]
    assert np.exp(PitmanYorParams(discount, 1).log_stirling(3)[3, 1:]) == pytest.approx(
        expected
    )


@pytest.mark.parametrize("customers", [2, 30, 257, 1200])
@pytest.mark.parametrize("discount", [0.3, 0.85])
def test_sampled_table_counts_match_exact_distribution(customers, discount):
    params = PitmanYorParams(discount, 1)
    rng = np.random.default_rng(0)
    table_counts = np.arange(customers + 1)
    log_stirling = params.log_stirling(customers)[customers]
    for rate in (1e-9, 0.3, 5, 60, 900, 1e6):
        log_weights = log_stirling + table_counts * math.log(rate)
        exact_probs = np.exp(log_weights - np.logaddexp.reduce(log_weights))
        mean = exact_probs @ table_counts
        samples = params.draw_tables(
            np.full(90_000, customers), np.full(90_000, rate), rng
        )
        assert 1 <= samples.min() and samples.max() <= customers
        assert samples.mean() == pytest.approx(mean, rel=0.02)
        assert samples.var() == pytest.approx(
            exact_probs @ (table_counts - mean) ** 2, rel=0.2, abs=0.001
        )


def test_blob_encoding_round_trip():
    addresses = np.array([5, 5, 9, 2])
    values = np.array([0, 127, 128, 2**63 - 1])
    blob_addresses, blobs = encode_blobs(addresses, values, values[::-1])
    ((blob_indices, first, second),) = decode_blobs(blobs, 2)
    assert (
        (blob_addresses[blob_indices] == addresses).all()
        and (first == values).all()
        and (second == values[::-1]).all()
    )


def test_scores_match_reference_sampler_and_extend_to_new_texts(spark):
    texts = list(generate_markov_texts(150))
    params = PitmanYorParams(0.6, 2)
    docs_df = create_texts_df(spark, list(enumerate(texts)))
    model = PitmanYorModel.fit(
        docs_df,
        F.col("doc_id") >= 120,
        params,
        params,
        samples=6,
        tokens_per_cell=150,
        block_bytes=1000,
    )
    actual = [
        score
        for _, score in sorted(collect_rows(model.score().select("doc_id", "score")))
    ]
    expected = reference_scores(texts[:120], texts, params)
    assert actual == pytest.approx(expected, rel=0.05) and sum(actual) == pytest.approx(
        sum(expected), rel=0.005
    )

    # After an out-of-vocabulary word ("?"), the model backs off to the parent alone, regardless of earlier context.
    new_docs_df = create_texts_df(
        spark, [(0, texts[3]), (1, "? ?"), (2, "?"), (3, "? ? ?")]
    )
    rescored, two_oov, one_oov, three_oov = [
        score
        for _, score in sorted(
            collect_rows(model.score(new_docs_df).select("doc_id", "score"))
        )
    ]
    assert rescored == actual[3] and three_oov - two_oov == pytest.approx(
        two_oov - one_oov
    )


def test_scores_edge_case_rows(spark):
    docs_df = with_conflicting_columns(create_texts_df(spark, EDGE_CASE_ROWS))
    scores_df = PitmanYorModel.fit(
        docs_df, F.col("doc_id") % 3 == 0, burn_in=1, samples=1, tokens_per_cell=20_000
    ).score()
    assert_counts_match(
        scores_df, EDGE_CASE_ROWS, lambda doc_id: doc_id is None or doc_id % 3 == 0
    )
    assert all(
        -math.inf < score < 0 and 1 < perplexity
        for score, perplexity in collect_rows(scores_df["score", "perplexity"])
    )


def test_all_tokens_are_unknown_without_training_rows(spark):
    scores_df = PitmanYorModel.fit(
        create_texts_df(spark, EDGE_CASE_ROWS[3:5]), F.lit(True), burn_in=0, samples=1
    ).score()
    assert sorted(collect_rows(scores_df)) == [
        (3, True, 2, 0, 0, 0, 0, 1),
        (4, True, 3, 0, 0, 0, 0, 1),
    ]


def test_model_outperforms_baseline_on_held_out_documents(spark, sample_tables):
    scores_df = queries.language_model_scores(spark, sample_tables.path)
    assert_counts_match(
        scores_df,
        sample_texts(sample_tables),
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2,
    )
    model_score, baseline_score = (
        scores_df.filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert model_score > baseline_score


def test_reloaded_model_returns_same_scores(spark, tmp_path):
    docs_df = create_texts_df(spark, list(enumerate(generate_markov_texts(30))))
    path = str(tmp_path / "model [1]")
    model = PitmanYorModel.fit(docs_df, burn_in=1, samples=2, tokens_per_cell=150)
    model.save(path)
    loaded_model = PitmanYorModel.load(spark, path)
    assert_same_rows(
        loaded_model.score(docs_df).drop("held_out"),
        collect_rows(model.score().drop("held_out")),
    )
    with pytest.raises(ValueError, match="needs docs"):
        loaded_model.score()
