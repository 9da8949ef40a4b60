"""Score documents by toxicity category with a classifier chain over bag-of-words features."""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparksieve.functions.columns import quoted
from sparksieve.llm.arrays import split_text_batches
from sparksieve.llm.classifier_chain import (
    NUM_FEATURES,
    Examples,
    Link,
    fit_chain,
    predict_chain,
)
from sparksieve.llm.corpus import (
    bounded_sample,
    select_id_and_text,
    make_temp_column_names,
    text_or_empty,
)
from sparksieve.llm.model_files import read_parameters, write_model
from sparksieve.operators.relational import first_per_key, filter_not_null
from sparksieve.storage.scratch import save, save_with_count, scratch_scope

# Common English insults, used only to split documents already labelled toxic into explicit and implicit.
INSULTS = (
    "bastard clown creep cretin disgusting dumb fool freak idiot imbecile jerk loser moron pathetic pig scum "
    "stupid trash ugly vermin worthless"
).split()

_WORD_PATTERN = re.compile(r"\w+")
_FEATURES_TYPE = "array<struct<feature: int, value: float>>"
# Smooths length normalization so that words in very short texts are not overweighted.
_LENGTH_PRIOR = 50
_BATCH_BYTES = 4 << 20


def _extract_hashed_features(texts: pa.Array) -> pa.ListArray:
    """Hash each text's distinct lowercase words into features with log-scaled, length-normalized term frequencies."""
    features = [np.zeros(0, np.int32)]
    values = [np.zeros(0, np.float32)]
    offsets = [0]
    for text in texts:
        counts = Counter(
            _WORD_PATTERN.findall(text.as_py().decode(errors="replace").lower())
        )
        features.append(
            (
                np.fromiter(map(crc32, map(str.encode, counts)), np.int64)
                % NUM_FEATURES
            ).astype(np.int32)
        )
        values.append(
            (1 + np.log(np.fromiter(counts.values(), np.float32)))
            / (counts.total() + _LENGTH_PRIOR) ** 0.5
        )
        offsets.append(offsets[-1] + len(counts))
    entries = pa.StructArray.from_arrays(
        [np.concatenate(features), np.concatenate(values)], ["feature", "value"]
    )
    return pa.ListArray.from_arrays(offsets, entries)


def _to_examples(entries: pa.ListArray) -> Examples:
    row_indices = np.repeat(
        np.arange(len(entries), dtype=np.int32), entries.value_lengths().to_numpy()
    )
    return Examples(
        len(entries),
        row_indices,
        *[field.to_numpy() for field in entries.flatten().flatten()],
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A classifier chain with one link per category. The last category determines which documents are rejected."""

    categories: Sequence[str]
    links: Sequence[Link]

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new path."""
        write_model(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a saved model. It produces the same scores as the original."""
        params = read_parameters(spark, path)
        return cls(
            params["categories"], [Link.from_lists(**link) for link in params["links"]]
        )

    def _probabilities(self) -> Column:
        @F.arrow_udf("array<double>")
        def predict(texts: pa.Array) -> pa.Array:
            batches = split_text_batches(
                [pa.record_batch({"text": texts})], _BATCH_BYTES
            )
            scores = [
                predict_chain(
                    self.links, _to_examples(_extract_hashed_features(batch["text"]))
                )
                for batch in batches
            ]
            return pa.array(
                [row for batch_scores in scores for row in batch_scores],
                pa.list_(pa.float64()),
            )

        return predict(text_or_empty().cast("binary"))

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add a ``<category>_score`` probability per category, and ``is_toxic`` for whether the last exceeds ``threshold``.

        Each row is scored independently on its full ``text``, without a shuffle. Null text is treated as empty,
        and empty input produces empty output. Existing columns are preserved unless an output column has the same name.
        """
        (scores_col,) = make_temp_column_names(docs, "scores")
        output_cols = {
            f"{category}_score": F.col(scores_col)[index]
            for index, category in enumerate(self.categories)
        }
        output_cols["is_toxic"] = F.element_at(scores_col, -1) > threshold
        return (
            docs.withColumn(scores_col, self._probabilities())
            .withColumns(output_cols)
            .drop(scores_col)
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter out the rows that ``score`` would flag as toxic, leaving the columns unchanged."""
        return docs.filter(F.element_at(self._probabilities(), -1) <= threshold)


def toxicity_categories(
    label_col: str = "toxic", insults: Sequence[str] = tuple(INSULTS)
) -> dict[str, Column]:
    """Derive categories from a binary toxicity label: toxic with an explicit insult, toxic without one, and either."""
    is_toxic = F.col(label_col).cast("boolean")
    has_insult = F.col("text").rlike(
        rf"(?iU)\b(?:{'|'.join(map(re.escape, insults))})\b"
    )
    return {
        "insult": is_toxic & has_insult,
        "veiled": is_toxic & ~has_insult,
        "toxic": is_toxic,
    }


def _sample_training_rows(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[Column],
    max_examples: int,
    max_entries: int,
) -> pa.Table:
    """Collect a bounded, deterministically ordered sample of labelled documents: ``text_hash``, ``labels``, ``entries``."""
    label_aggs = [
        F.max(quoted(name)).alias(name)
        for name in labels.columns
        if name not in ("doc_id", "text")
    ]
    doc_labels = filter_not_null(labels, "doc_id").groupBy("doc_id").agg(*label_aggs)
    doc_labels, count = save_with_count(
        doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels = F.broadcast(
        bounded_sample(doc_labels, "doc_id", count, max_examples)
    )
    label_array = F.array(
        *[category.cast("boolean").cast("double") for category in categories]
    ).alias("labels")
    labelled = select_id_and_text(docs).join(sampled_labels, "doc_id")
    labelled = labelled.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        label_array,
        F.col("text").cast("binary"),
    )

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _BATCH_BYTES):
            yield batch.drop_columns("text").append_column(
                "entries", _extract_hashed_features(batch["text"])
            )

    examples = labelled.mapInArrow(
        extract_features,
        f"doc_id long, text_hash long, labels array<double>, entries {_FEATURES_TYPE}",
    )
    examples = first_per_key(examples, ["doc_id"], "text_hash")
    examples = save(
        examples.withColumns(
            {"lot": F.xxhash64("doc_id", "text_hash"), "cost": F.size("entries") + 1}
        )
    )
    cumulative_costs = examples.select(
        "lot", F.sum("cost").over(Window.orderBy("lot")).alias("spent")
    )
    (cutoff_hash,) = (
        cumulative_costs.filter(F.col("spent") <= max_entries).agg(F.max("lot")).first()
    )
    return (
        examples.filter(F.col("lot") <= F.lit(cutoff_hash))
        .orderBy("lot")
        .select("text_hash", "labels", "entries")
        .toArrow()
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    categories: dict[str, Column] | None = None,
    num_folds: int = 3,
    max_examples: int = 20_000,
    max_entries: int = 6_000_000,
) -> ToxicityModel:
    """Fit a classifier chain on the ``text`` of the documents that match ``labels`` on ``doc_id``.

    ``categories`` defines each link's label, in chain order, as a condition on the label columns and the text.
    It defaults to ``toxicity_categories``. Training uses a deterministic sample of at most ``max_examples``
    untruncated documents whose distinct word counts sum to at most ``max_entries``.
    Duplicate texts are assigned to the same fold.

    Null labels are treated as unknown and null text as empty. For duplicate ids, the maximum label value is
    used, and documents are deduplicated by keeping the lowest text hash. Rows with a null id are
    ignored. If there are no labelled documents, the model rejects nothing.
    """
    categories = categories or toxicity_categories()
    if num_folds < 2:
        raise ValueError("out-of-fold predictions need at least two folds")
    with scratch_scope():
        sample = _sample_training_rows(
            docs, labels, list(categories.values()), max_examples, max_entries
        )
    label_matrix = (
        sample["labels"]
        .combine_chunks()
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(-1, len(categories))
    )
    examples = _to_examples(sample["entries"].combine_chunks())
    return ToxicityModel(
        list(categories),
        fit_chain(
            examples, list(label_matrix.T), sample["text_hash"].to_numpy() % num_folds
        ),
    )
