"""Score documents with a hierarchical Pitman-Yor bigram language model (Teh, ACL 2006).

Each context word has a Chinese restaurant process (CRP) over the words that follow it. Each of its tables adds
a customer to a parent CRP shared by all contexts, whose base distribution is uniform over the vocabulary plus
one unknown token. Seating arrangements are drawn by blocked Gibbs sampling, and a token's probability is the
mean of its predictive probabilities over the last few sweeps.

The vocabulary is partitioned into stripes, and bigram counts into a grid of cells keyed by (context stripe,
word stripe). This limits skew by spreading a frequent word across a whole row and column. In each sweep, every
cell resamples its table counts given its two stripes, then every stripe aggregates those counts and resamples
its part of the parent CRP. Only two global totals are collected on the driver.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparksieve.llm.arrays import run_offsets
from sparksieve.llm.model_files import read_parameters, read_table, write_model
from sparksieve.llm.parcels import decode_blobs, encode_blobs
from sparksieve.llm.planes import pack_arrays, unpack_arrays
from sparksieve.llm.seating import PitmanYorParams
from sparksieve.llm.word_ids import (
    Bigrams,
    build_vocabulary,
    assign_word_ids,
    tokenize_documents,
    compute_num_stripes,
)
from sparksieve.storage.scratch import (
    create_scratch_folder,
    save,
    save_with_metric,
    compute_and_save,
    scratch_scope,
    write_parquet,
)
from sparksieve.storage.screening import MAX_BROADCAST_KEYS

# Fixed-point scale for log10 scores. Partial scores are shuffled as integers so their sum is order-independent.
_SCORE_SCALE = 2**30
_STORED_TABLES = ("vocabulary", "cells", "seatings")


class Stripe(NamedTuple):
    """Per-word state of a stripe: token ``count``, context CRP tables, and parent CRP customers and tables."""

    count: np.ndarray
    context_tables: np.ndarray
    parent_customers: np.ndarray
    parent_tables: np.ndarray


class Cell(NamedTuple):
    """The distinct training bigrams of one cell, sorted by ``context`` and ``word``."""

    context: np.ndarray
    word: np.ndarray
    count: np.ndarray


def _key(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return context.astype(np.int64) << 32 | word


@dataclass(frozen=True)
class Sampler:
    """Gibbs sampler state sent to every task: settings and the parent's (customers, tables) ``totals`` per sweep."""

    contexts: PitmanYorParams
    parent: PitmanYorParams
    stripes: int
    known_words: int
    seed: int
    totals: Sequence[tuple[int, int]]

    def _rng(
        self, sweep: int, stream_id: int, partition_id: int = 0
    ) -> np.random.Generator:
        """Return a deterministically seeded RNG, so cells agree on shared draws and task retries are reproducible."""
        return np.random.default_rng([self.seed, sweep, stream_id, partition_id])

    def parent_probabilities(self, stripe: Stripe, sweep: int) -> np.ndarray:
        """Return the parent CRP's predictive probability for each word in a stripe."""
        customers, tables = self.totals[sweep]
        backoff_prob = self.parent.parent_share(tables, customers) / (
            self.known_words + 1
        )
        return (
            self.parent.own_share(
                stripe.parent_customers, stripe.parent_tables, customers
            )
            + backoff_prob
        )

    def seat_cell(
        self,
        cell_id: int,
        cell: Cell,
        stripes: dict[tuple[int, int], Stripe],
        sweep: int,
    ) -> np.ndarray:
        """Sample each bigram's table count given the previous sweep. ``stripes`` is keyed by (stripe ID, sweep)."""
        row, column = divmod(cell_id, self.stripes)
        scales = self.contexts.draw_scale(
            stripes[row, sweep - 1].context_tables, self._rng(sweep, 1, row)
        )
        concentration = self.parent.strength + self.totals[sweep - 1][0]
        expected_probs = self.parent_probabilities(
            stripes[column, sweep - 1], sweep - 1
        )
        sampled_probs = (
            self._rng(sweep, 2, column).gamma(expected_probs * concentration)
            / concentration
        )
        rates = scales[cell.context] * sampled_probs[cell.word]
        return self.contexts.draw_tables(
            cell.count, rates, self._rng(sweep, 3, cell_id)
        )

    def seat_parent(
        self, stripe_id: int, customers: np.ndarray, sweep: int
    ) -> np.ndarray:
        """Sample the parent CRP's table count for each word in a stripe."""
        rate = self.parent.draw_scale(
            self.totals[sweep - 1][1], self._rng(sweep, 4)
        ) / (self.known_words + 1)
        return self.parent.draw_tables(
            customers, np.full(len(customers), rate), self._rng(sweep, 5, stripe_id)
        )


def _count_bigrams(corpus: DataFrame, num_stripes: int) -> DataFrame:
    """Return packed training ``bigrams`` for each non-empty ``cell``, pre-aggregating per block before the shuffle."""

    def count_block_bigrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block, bigrams in Bigrams.of_blocks(batches, num_stripes):
            documents = block["documents"].values
            is_training = np.repeat(
                ~np.asarray(documents.field("held_out")), documents.field("n_tokens")
            )
            tokens = pa.table(vars(bigrams)).filter(is_training)
            counts = tokens.group_by(tokens.column_names, use_threads=False).aggregate(
                [([], "count_all")]
            )
            counts = counts.sort_by("cell").select(
                ["cell", "context", "word", "count_all"]
            )
            yield pa.record_batch(
                list(encode_blobs(*[column.to_numpy() for column in counts])),
                ["cell", "parcel"],
            )

    def merge_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        keys, counts = np.zeros((2, 0), np.int64)
        for batch in batches:
            for _, context, word, count in decode_blobs(batch["parcel"], 3):
                keys = np.concatenate([keys, _key(context, word)])
                counts = np.concatenate([counts, count])
                order = np.argsort(keys)
                starts = run_offsets(keys[order])[:-1]
                keys = keys[order[starts]]
                counts = np.add.reduceat(counts[order], starts)
        cell_id = pa.array([key[0]], pa.int32())
        yield pa.record_batch(
            {
                "cell": cell_id,
                "bigrams": [pack_arrays(keys >> 32, keys & 0xFFFFFFFF, counts)],
            }
        )

    partial_counts = corpus.select("documents", "tokens").mapInArrow(
        count_block_bigrams, "cell int, parcel binary"
    )
    return partial_counts.groupBy("cell").applyInArrow(
        merge_counts, "cell int, bigrams binary"
    )


_SEATING_SCHEMA = "stripe int, sweep int, seating binary, customers long, tables long"


def _serialise_seating(stripe_id: int, sweep: int, stripe: Stripe) -> pa.RecordBatch:
    key_columns = {
        "stripe": pa.array([stripe_id], pa.int32()),
        "sweep": pa.array([sweep], pa.int32()),
    }
    totals = {
        "customers": [stripe.parent_customers.sum()],
        "tables": [stripe.parent_tables.sum()],
    }
    return pa.record_batch({**key_columns, "seating": [pack_arrays(*stripe)], **totals})


def _init_seating(vocabulary: DataFrame, num_stripes: int) -> DataFrame:
    """Build the initial seating: one context table per token and one parent table per word."""

    def init_stripe(key: tuple[pa.Scalar, ...], words: pa.Table) -> pa.Table:
        positions = words["id"].to_numpy() // num_stripes
        count = np.zeros(positions.max() + 1, np.int64)
        count[positions] = words["count"].to_numpy()
        return pa.table(
            _serialise_seating(
                key[0].as_py(), 0, Stripe(count, count, count, np.minimum(count, 1))
            )
        )

    placeholder_rows = vocabulary.sparkSession.range(num_stripes).withColumn(
        "count", F.lit(0)
    )
    words = (
        vocabulary.select("id", "count")
        .union(placeholder_rows)
        .withColumn("stripe", F.col("id") % num_stripes)
    )
    return words.groupBy("stripe").applyInArrow(init_stripe, _SEATING_SCHEMA)


def _join_stripe_seatings(
    cell_keys: DataFrame, seatings: DataFrame, num_stripes: int
) -> DataFrame:
    """Join each row of ``cell_keys`` to the seatings of the context and word stripes of its ``cell``."""
    stripe_expr = f"explode(array_distinct(array(int(cell div {num_stripes}), cell % {num_stripes}))) AS stripe"
    return cell_keys.selectExpr("*", stripe_expr).join(
        seatings.select("stripe", "sweep", "seating"), "stripe"
    )


def _unpack_model(rows: pa.Table) -> tuple[Cell, dict[tuple[int, int], Stripe]]:
    bigrams = rows["bigrams"].drop_null().to_pylist()
    seatings = rows.select(["stripe", "sweep", "seating"]).drop_null().to_pylist()
    cell = Cell(*(unpack_arrays(bigrams[0]) if bigrams else np.zeros((3, 0), np.int64)))
    return cell, {
        (row["stripe"], row["sweep"]): Stripe(*unpack_arrays(row["seating"]))
        for row in seatings
    }


def _run_gibbs_sweep(
    cells: DataFrame, seating: DataFrame, sampler: Sampler
) -> DataFrame:
    """Run one Gibbs sweep and return the updated seating of each stripe."""
    sweep = len(sampler.totals)

    def resample_cell(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        cell, stripes = _unpack_model(rows)
        tables = sampler.seat_cell(key[0].as_py(), cell, stripes, sweep)
        sums = [
            pack_arrays(np.bincount(cell.context, tables), []),
            pack_arrays([], np.bincount(cell.word, tables)),
        ]
        return pa.table(
            {
                "stripe": pa.array(divmod(key[0].as_py(), sampler.stripes), pa.int32()),
                "sums": sums,
            }
        )

    def resample_stripe(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        count, totals = None, np.zeros((2, 1), np.int64)
        for batch in batches:
            for packed in batch["seating"].drop_null():
                count = Stripe(*unpack_arrays(packed.as_py())).count
            for packed in batch["sums"].drop_null():
                for side, sums in enumerate(unpack_arrays(packed.as_py())):
                    totals = np.pad(
                        totals, [(0, 0), (0, max(0, len(sums) - totals.shape[1]))]
                    )
                    totals[side, : len(sums)] += sums
        parent_tables = sampler.seat_parent(key[0].as_py(), totals[1], sweep)
        yield _serialise_seating(
            key[0].as_py(), sweep, Stripe(count, *totals, parent_tables)
        )

    cell_inputs = cells.unionByName(
        _join_stripe_seatings(cells.select("cell"), seating, sampler.stripes),
        allowMissingColumns=True,
    )
    partial_sums = cell_inputs.groupBy("cell").applyInArrow(
        resample_cell, "stripe int, sums binary"
    )
    stripe_inputs = partial_sums.unionByName(
        seating.select("stripe", "seating"), allowMissingColumns=True
    )
    return stripe_inputs.groupBy("stripe").applyInArrow(
        resample_stripe, _SEATING_SCHEMA
    )


class _Predictor:
    """Predictive probabilities for one cell, averaged over ``sweeps`` by replaying their table count draws."""

    def __init__(
        self, cell_id: int, rows: pa.Table, sampler: Sampler, sweeps: range
    ) -> None:
        cell, stripes = _unpack_model(rows)
        row, column = divmod(cell_id, sampler.stripes)
        customers = stripes[row, sweeps[0]].count
        mean_tables = sum(
            sampler.seat_cell(cell_id, cell, stripes, sweep) for sweep in sweeps
        ) / len(sweeps)
        # Append a sentinel key that matches no bigram, so the binary search always returns a valid index.
        self._keys = np.append(_key(cell.context, cell.word), np.iinfo(np.int64).max)
        self._own = np.append(
            sampler.contexts.own_share(
                cell.count, mean_tables, customers[cell.context]
            ),
            0,
        )
        self._shares = [
            sampler.contexts.parent_share(stripes[row, sweep].context_tables, customers)
            for sweep in sweeps
        ]
        self._parents = [
            sampler.parent_probabilities(stripes[column, sweep], sweep)
            for sweep in sweeps
        ]

    def __call__(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        keys = _key(context, word)
        indices = np.searchsorted(self._keys, keys)
        backoff_sum = sum(
            weights[context] * probs[word]
            for weights, probs in zip(self._shares, self._parents)
        )
        return self._own[indices] * (self._keys[indices] == keys) + backoff_sum / len(
            self._shares
        )


@dataclass(frozen=True)
class PitmanYorModel:
    """A fitted model backed by saved tables. ``corpus`` is the input to ``fit`` as word IDs, or None after ``load``."""

    corpus: DataFrame | None
    vocabulary: DataFrame
    cells: DataFrame
    seatings: DataFrame
    sampler: Sampler
    samples: range
    tokens_per_cell: int
    block_bytes: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        held_out: Column | None = None,
        contexts: PitmanYorParams = PitmanYorParams(discount=0.85, strength=10),
        parent: PitmanYorParams = PitmanYorParams(discount=0.7, strength=10),
        burn_in: int = 3,
        samples: int = 3,
        seed: int = 0,
        tokens_per_cell: int = 3_000_000,
        block_bytes: int = 16 << 20,
    ) -> "PitmanYorModel":
        """Fit the model on the full ``text`` of every row where ``held_out`` is false (all rows by default).

        Retains the seatings of the ``samples`` sweeps after ``burn_in``. Null text is treated as empty,
        duplicate rows count once per occurrence, and other columns are ignored. With no training rows,
        every token maps to the unknown token and has probability 1.
        """
        if samples < 1 or burn_in < 0:
            raise ValueError("samples must be positive, and burn_in not negative")
        scratch_dir = create_scratch_folder(docs.sparkSession, "words")
        with scratch_scope():
            blocks, num_tokens = tokenize_documents(
                docs, F.lit(False) if held_out is None else held_out, block_bytes
            )
            num_stripes = compute_num_stripes(num_tokens, tokens_per_cell)
            vocabulary = write_parquet(
                build_vocabulary(blocks, num_stripes), f"{scratch_dir}/vocabulary"
            )
            corpus = write_parquet(
                assign_word_ids(blocks, vocabulary), f"{scratch_dir}/corpus"
            )
        cells = save(_count_bigrams(corpus, num_stripes))

        seatings, totals, sampler = [], [], None
        for sweep in range(burn_in + samples + 1):
            seating = (
                _run_gibbs_sweep(cells, seatings[-1], sampler)
                if sweep
                else _init_seating(vocabulary, num_stripes)
            )
            seating, sweep_totals = save_with_metric(
                seating, F.struct(F.sum("customers"), F.sum("tables"))
            )
            seatings = [*seatings, seating]
            totals = [*totals, tuple(sweep_totals)]
            sampler = Sampler(contexts, parent, num_stripes, totals[0][1], seed, totals)
        retained_seatings = reduce(DataFrame.union, seatings[burn_in:])
        sweeps = range(burn_in + 1, len(totals))
        return cls(
            corpus,
            vocabulary,
            cells,
            retained_seatings,
            sampler,
            sweeps,
            tokens_per_cell,
            block_bytes,
        )

    def save(self, path: str) -> None:
        """Save the model, excluding its corpus, to a new path."""
        sizes = {
            "tokens_per_cell": self.tokens_per_cell,
            "block_bytes": self.block_bytes,
        }
        parameters = {
            "sampler": asdict(self.sampler),
            "first_sample": self.samples.start,
            "sizes": sizes,
        }
        tables = {name: getattr(self, name) for name in _STORED_TABLES}
        write_model(self.cells.sparkSession, path, parameters, **tables)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PitmanYorModel":
        """Load a saved model. It scores documents identically to the original."""
        parameters = read_parameters(spark, path)
        crp_params = {
            level: PitmanYorParams(**parameters["sampler"][level])
            for level in ("contexts", "parent")
        }
        sampler = Sampler(**parameters["sampler"] | crp_params)
        samples = range(parameters["first_sample"], len(sampler.totals))
        tables = {name: read_table(spark, path, name) for name in _STORED_TABLES}
        return cls(
            None, sampler=sampler, samples=samples, **tables, **parameters["sizes"]
        )

    @property
    def train_tokens(self) -> int:
        """The number of tokens the model was trained on."""
        return self.sampler.totals[0][0]

    def score(self, docs: DataFrame | None = None) -> DataFrame:
        """Score ``docs`` as held-out data, or every row passed to ``fit`` if ``docs`` is omitted.

        Each output row has ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (in-vocabulary tokens),
        ``train_tokens``, the text's log10 probability under an add-one unigram model (``base_score``) and under
        this model (``score``), and ``perplexity``. Null or empty text is a single end-of-document token. Rows
        with a null or duplicate ID are scored independently. Empty input returns an empty result.
        """
        corpus = self.corpus
        if docs is not None:
            corpus = compute_and_save(
                docs.sparkSession,
                lambda: assign_word_ids(
                    tokenize_documents(docs, F.lit(True), self.block_bytes)[0],
                    self.vocabulary,
                ),
            )
        if corpus is None:
            raise ValueError("a loaded model has no corpus, so it needs docs to score")
        scored_blocks = corpus.drop("tokens").join(self._block_scores(corpus), "block")
        scored_docs = scored_blocks.select(
            F.inline(F.arrays_zip("documents", "n_known", "log_counts", "score"))
        )
        n_tokens = F.col("documents.n_tokens")
        base_score = F.col("log_counts") - n_tokens * math.log10(
            self.train_tokens + self.sampler.known_words + 1
        )
        return scored_docs.select(
            "documents.*",
            "n_known",
            F.lit(self.train_tokens).cast("long").alias("train_tokens"),
            base_score.alias("base_score"),
            "score",
            F.pow(10.0, -F.col("score") / n_tokens).alias("perplexity"),
        )

    def _tokens_by_cell(self, corpus: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each ``block``'s tokens as blobs keyed by ``cell`` and ``salt``, along with the distinct keys.

        Skewed cells are salted in proportion to their token count.
        """
        num_stripes = self.sampler.stripes

        def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, bigrams in Bigrams.of_blocks(batches, num_stripes):
                yield pa.record_batch(
                    pc.value_counts(bigrams.cell).flatten(), ["cell", "tokens"]
                )

        def encode_tokens(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block, bigrams in Bigrams.of_blocks(batches, num_stripes):
                lengths = block["documents"].values.field("n_tokens").to_numpy()
                doc_indices = np.repeat(
                    np.arange(len(lengths), dtype=np.int32), lengths
                )
                order = pc.sort_indices(bigrams.cell).to_numpy()
                cell_ids, blobs = encode_blobs(
                    *[array[order] for array in (*vars(bigrams).values(), doc_indices)]
                )
                yield pa.record_batch(
                    {
                        "cell": cell_ids,
                        "block": pa.repeat(block["block"], len(cell_ids)),
                        "parcel": blobs,
                    }
                )

        counts_by_cell = (
            corpus.select("tokens")
            .mapInArrow(count_tokens, "cell int, tokens long")
            .groupBy("cell")
        )
        salt_counts = counts_by_cell.agg(
            F.ceil(F.sum("tokens") / (2 * self.tokens_per_cell)).alias("salts")
        )
        salt_counts, num_skewed = save_with_metric(
            salt_counts, F.expr("count_if(salts > 1)")
        )
        salt_lookup = (
            F.broadcast(salt_counts.filter("salts > 1"))
            if num_skewed <= MAX_BROADCAST_KEYS
            else salt_counts
        )
        token_blobs = corpus.select("block", "documents", "tokens").mapInArrow(
            encode_tokens, "cell int, block long, parcel binary"
        )
        salted = token_blobs.join(salt_lookup, "cell", "left").withColumn(
            "salt", F.expr("pmod(xxhash64(block), nvl(salts, 1))")
        )
        return salted.drop("salts"), salt_counts.selectExpr(
            "cell", "explode(sequence(0, salts - 1)) AS salt"
        )

    def _block_scores(self, corpus: DataFrame) -> DataFrame:
        """Return one row per ``block``, with its documents' scores in the ``score`` array."""
        sampler, sweeps = self.sampler, self.samples

        def score_cell(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
            predict = _Predictor(key[0].as_py(), rows, sampler, sweeps)
            token_rows = rows.select(["block", "parcel"]).drop_null()
            block_ids = token_rows["block"].to_numpy()
            output_batches = []
            for blob_indices, context, word, doc_indices in decode_blobs(
                token_rows["parcel"].combine_chunks(), 3
            ):
                starts = run_offsets(_key(blob_indices, doc_indices))[:-1]
                losses = np.rint(
                    -np.log10(np.minimum(predict(context, word), 1)) * _SCORE_SCALE
                ).astype(np.int64)
                encoded = encode_blobs(
                    block_ids[blob_indices[starts]],
                    doc_indices[starts],
                    np.add.reduceat(losses, starts),
                )
                output_batches.append(pa.record_batch(list(encoded), token_rows.schema))
            return pa.Table.from_batches(output_batches, token_rows.schema)

        def sum_partial_scores(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
            _, doc_indices, losses = np.concatenate(
                list(decode_blobs(rows["parcel"].combine_chunks(), 2)), axis=1
            )
            doc_losses = np.zeros(doc_indices.max() + 1, np.int64)
            np.add.at(doc_losses, doc_indices, losses)
            return pa.table(
                {"block": [key[0].as_py()], "score": [-doc_losses / _SCORE_SCALE]}
            )

        token_blobs, cell_keys = self._tokens_by_cell(corpus)
        input_dfs = [
            token_blobs,
            cell_keys.join(self.cells, "cell"),
            _join_stripe_seatings(cell_keys, self.seatings, sampler.stripes),
        ]
        cell_inputs = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), input_dfs
        )
        partial_scores = cell_inputs.groupBy("cell", "salt").applyInArrow(
            score_cell, "block long, parcel binary"
        )
        return partial_scores.groupBy("block").applyInArrow(
            sum_partial_scores, "block long, score array<double>"
        )
