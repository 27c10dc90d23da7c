"""Text scoring with a log-bilinear language model trained on the full corpus.

The most frequent words and the end-of-text token each have their own embeddings. All rarer words share one token id,
whose probability is split among them by count, so every word still has its own probability.

Word counts are stored in a table. Counts for the bounded set of frequent words are broadcast; the rest are joined. The
network is trained in rounds over disjoint shards that together cover every token. In each round, every task trains a
model replica on its partition of the shard, and the replicas are averaged. The number of replicas depends on the token
count, not on the input partitioning.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
)

from tremorlake.llm.documents import select_id_and_text
from tremorlake.llm.log_bilinear import LogBilinear, build_frequency_tree
from tremorlake.llm.shared import CachedBroadcast
from tremorlake.llm.words import (
    TokenizedTexts,
    lengths_to_offsets,
    segment_sums,
    split_batches_by_size,
    split_words,
)
from tremorlake.operators.keyed import join_skewed_lookup
from tremorlake.scratch import materialize, new_scratch_path, temporary_results

SMOOTHING = 0.5
END, RARE, FIRST_WORD = range(3)

_MAX_FREQUENT_WORD_BYTES = 32
_TOKENS_PER_BATCH = 500_000
_ROWS_PER_MESSAGE = 2_048


@dataclass(frozen=True)
class TrainingConfig:
    """Language model hyperparameters.

    The ``vocabulary`` most frequent words get their own embeddings. ``copy_tokens`` is the (min, max) number of tokens
    that each replica trains on per round. A word is frequent if it accounts for more than one in ``frequent_words``
    tokens, so there are fewer than ``frequent_words`` such words.
    """

    vocabulary: int = 65_536
    branching: int = 28
    depth: int = 3
    context: int = 3
    dimensions: int = 16
    noise_samples: int = 3
    learning_rate: float = 0.4
    epochs: int = 1
    rounds: int = 4
    copy_tokens: tuple[int, int] = (1_000_000, 100_000_000)
    frequent_words: int = 2_000_000
    seed: int = 0


@dataclass(frozen=True)
class Vocabulary:
    """The frequent ``words`` and their ``counts``, by descending count. The first ``size`` have their own token ids."""

    words: pa.Array
    counts: np.ndarray
    size: int

    def places(self, tokenized: TokenizedTexts) -> np.ndarray:
        """Return the vocabulary index of each word, or ``len(self.words)`` for out-of-vocabulary words."""
        return (
            pc.index_in(tokenized.vocabulary, self.words)
            .fill_null(len(self.words))
            .to_numpy()[tokenized.codes]
        )

    def entries(self, word_indices: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Map vocabulary indices to token ids, inserting ``END`` after each text."""
        return np.insert(
            np.where(word_indices < self.size, word_indices + FIRST_WORD, RARE),
            offsets[1:],
            END,
        ).astype(np.int32)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model and its corpus statistics.

    ``counts`` contains every training ``word`` with its ``count``. ``n_distinct`` includes the end-of-text token.
    """

    counts: DataFrame
    vocabulary: Vocabulary
    n_texts: int
    n_tokens: int
    n_distinct: int
    network: LogBilinear


def train_language_model(
    documents: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a language model on every token in the ``text`` column.

    Each text is split on ASCII whitespace, with A-Z lowercased, and followed by one end-of-text token. Null text is
    treated as empty, duplicate rows are all counted, and frequency ties are broken lexicographically. Other columns are
    ignored regardless of name. Empty input gives an untrained model for which all tokens are unknown. Counts are exact;
    as with any stochastic training, the network weights depend on row order.
    """
    texts = documents.select(col("text").cast("string"))
    partial_counts = texts.mapInArrow(_count_words, "word string, count long")
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    n_texts = texts.count()
    n_words, n_distinct = counts.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    is_frequent = _is_short_word() & (col("count") > n_words // config.frequent_words)
    frequent = (
        counts.filter(is_frequent)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    words = frequent["word"].combine_chunks().cast(pa.large_string())
    vocabulary = Vocabulary(
        words, frequent["count"].to_numpy(), min(config.vocabulary, len(words))
    )

    # The RARE token is smoothed for one extra word type, which represents all unseen words.
    top_counts = vocabulary.counts[: vocabulary.size]
    rare_count = n_words - top_counts.sum() + SMOOTHING * (n_distinct - len(top_counts))
    levels = build_frequency_tree(
        np.append([n_texts, rare_count], top_counts) + SMOOTHING,
        config.branching,
        config.depth,
    )
    network = LogBilinear.untrained(
        levels, config.context, config.dimensions, config.seed
    )
    if n_texts:
        with temporary_results(documents.sparkSession):
            shards = _partition_tokens_by_round(
                texts, vocabulary, n_words + n_texts, config
            )
            for round_index, tokens in enumerate(shards * config.epochs):
                network = _train_round(tokens, network, config, round_index)
    return LanguageModel(
        counts,
        vocabulary,
        n_texts,
        n_words + n_texts,
        n_distinct + (n_texts > 0),
        network,
    )


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` and the log10 probabilities ``unigram_score`` and ``score`` per row.

    ``unigram_score`` assigns a token with training count c the probability (c + 0.5) / (N + 0.5 (V + 1)), where N and V
    are the total and distinct training token counts. ``score`` uses the full model. A null or empty text consists of
    just the end-of-text token. Every row is scored independently and without truncation, including duplicates and rows
    with a null id. Other columns are ignored, and empty input returns no rows.
    """
    broadcast = CachedBroadcast(
        documents.sparkSession, (model.vocabulary, model.network, model.n_texts)
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            yield _score_batch(batch, *broadcast.value)

    schema = "doc_id long, n_tokens long, n_known long, log_counts double, log_entries double, rare array<string>"
    scored = select_id_and_text(documents).mapInArrow(score_partition, schema)
    partial_scores = materialize(
        scored.withColumn("row", monotonically_increasing_id())
    )

    # Words missing from the broadcast vocabulary were scored as unseen, so correct them with their actual counts. Only
    # words that were excluded for their length can be frequent enough to skew the join.
    rare_words = partial_scores.select("row", explode("rare").alias("word"))
    is_long = ~_is_short_word()
    rare_counts = rare_words.filter(~is_long).join(model.counts, "word")
    rare_counts = rare_counts.unionByName(
        join_skewed_lookup(
            rare_words.filter(is_long), model.counts.filter(is_long), "word", "row"
        )
    )
    gain = log10((col("count") + SMOOTHING) / SMOOTHING).cast("decimal(20, 15)")
    corrections = rare_counts.groupBy("row").agg(
        count("*").alias("n_rare"), F.sum(gain).cast("double").alias("gain")
    )
    log_counts = col("log_counts") + coalesce("gain", lit(0.0))
    log_total = float(np.log10(model.n_tokens + SMOOTHING * (model.n_distinct + 1)))
    return partial_scores.join(corrections, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + coalesce("n_rare", lit(0))).alias("n_known"),
        (log_counts - col("n_tokens") * log_total).alias("unigram_score"),
        (log_counts + col("log_entries")).alias("score"),
    )


def build_contexts(token_ids: np.ndarray, context_size: int) -> np.ndarray:
    """Return the token ids preceding each token, nearest first, padded with ``END`` before the start of a text."""
    contexts = np.full((context_size, len(token_ids)), END, np.int32)
    for lag, lagged_ids in enumerate(contexts, 1):
        lagged_ids[lag:] = token_ids[:-lag]
        if lag > 1:
            lagged_ids[contexts[lag - 2] == END] = END
    return contexts.T.copy()


def _is_short_word() -> Column:
    return octet_length("word") <= _MAX_FREQUENT_WORD_BYTES


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches):
        words = split_words(batch["text"])
        counts = np.bincount(words.codes, minlength=len(words.vocabulary))
        yield pa.record_batch(
            {"word": words.vocabulary.cast(pa.string()), "count": counts}
        )


def _partition_tokens_by_round(
    texts: DataFrame, vocabulary: Vocabulary, n_tokens: int, config: TrainingConfig
) -> list[DataFrame]:
    """Encode and write the texts once as token ids, returning one shard per round with one partition per replica."""
    spark, (min_tokens, max_tokens) = texts.sparkSession, config.copy_tokens
    n_rounds = min(max(n_tokens // min_tokens, 1), config.rounds)
    tokens_per_round = n_tokens // n_rounds
    n_replicas = max(
        min(tokens_per_round // min_tokens, spark.sparkContext.defaultParallelism),
        math.ceil(tokens_per_round / max_tokens),
    )
    top_indices = np.arange(vocabulary.size)
    broadcast = CachedBroadcast(
        spark,
        Vocabulary(
            vocabulary.words.take(top_indices),
            vocabulary.counts[top_indices],
            vocabulary.size,
        ),
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            words = split_words(batch["text"])
            token_ids = broadcast.value.entries(
                broadcast.value.places(words), words.bounds
            )
            text_rounds = (
                np.arange(batch.num_rows) + TaskContext.get().partitionId()
            ) % n_rounds
            token_rounds = np.repeat(text_rounds, words.counts + 1)
            chunks = [
                token_ids[token_rounds == round_index].tobytes()
                for round_index in range(n_rounds)
            ]
            yield pa.record_batch({"entries": chunks, "round": np.arange(n_rounds)})

    path = new_scratch_path(spark, "tokens")
    schema = "entries binary, round long"
    texts.mapInArrow(encode, schema).write.partitionBy("round").parquet(
        path, compression="zstd"
    )
    tokens = spark.read.schema(schema).parquet(path)
    return [
        tokens.filter(col("round") == round_index).coalesce(n_replicas)
        for round_index in range(n_rounds)
    ]


def _train_round(
    tokens: DataFrame, network: LogBilinear, config: TrainingConfig, round_index: int
) -> LogBilinear:
    """Train one replica per partition and average their parameter updates.

    Each parameter row is weighted by the squared gradients that the replica accumulated for it, so updates to rare
    words are not diluted.
    """
    broadcast = CachedBroadcast(tokens.sparkSession, network)
    width = network.rows.shape[1] + 1

    def train_replica(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        initial = broadcast.value
        rng = np.random.default_rng(
            [config.seed, round_index, TaskContext.get().partitionId()]
        )
        replica = LogBilinear(initial.levels, initial.rows, initial.squares)
        for token_ids in _rebatch_token_ids(batches):
            contexts = build_contexts(token_ids, replica.context)
            replica.learn(
                contexts, token_ids, config.noise_samples, config.learning_rate, rng
            )
        weights = (replica.squares - initial.squares)[:, None]
        updates = np.hstack([weights, weights * (replica.rows - initial.rows)])
        offsets = range(0, len(updates), _ROWS_PER_MESSAGE)
        chunks = [
            updates[offset : offset + _ROWS_PER_MESSAGE].tobytes() for offset in offsets
        ]
        yield pa.record_batch({"first": list(offsets), "changes": chunks})

    def sum_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for offset, updates in zip(
                batch["first"].to_pylist(), batch["changes"], strict=True
            ):
                sums[offset] = sums.get(offset, 0) + np.frombuffer(
                    updates.as_buffer(), np.float32
                )
        for offset, total in sums.items():
            yield pa.record_batch({"first": [offset], "changes": [total.tobytes()]})

    schema = "first long, changes binary"
    sums = (
        tokens.mapInArrow(train_replica, schema)
        .repartition("first")
        .mapInArrow(sum_updates, schema)
        .collect()
    )
    updates = np.frombuffer(
        b"".join(total for _, total in sorted(sums)), np.float32
    ).reshape(-1, width)
    weights = updates[:, :1]
    weighted_deltas = updates[:, 1:]
    params = network.rows + weighted_deltas / np.where(weights > 0, weights, 1)
    return LogBilinear(network.levels, params, network.squares + weights[:, 0])


def _rebatch_token_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Concatenate stored chunks of token ids, however small, into training-sized batches without splitting a text."""
    buffer = bytearray()
    for chunk in (chunk for batch in batches for chunk in batch["entries"]):
        buffer += chunk.as_py()
        if len(buffer) >= 4 * _TOKENS_PER_BATCH:
            yield np.frombuffer(buffer, np.int32)
            buffer = bytearray()
    if buffer:
        yield np.frombuffer(buffer, np.int32)


def _score_batch(
    batch: pa.RecordBatch,
    vocabulary: Vocabulary,
    network: LogBilinear,
    n_end_tokens: int,
) -> pa.RecordBatch:
    words = split_words(batch["text"])
    word_indices = vocabulary.places(words)
    is_rare = word_indices == len(vocabulary.words)
    n_rare = segment_sums(is_rare, words.bounds).astype(np.int64)
    rare_words = words.vocabulary.take(words.codes[is_rare]).cast(pa.string())

    # P(word) = P(token id) * smoothed count of the word / smoothed count of the token id.
    token_ids = vocabulary.entries(word_indices, words.bounds)
    log_ratios = network.log_probabilities(
        build_contexts(token_ids, network.context), token_ids
    ) / np.log(10)
    log_ratios -= np.log10(network.levels[0].counts)[token_ids]
    log_counts = np.log10(np.append(vocabulary.counts, 0) + SMOOTHING)[word_indices]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_tokens": words.counts + 1,
            "n_known": words.counts - n_rare + int(n_end_tokens > 0),
            "log_counts": segment_sums(log_counts, words.bounds)
            + np.log10(n_end_tokens + SMOOTHING),
            "log_entries": segment_sums(
                log_ratios, lengths_to_offsets(words.counts + 1)
            ),
            "rare": pa.ListArray.from_arrays(
                lengths_to_offsets(n_rare).astype(np.int32), rare_words
            ),
        }
    )
