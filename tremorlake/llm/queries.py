"""Named queries over the Parquet tables ``documents``, ``benchmark``, ``pages``, ``conversations`` and ``embeddings``.

Each applies one operator to a whole table, and reduces long outputs to digests that are easy to compare between runs.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import replace
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    posexplode,
    sha2,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tremorlake.llm.chat import parse_turns, unescape
from tremorlake.llm.collocations import mine_collocations
from tremorlake.llm.decontamination import find_contamination
from tremorlake.llm.language_model import score_documents, train_language_model
from tremorlake.llm.licenses import scan_licenses
from tremorlake.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from tremorlake.llm.packing import tokenize_and_chunk, pack_chunks
from tremorlake.llm.quality import TEXT_METRICS, evaluate_quality
from tremorlake.llm.secrets import BASE_RULES, RULES, find_secrets
from tremorlake.llm.sharding import assign_shards, text_size
from tremorlake.llm.warc import read_warc, resolve_revisits, write_warc
from tremorlake.llm.whitening import fit_whitening, quantise, scaled_deviation, whiten
from tremorlake.scratch import materialize, new_scratch_path

N_SHARDS = 8
NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(shingle_words=3, percent=85)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary license and its category, plus all matched licenses and sentence ids."""
    matches = scan_licenses(read_table(spark, data_dir, "documents"))
    list_columns = (
        array_join(name, ",").alias(name) for name in ("licenses", "sentence_ids")
    )
    return matches.select("doc_id", "license", "category", *list_columns)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC, read them back, and return each page's record type, payload size and payload digest."""
    warc_dir = new_scratch_path(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), warc_dir)
    size = length("payload").cast("long").alias("payload_bytes")
    columns = (
        "page_id",
        "record_type",
        "record_id",
        "refers_to_record",
        size,
        "payload_digest",
    )
    pages = resolve_revisits(
        materialize(read_warc(spark, warc_dir).select(*columns)),
        "payload_bytes",
        "payload_digest",
    )
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, in id order, across eight shards of roughly equal byte size."""
    checksum = crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32")
    doc_sizes = read_table(spark, data_dir, "documents").select(
        "doc_id", text_size().alias("size"), checksum
    )
    sharded = assign_shards(doc_sizes, N_SHARDS, col("size"))
    law_col = lit("bytes").alias("law")
    grown_shard_col = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", law_col, "shard", "slot", grown_shard_col
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words, a count and digest of matched items, and contamination flag."""
    overlap = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    n_items = F.size("item_ids").cast("long")
    digest = sha2(array_join("item_ids", ","), 256)
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        n_items.alias("n_items"),
        digest.alias("items_sha256"),
        "contaminated",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, whether it is too short or repetitive, and whether it passes all quality rules."""
    evaluated = evaluate_quality(
        read_table(spark, data_dir, "documents"), measures=TEXT_METRICS
    )
    base_failed = (col("n_words") < 10) | (
        100 * col("n_repeat_words") > 20 * col("n_words")
    )
    return evaluated.select(
        "doc_id", *TEXT_METRICS, base_failed.alias("base_failed"), "kept"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document span counts and a digest for the three base rules, plus all spans as ``kind:start:end``.

    Base rule spans cover the full match, so an assignment's span starts at its keyword.
    """

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    base_kinds = [rule.kind for rule in BASE_RULES]
    rules = [
        replace(rule, includes_lead=True) if rule in BASE_RULES else rule
        for rule in RULES
    ]
    return find_secrets(read_table(spark, data_dir, "documents"), rules).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the minimum id in its near-duplicate cluster (85% three-word shingle similarity)."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), NEAR_DUPLICATE_SIMILARITY
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk with its position in a 2,048-token sequence and a checksum of its token ids."""
    chunks = tokenize_and_chunk(read_table(spark, data_dir, "documents"))
    return pack_chunks(
        chunks.select(
            "doc_id", "piece", "start", "length", crc32("ids").alias("ids_crc32")
        )
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the unigram and full models, holding 20% out of training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(1)
    model = train_language_model(documents.where(~held_out))
    return score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 highest-scoring bigram and trigram collocations per language.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of the left and right parts at its weakest split, and
    ``n`` is the total word count for the language.
    """
    top = mine_collocations(read_table(spark, data_dir, "documents")).top()
    counts = top.withColumnsRenamed(
        {"count": "a", "left_count": "l", "right_count": "r", "n_words": "n"}
    )
    return counts.select(
        "lang", col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid embedding's whitened values on the top four principal components, with fit statistics.

    ``deviation`` is ``scaled_deviation`` cast to long. It overflows 64 bits and becomes null from about ten million
    vectors, while ``wide_deviation`` keeps the full value.
    """
    vectors = quantise(read_table(spark, data_dir, "embeddings"))
    model = fit_whitening(vectors)
    whitened = whiten(vectors, model).withColumn(
        "wide_deviation", scaled_deviation(model.mean)
    )
    return whitened.select(
        "vec_id", "wide_deviation", posexplode("whitened").alias("index", "whitened")
    ).select(
        "vec_id",
        (col("index") + 1).alias("component"),
        lit(model.mean.n).cast("long").alias("n"),
        col("wide_deviation").try_cast("long").alias("deviation"),
        "whitened",
        lit(model.explained.tolist())
        .cast("array<double>")[col("index")]
        .alias("explained"),
        lit(model.identity_error).alias("identity_error"),
        "wide_deviation",
    )


def chat_digests(windows: DataFrame) -> DataFrame:
    """Parse formatted windows and return per-conversation counts and SHA-256 digests of the turns and loss spans.

    Hashing is sequential, so a single task processes a conversation's windows in order, streaming them one at a time.
    """
    schema = pa.schema(
        {
            "conv_id": pa.int64(),
            "n_turns": pa.int64(),
            "turns_sha256": pa.string(),
            "loss_chars": pa.int64(),
            "loss_sha256": pa.string(),
            "formatted_chars": pa.int64(),
            "n_windows": pa.int64(),
        }
    )

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for b in batches
            for start in range(0, b.num_rows, 256)
            for row in b.slice(start, 256).to_pylist()
        )
        digests = (
            _digest_conversation(*group)
            for group in groupby(rows, key=lambda row: row["conv_id"])
        )
        for digest_batch in batched(digests, 4_096):
            yield pa.RecordBatch.from_pylist(list(digest_batch), schema)

    sorted_windows = windows.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return sorted_windows.mapInArrow(digest_partition, from_arrow_schema(schema))


def _digest_conversation(conv_id: int, windows: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars", "n_windows"], 0)
    for window in windows:
        for role, text in parse_turns(window["text"])[window["n_repeated"] :]:
            turns_hash.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        for span in window["loss_spans"]:
            target = unescape(window["text"][span["start"] : span["end"]])
            loss_hash.update(target.encode())
            counts["loss_chars"] += len(target)
        counts["formatted_chars"] += len(window["text"])
        counts["n_windows"] += 1
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **counts,
    }
