"""Pipeline that turns raw documents into packed training sequences.

Quality filters run first because they are cheap and reduce the input to every later stage. Near-duplicate and
contaminated documents are dropped next, then the remaining text is redacted, tokenized and packed. Each stage's output
is materialized as Parquet, so losing an executor only requires recomputing the current stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, crc32, length

from tremorlake.llm.decontamination import drop_contaminated
from tremorlake.llm.near_duplicates import drop_near_duplicates
from tremorlake.llm.packing import tokenize_and_chunk, pack_chunks
from tremorlake.llm.quality import drop_low_quality
from tremorlake.llm.queries import read_table
from tremorlake.llm.secrets import redact_secrets
from tremorlake.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that pass every quality rule.

    Each row is evaluated independently on its full text, so identical texts and duplicate rows get the same result,
    even with a null id. Null and empty texts are dropped. All columns are preserved, regardless of name. Empty input
    returns an empty DataFrame.
    """
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each near-duplicate cluster.

    Documents are linked when the five-word shingles of their full texts are at least 80% similar. If several rows share
    the lowest id, including exact duplicates, the one whose text sorts first is kept. Rows with no words, a null text
    or a null id are never linked. All columns are preserved, regardless of name. Empty input returns an empty
    DataFrame.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which 5% or more of the words overlap benchmark passages.

    Each row is evaluated independently on its full text, including duplicate rows and rows with a null id. Null texts
    and texts with no words are kept. All columns are preserved, regardless of name. Empty input returns an empty
    DataFrame.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret in the full text with a placeholder and update ``n_chars`` if present.

    Overlapping or tied matches share one placeholder. Every row is kept, including duplicates and rows with a null id.
    Null and empty texts are unchanged. All other columns are preserved, regardless of name. Empty input returns an
    empty DataFrame.
    """
    redacted_df = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    text_length = length("text").cast(docs.schema["n_chars"].dataType)
    return redacted_df.withColumn("n_chars", coalesce(text_length, "n_chars"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk the documents, then pack the chunks into 2,048-token sequences.

    Returns one row per chunk with its token ``ids`` and its position in a sequence; use ``assemble_sequences`` to get
    one row per sequence. Longer texts are split into several chunks, and a null or empty text becomes a single end
    token. Duplicate rows and rows with a null id are all packed, and chunks of equal length may swap positions. Other
    columns are dropped, regardless of name. Empty input returns an empty DataFrame.
    """
    return pack_chunks(tokenize_and_chunk(docs).withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("secret_redaction", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed token ids of the retained documents."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
