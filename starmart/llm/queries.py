"""Queries that apply the corpus operators to a directory of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import storage
from starmart.llm.attention import GatedAttentionNetwork
from starmart.llm.bpe import Tokenizer, read_ranks
from starmart.llm.chat import TEMPLATES, format_conversations
from starmart.llm.decontamination import flag_contaminated
from starmart.llm.embedding_dedup import find_near_duplicate_vectors
from starmart.llm.jaccard_join import near_duplicate_classes
from starmart.llm.quality import score_quality, fit_quality_model
from starmart.llm.sentence_dedup import remove_repeated_spans
from starmart.llm.suffix_dedup import remove_repeated_bytes
from starmart.llm.url_filter import apply_url_rules
from starmart.llm.warc import read_warc, resolve_revisits, write_warc
from starmart.sources.datasets import read_dataset, read_datasets

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
MIN_QUALITY = 0.5


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in an earlier document and return per-document statistics."""
    deduped = remove_repeated_bytes(read_dataset(spark, data_dir, "documents"))
    zero = F.lit(0).cast("bigint")
    removed_bytes = F.aggregate(
        "removed", zero, lambda acc, span: acc + span.end - span.start
    )
    return deduped.select(
        "doc_id",
        (F.length("kept") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def sentence_span_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen sentence spans from each document's text."""
    return remove_repeated_spans(read_dataset(spark, data_dir, "documents")).drop("row")


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and number of direct matches."""
    return near_duplicate_classes(read_dataset(spark, data_dir, "documents"))


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and connected component, linking at cosine similarity >= 0.9."""
    return find_near_duplicate_vectors(read_dataset(spark, data_dir, "embeddings"))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing benchmark items, with the item ids and the highest coverage."""
    flagged = flag_contaminated(
        *read_datasets(spark, data_dir, "documents", "benchmark")
    )
    return flagged.select(
        "doc_id",
        "contaminated",
        F.col("leaks.item_id").alias("item_ids"),
        F.zeroifnull(F.array_max("leaks.coverage")).alias("coverage"),
    )


def is_held_out() -> Column:
    """Return whether a row is in the holdout set, the third of ids excluded from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def train_quality_model(docs: DataFrame, data_dir: str) -> GatedAttentionNetwork:
    """Train the quality model on the ``docs`` labelled in ``data_dir``, excluding the holdout."""
    labels = read_dataset(docs.sparkSession, data_dir, "labels")
    return fit_quality_model(docs, labels.filter(~is_held_out()))


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality model trained on the labels that aren't held out."""
    docs = read_dataset(spark, data_dir, "documents")
    score = score_quality(docs["text"], train_quality_model(docs, data_dir))["score"]
    return docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    ).withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def judge_pages(
    spark: SparkSession, data_dir: str, rules: DataFrame, redirects: str | None = None
) -> DataFrame:
    """Allow or block each page by ``rules`` and its URL aliases; ``redirects`` is a Parquet log."""
    redirect_log = spark.read.parquet(redirects) if redirects else None
    return apply_url_rules(read_dataset(spark, data_dir, "pages"), rules, redirect_log)


def format_chats(
    spark: SparkSession, data_dir: str, template: str = "instruction"
) -> DataFrame:
    """Render conversations as text with a loss mask, using the instruction or chatml template."""
    return format_conversations(
        read_dataset(spark, data_dir, "conversations"), TEMPLATES[template]
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the pages as WARC files, read them back and return each page's record metadata."""
    folder = folder or storage.new_scratch_path(spark, "warc")
    write_warc(read_dataset(spark, data_dir, "pages"), folder)
    records = read_warc(spark, folder).select(
        "page_id",
        "record_id",
        "record_type",
        "refers_to",
        "error",
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
    )
    return resolve_revisits(records, "page_id", "payload_bytes").select(
        "page_id",
        F.coalesce("payload_bytes", "original.payload_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        F.col("original.page_id").alias("refers_to"),
        "error",
    )


def tokenize(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Return each document's ``token_ids``, with digests of the ids and the decoded bytes.

    ``rank_file`` defaults to ``RANK_FILE`` in the directory given by ``$TOKENIZER_DIR``.
    """
    ranks = read_ranks(
        rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    )
    round_trip = Tokenizer(docs.sparkSession, ranks).round_trip(docs["text"])
    ids = F.col("trip.ids")
    return docs.select("doc_id", round_trip.alias("trip")).select(
        "doc_id",
        ids.alias("token_ids"),
        F.size(ids).cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(ids.cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def encode_documents(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Tokenize each document using a tiktoken rank file."""
    return tokenize(read_dataset(spark, data_dir, "documents"), rank_file)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both forms."""
    return encode_documents(spark, data_dir, rank_file).drop("token_ids")
