"""Pipeline from raw documents to training tokens: filter, deduplicate, decontaminate and tokenize.

Each stage takes the previous stage's output and the directory containing the ``labels`` and
``benchmark`` tables. All stages except the last preserve their input columns, whatever their names.
Texts are processed in full, null ids sort last, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import storage
from starmart.llm.decontamination import flag_contaminated
from starmart.llm.jaccard_join import drop_near_duplicates
from starmart.llm.quality import score_quality
from starmart.llm.queries import MIN_QUALITY, train_quality_model, tokenize
from starmart.llm.sentence_dedup import remove_repeated_spans
from starmart.sources.datasets import read_dataset


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents. Null text is scored as empty; duplicates get the same score."""
    return docs.filter(
        score_quality(docs["text"], train_quality_model(docs, sf_dir))["score"]
        >= MIN_QUALITY
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, by lowest id. Texts without words are not grouped."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen sentence spans and drop documents that contain nothing else.

    ``n_chars`` is recomputed for modified texts. Null and empty texts are kept, and rows with the
    same id are not deduplicated against each other.
    """
    deduped_df = remove_repeated_spans(docs)
    n_removed = F.col("n_removed")
    updated_columns = {
        "text": F.col("text"),
        "n_chars": F.when(n_removed > 0, F.length("text")).otherwise(
            F.col("row.n_chars")
        ),
    }
    return deduped_df.filter(
        (n_removed == 0) | (n_removed < F.col("n_sentences"))
    ).select(
        *(
            updated_columns.get(name, F.col("row")[name]).alias(name)
            for name in docs.columns
        )
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all documents containing a benchmark item, including duplicates. Null texts are kept."""
    flagged_df = flag_contaminated(docs, read_dataset(spark, sf_dir, "benchmark"))
    return flagged_df.filter(~F.col("contaminated")).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, tokens and token digests. Null text produces no tokens."""
    return tokenize(docs)


PIPELINE_STAGES = [
    ("quality_classifier", filter_by_quality),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("sentence_span_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_level_bpe", encode),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each as Parquet under ``output_dir``.

    Pass the directory of an interrupted run to resume after its last completed stage.
    """
    output_dir = output_dir or storage.new_scratch_path(spark, "corpus")
    docs = read_dataset(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        attempt_paths = [
            f"{output_dir}/{name}/{x}"
            for x in storage.list_child_names(spark, f"{output_dir}/{name}")
        ]
        output_path = next(
            (path for path in attempt_paths if storage.is_write_complete(spark, path)),
            None,
        )
        if output_path is None:
            output_path = f"{output_dir}/{name}/attempt-{len(attempt_paths) + 1}"
            stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs
