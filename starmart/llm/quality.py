"""Document quality scoring with attention-based multiple instance learning over passages."""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import storage
from starmart.llm.arrays import (
    sizes_to_bounds,
    list_array,
    list_values,
    slice_by_text_bytes,
    rebatch_by_text_bytes,
)
from starmart.llm.attention import GatedAttentionNetwork, train
from starmart.llm.frames import with_row_key
from starmart.llm.passages import NUM_FEATURES, encode_passages

MAX_DOCUMENTS = 5_000
MAX_PASSAGES = 60_000


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
    max_documents: int = MAX_DOCUMENTS,
    max_passages: int = MAX_PASSAGES,
) -> GatedAttentionNetwork:
    """Train a binary classifier on the texts of ``docs`` and their 0/1 ``labels``.

    Training uses a bounded sample selected by id hash: at most ``max_documents`` labelled
    documents, limited to the whole documents that fit into ``max_passages`` passages (30 MB).

    Null ids and null labels are skipped, conflicting labels for an id are averaged, and duplicate
    rows count once. Other columns are ignored. Without any labelled document the model scores
    every text 0.5.
    """
    texts = with_row_key(docs, id_column, text_column)
    sample_key = F.xxhash64("doc_id")
    sampled_labels = storage.checkpoint(
        labels.groupBy(F.col(id_column).cast("bigint").alias("doc_id"))
        .agg(F.avg(F.col(label_column).cast("double")).alias("label"))
        .dropna()
        .join(texts, "doc_id", "semi")
        .orderBy(sample_key, "doc_id")
        .limit(max_documents)
    )
    bags = storage.checkpoint(
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .select(F.xxhash64("doc_id", "digest").alias("draw"), "label", "text")
        .dropDuplicates(["draw"])
        .mapInArrow(
            _encode_bags, "draw long, label double, size long, features array<float>"
        )
    )
    selected_keys, remaining_budget = [], max_passages
    for key, size in (
        bags.select("draw", "size").orderBy("draw").limit(max_documents).collect()
    ):
        if size <= remaining_budget:
            selected_keys.append(key)
            remaining_budget -= size
    keys_df = docs.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(selected_keys, pa.int64())})
    )
    sample = bags.join(F.broadcast(keys_df), "draw").toArrow().sort_by("draw")
    instances = list_values(sample["features"]).reshape(-1, NUM_FEATURES)
    return train(
        instances,
        sizes_to_bounds(sample["size"].to_numpy()),
        sample["label"].to_numpy(),
    )


def _encode_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_bytes(batches):
        features, bounds = encode_passages(batch["text"])
        yield (
            batch.drop_columns("text")
            .append_column("size", pa.array(np.diff(bounds)))
            .append_column(
                "features", list_array(features.ravel(), bounds * NUM_FEATURES)
            )
        )


def score_quality(text: Column, model: GatedAttentionNetwork) -> Column:
    """Return a struct of the text's ``score`` (0 to 1) and per-passage ``attention`` weights.

    Long texts are not truncated, and a null or empty text is treated as one empty passage. The
    result depends only on the text; other columns, duplicate rows and empty tables have no effect.
    """

    @F.arrow_udf("score double, attention array<float>")
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_score_batch(texts[chunk], model) for chunk in slice_by_text_bytes(texts)]
        )

    return score_texts(text)


def _score_batch(texts: pa.Array, model: GatedAttentionNetwork) -> pa.Array:
    features, bounds = encode_passages(texts)
    output = model.forward(features, bounds)
    attention = list_array(output.attention.astype(np.float32), bounds)
    return pa.StructArray.from_arrays(
        [pa.array(output.scores), attention], ["score", "attention"]
    )


def save_quality_model(
    spark: SparkSession, model: GatedAttentionNetwork, path: str
) -> None:
    """Store the weights as a new JSON file on any Hadoop file system."""
    weights = {name: values.tolist() for name, values in model._asdict().items()}
    storage.write_note(spark, path, json.dumps(weights))


def load_quality_model(spark: SparkSession, path: str) -> GatedAttentionNetwork:
    """Load a model written by ``save_quality_model``."""
    weights = json.loads(storage.read_text_file(spark, path))
    return GatedAttentionNetwork(
        **{name: np.array(values) for name, values in weights.items()}
    )
