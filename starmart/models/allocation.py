"""Latent Dirichlet allocation by online variational Bayes, vectorized over batches of documents.

For the same seed and partitioning, this produces the same model and topic weights as Spark's
``LDA``. Spark processes one document at a time; here each task processes a whole Arrow batch. Tasks
emit only partial sums by word and topic, so their output size is independent of the document count.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.mllib.common import callJavaFunc
from pyspark.mllib.linalg import Matrices, Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.storage import checkpoint

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A document's topic mixture has converged once its mean absolute change is at most this.
_CONVERGENCE_TOLERANCE = 1e-3
# Initial values are drawn from a gamma distribution with this shape and a mean of 1.
_INIT_GAMMA_SHAPE = 100.0
# Documents are processed in blocks of about this many words, to fit in the CPU cache.
_BLOCK_WORDS = 8_192
# Batches are coalesced to this size so that blocks can be filled with documents of similar length.
_BATCH_BYTES = 16 * 1024 * 1024
_EPSILON = 1e-100


def bag_of_words(vector_col: str) -> Column:
    """Return the ``indices`` and ``values`` of a sparse vector column as a struct."""
    return F.unwrap_udt(vector_col).dropFields("type", "size")


def fit(lda: LDA, documents: DataFrame) -> LocalLDAModel:
    """Fit an LDA model on sparse features. Equivalent to ``lda.fit(documents)``."""
    if (lda.getOptimizer(), lda.getSubsamplingRate()) != ("online", 1.0):
        raise ValueError(
            "Only the online optimizer with a subsampling rate of 1 is supported"
        )
    spark = documents.sparkSession
    features_col = lda.getFeaturesCol()
    documents = checkpoint(documents.select(features_col))
    initial_model = lda.copy({lda.maxIter: 0}).fit(documents.limit(1))
    topics = initial_model.topicsMatrix().toArray()
    doc_prior = initial_model.estimatedDocConcentration().toArray()
    word_prior = initial_model._java_obj.oldLocalModel().topicConcentration()
    bags = documents.select(
        bag_of_words(features_col).alias("bag"), F.monotonically_increasing_id()
    )
    num_partitions = documents.rdd.getNumPartitions()
    rng = spark._jvm.java.util.Random(lda.getSeed())
    rng.nextLong()  # Skip the first seed, which was used to initialize the topics.
    for iteration in range(1, lda.getMaxIter() + 1):
        sampled_df, seed = bags.sample(True, 1.0, rng.nextLong()), rng.nextLong()
        initial_mixtures = [
            _init_topic_mixture(spark, seed + i, len(doc_prior))
            for i in range(num_partitions)
        ]
        counts, log_prob_sums, num_docs = _expected_counts(
            sampled_df, topics, doc_prior, initial_mixtures
        )
        if num_docs:
            learning_rate = (
                lda.getLearningOffset() + iteration
            ) ** -lda.getLearningDecay()
            topics = (1 - learning_rate) * topics + learning_rate * (
                counts + word_prior
            )
            new_prior = doc_prior + learning_rate * _prior_newton_step(
                doc_prior, log_prob_sums / num_docs
            )
            doc_prior = (
                new_prior
                if lda.getOptimizeDocConcentration() and (new_prior > 0).all()
                else doc_prior
            )
    template = initial_model.copy({initial_model.maxIter: lda.getMaxIter()})
    return _build_lda_model(template, topics, doc_prior, word_prior)


def topic_weights(model: LocalLDAModel) -> Column:
    """Return ``model.transform``'s topic distribution as an array, or zeros for empty documents."""
    spark = SparkSession.active()
    doc_prior = model.estimatedDocConcentration().toArray()
    word_probs_bc = spark.sparkContext.broadcast(
        _exp_dirichlet_expectation(model.topicsMatrix().toArray())
    )
    initial_mixture = _init_topic_mixture(
        spark, model._java_obj.oldLocalModel().getSeed(), len(doc_prior)
    )

    @F.arrow_udf("array<double>")
    def infer_weights(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for bags in _coalesce_batches(batches):
            mixtures = _infer_topic_mixtures(
                bags, word_probs_bc.value, doc_prior, initial_mixture
            )
            weights = (mixtures / (mixtures.sum(0) + _EPSILON)).T
            yield pa.ListArray.from_arrays(
                np.arange(len(bags) + 1) * len(doc_prior), weights.ravel()
            )

    return infer_weights(bag_of_words(model.getFeaturesCol()))


def _expected_counts(
    sampled_df: DataFrame,
    topics: np.ndarray,
    doc_prior: np.ndarray,
    initial_mixtures: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray, float]:
    """Run one E-step; return word-topic counts, summed log topic proportions and document count."""
    word_probs = _exp_dirichlet_expectation(topics)
    word_probs_bc = sampled_df.sparkSession.sparkContext.broadcast(word_probs)
    shape = (len(topics) + 2, len(doc_prior))
    topic_cols = [f"topic_{n}" for n in range(len(doc_prior))]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape, order="F")
        initial_mixture = initial_mixtures[TaskContext.get().partitionId()]
        for batch in _coalesce_batches(
            record_batch.to_struct_array() for record_batch in batches
        ):
            _, first_indices, sample_counts = np.unique(
                batch.field(1), return_index=True, return_counts=True
            )
            bags = batch.field("bag").take(first_indices)
            mixtures = _infer_topic_mixtures(
                bags, word_probs_bc.value, doc_prior, initial_mixture
            )
            for rows, word_ids, counts in _batch_by_length(bags, np.arange(len(bags))):
                log_probs = _dirichlet_expectation(mixtures.take(rows, 1))
                topic_probs = np.exp(log_probs)
                ratios = (
                    _count_likelihood_ratios(
                        counts, word_probs_bc.value.take(word_ids, 1), topic_probs
                    )
                    * sample_counts[rows]
                )
                for topic_sums, topic_prob in zip(sums.T, topic_probs):
                    np.add.at(
                        topic_sums, word_ids.ravel(), (ratios * topic_prob).ravel()
                    )
                sums[-2] += log_probs @ sample_counts[rows]
                sums[-1] += sample_counts[rows].sum()
        nonzero_rows = np.flatnonzero(sums.any(1))
        yield pa.record_batch(
            [nonzero_rows, *sums[nonzero_rows].T], ["row", *topic_cols]
        )

    schema = ", ".join(["row bigint", *(f"{name} double" for name in topic_cols)])
    aggregated = (
        sampled_df.mapInArrow(aggregate_partition, schema)
        .groupBy("row")
        .sum(*topic_cols)
        .toArrow()
    )
    word_probs_bc.destroy()
    totals = np.zeros(shape)
    totals[aggregated["row"].to_numpy()] = np.column_stack(aggregated.columns[1:])
    return totals[:-2] * word_probs.T, totals[-2], totals[-1, 0]


def _coalesce_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(chunk.nbytes for chunk in buffer) >= _BATCH_BYTES:
            yield pa.concat_arrays(buffer)
            buffer = []
    if buffer:
        yield pa.concat_arrays(buffer)


def _infer_topic_mixtures(
    bags: pa.StructArray,
    word_probs: np.ndarray,
    doc_prior: np.ndarray,
    initial_mixture: np.ndarray,
) -> np.ndarray:
    """Iterate each document's Dirichlet over topics to convergence. Empty documents get zeros."""
    unconverged = bags.field("indices").value_lengths().to_numpy() > 0
    mixtures = np.outer(initial_mixture, unconverged)
    while unconverged.any():
        for rows, word_ids, counts in _batch_by_length(
            bags, np.flatnonzero(unconverged)
        ):
            block_word_probs = word_probs.take(word_ids, 1)
            block_mixtures = mixtures.take(rows, 1)
            active = unconverged[rows]
            # Defer slow-converging documents and rebatch them with those from other blocks.
            while np.count_nonzero(active) > len(rows) // 3:
                weights = _exp_digamma(block_mixtures)
                delta = np.einsum(
                    "twd,wd->td",
                    block_word_probs,
                    _count_likelihood_ratios(counts, block_word_probs, weights),
                )
                delta *= weights
                delta += doc_prior[:, None]
                delta -= block_mixtures
                delta *= active.astype(float)
                block_mixtures += delta
                active = np.abs(delta, out=delta).sum(0) > _CONVERGENCE_TOLERANCE * len(
                    doc_prior
                )
            mixtures[:, rows], unconverged[rows] = block_mixtures, active
    return mixtures


def _batch_by_length(
    bags: pa.StructArray, rows: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield non-empty ``rows`` in blocks of similar length, with word ids and zero-padded counts."""
    indices = bags.field("indices")
    values = bags.field("values")
    word_ids = indices.flatten().to_numpy()
    counts = values.flatten().to_numpy()
    lengths = indices.value_lengths().to_numpy()
    offsets = np.cumsum(lengths) - lengths
    rows = rows[lengths[rows] > 0]
    rows = rows[np.argsort(-lengths[rows], kind="stable")]
    while len(rows):
        positions = np.arange(lengths[rows[0]])[:, None]
        block, rows = np.split(rows, [max(1, _BLOCK_WORDS // len(positions))])
        mask = positions < lengths[block]
        flat_indices = offsets[block] + positions * mask
        yield block, word_ids.take(flat_indices).astype(np.intp), counts.take(
            flat_indices
        ) * mask


def _count_likelihood_ratios(
    counts: np.ndarray, word_probs: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Divide each word's count by its likelihood under the document's topic ``weights``."""
    likelihoods = np.einsum("twd,td->wd", word_probs, weights)
    likelihoods += _EPSILON
    return np.divide(counts, likelihoods, out=likelihoods)


def _dirichlet_expectation(concentrations: np.ndarray) -> np.ndarray:
    """Compute ``E[log(theta)]`` for the Dirichlet distribution parameterized by each column."""
    return _digamma(concentrations) - _digamma(concentrations.sum(0, keepdims=True))


def _exp_dirichlet_expectation(topics: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.exp(_dirichlet_expectation(topics)).T)


def _prior_newton_step(prior: np.ndarray, mean_log_probs: np.ndarray) -> np.ndarray:
    """Compute the Newton step for fitting the Dirichlet ``prior`` to ``mean_log_probs``."""
    gradient = mean_log_probs - _dirichlet_expectation(prior)
    hessian_diag = -_trigamma(prior)
    correction = (gradient / hessian_diag).sum() / (
        1 / _trigamma(prior.sum()) + (1 / hessian_diag).sum()
    )
    return (correction - gradient) / hessian_diag


def _digamma(x: np.ndarray) -> np.ndarray:
    return np.log(x + 6) + _digamma_gap(x)


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    return (x + 6) * np.exp(_digamma_gap(x))


def _digamma_gap(x: np.ndarray) -> np.ndarray:
    """Compute ``digamma(x) - log(x + 6)``: asymptotic series at ``x + 6`` minus six recurrence terms."""
    inverse = 1 / (x + 6)
    inverse_sq = inverse * inverse
    result = inverse_sq * (-1 / 12)
    for coefficient in (691 / 32760, -1 / 132, 1 / 240, -1 / 252, 1 / 120, -1 / 12):
        result += coefficient
        result *= inverse_sq
    result -= 0.5 * inverse
    product = x * (x + 5)
    result -= (
        (x + 2.5)
        * ((6 * product + 40) * product + 48)
        / (((product + 10) * product + 24) * product)
    )
    return result


def _trigamma(x: np.ndarray) -> np.ndarray:
    """Compute the derivative of ``_digamma`` by complex-step differentiation."""
    return _digamma(x + 1e-20j).imag * 1e20


def _init_topic_mixture(spark: SparkSession, seed: int, num_topics: int) -> np.ndarray:
    """Draw the same initial topic mixture as Spark's ``LDA`` does for ``seed``."""
    jvm = spark._jvm
    seed_ints = spark.sparkContext._gateway.new_array(jvm.int, 2)
    seed_ints[0], seed_ints[1] = (
        np.array([seed >> 32, seed & 0xFFFFFFFF]).astype(np.int32).tolist()
    )
    rng = getattr(jvm, "org.apache.commons.math3.random.MersenneTwister")(seed_ints)
    basis = getattr(jvm, "breeze.stats.distributions.RandBasis")(rng)
    gamma = getattr(jvm, "breeze.stats.distributions.Gamma")(
        _INIT_GAMMA_SHAPE, 1 / _INIT_GAMMA_SHAPE, basis
    )
    return np.array([gamma.draw() for _ in range(num_topics)])


def _build_lda_model(
    template: LocalLDAModel,
    topics: np.ndarray,
    doc_prior: np.ndarray,
    word_prior: float,
) -> LocalLDAModel:
    """Build a model that Spark can save, load and apply, copying params from ``template``."""
    spark = SparkSession.active()
    java_template = template._java_obj
    spark_pkg = spark._jvm.org.apache.spark
    matrix = Matrices.dense(*topics.shape, topics.ravel("F"))
    model_args = (matrix, Vectors.dense(doc_prior), word_prior, _INIT_GAMMA_SHAPE)
    mllib_model = callJavaFunc(
        spark.sparkContext, spark_pkg.mllib.clustering.LocalLDAModel, *model_args
    )
    java_session = spark._jsparkSession
    java_model = spark_pkg.ml.clustering.LocalLDAModel(
        java_template.uid(), len(topics), mllib_model, java_session
    )
    model = LocalLDAModel(
        java_template.copyValues(java_model, spark_pkg.ml.param.ParamMap())
    )
    return template._copyValues(model)
