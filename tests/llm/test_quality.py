import zlib

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm import queries
from starmart.llm.attention import GatedAttentionNetwork
from starmart.llm.passages import encode_passages
from starmart.llm.quality import (
    score_quality,
    fit_quality_model,
    load_quality_model,
    save_quality_model,
)
from tests.llm.made_up import TextGenerator, make_documents
from tests.support import (
    query_duckdb,
    evaluate_column_function,
    create_df,
    collect_tuples,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def make_text_with_junk(generator, junk_index, passages=6):
    """A text of whole passages, of which that at ``place`` is junk made up for the test."""
    words = generator.words(64 * passages)
    return " ".join(
        f"{w.upper()}!!" if n // 64 == junk_index else w for n, w in enumerate(words)
    )


@pytest.fixture(scope="module")
def model(spark):
    generator = TextGenerator(1)
    rows = [
        (n, make_text_with_junk(generator, None if n % 2 else n % 5))
        for n in range(200)
    ]
    labels = [(n, n % 2) for n in range(220)] + [(None, 1), (3, None), (5, 1)]
    docs_df = make_documents(spark, [*rows, rows[0], (None, "no id"), (300, None)])
    return fit_quality_model(docs_df, create_df(spark, LABELS_SCHEMA, labels))


def test_attention_locates_junk_passage_from_document_level_labels(spark, model):
    generator = TextGenerator(2)
    junk_indices = [None, 0, 3, 5]
    clean_result, *junk_results = evaluate_column_function(
        spark,
        lambda text: score_quality(text, model),
        [make_text_with_junk(generator, i) for i in junk_indices],
    )
    assert clean_result["score"] > 0.9
    assert [np.argmax(result["attention"]) for result in junk_results] == junk_indices[
        1:
    ]
    assert all(result["score"] < 0.1 for result in junk_results)


def test_scores_edge_case_texts_and_does_not_truncate_long_text(spark, model):
    long_text = make_text_with_junk(TextGenerator(3), 1999, passages=2000)
    results = evaluate_column_function(
        spark, lambda text: score_quality(text, model), [None, "", " ", "a", long_text]
    )
    assert results[0] == results[1] and all(
        0 <= result["score"] <= 1 for result in results
    )
    assert np.argmax(results[-1]["attention"]) == 1999
    assert (
        evaluate_column_function(spark, lambda text: score_quality(text, model), [])
        == []
    )


def test_encoding_is_independent_of_batching():
    texts = ["a a a a", None, "a a a b", TextGenerator(4).prose(30), "", "b"]
    unbatched = np.vstack(
        [encode_passages(pa.array([text], pa.string()))[0] for text in texts]
    )
    assert np.array_equal(encode_passages(pa.array(texts))[0], unbatched)


def test_model_fit_without_labels_returns_neutral_scores(spark):
    untrained_model = fit_quality_model(
        make_documents(spark, []), create_df(spark, LABELS_SCHEMA, [])
    )
    scores = evaluate_column_function(
        spark,
        lambda text: score_quality(text, untrained_model)["score"],
        ["some", None],
    )
    assert scores == [0.5, 0.5]


def test_model_save_load_round_trip(spark, model, tmp_path):
    save_quality_model(spark, model, f"{tmp_path}/model.json")
    assert all(
        map(np.array_equal, model, load_quality_model(spark, f"{tmp_path}/model.json"))
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    shapes = [weights.shape for weights in GatedAttentionNetwork.untrained(4, rng)]
    network = GatedAttentionNetwork(
        *(0.3 * rng.standard_normal(shape) for shape in shapes)
    )
    instances = rng.random((7, 4))
    offsets = np.array([0, 1, 4, 7])
    labels = np.array([1, 0, 1])

    def compute_loss(param_name, delta):
        perturbed = network._replace(
            **{param_name: getattr(network, param_name) + delta}
        )
        return -np.log(
            np.abs(1 - labels - perturbed.forward(instances, offsets).scores)
        ).mean()

    for param_name, grad in (
        network.gradient(instances, offsets, labels)._asdict().items()
    ):
        step = 1e-6 * rng.standard_normal(grad.shape)
        central_diff = (
            compute_loss(param_name, step) - compute_loss(param_name, -step)
        ) / 2
        assert central_diff == pytest.approx((grad * step).sum(), 1e-4)


def test_holdout_accuracy_beats_majority_class_baseline(spark, sample_dir):
    scored_rows = collect_tuples(queries.quality_classifier(spark, sample_dir))
    labels = dict(
        collect_tuples(query_duckdb(sample_dir, "SELECT doc_id, quality FROM labels"))
    )
    assert all(
        is_holdout == (zlib.crc32(str(n).encode()) % 3 == 1)
        for n, is_holdout, _, _ in scored_rows
    )
    assert all(predicted == (score >= 0.5) for _, _, score, predicted in scored_rows)
    y_true, y_pred = np.array(
        [
            (labels[n], p)
            for n, is_holdout, _, p in scored_rows
            if is_holdout and n in labels
        ]
    ).T
    assert (y_true == y_pred).mean() > max(0.93, y_true.mean() + 0.05)
