import numpy as np
import pyarrow as pa
import pytest

from starmart.llm import queries
from starmart.llm.arrays import text_bytes
from starmart.llm.jaccard_join import (
    ShingleSimilarity,
    drop_near_duplicates,
    near_duplicate_classes,
    posterior,
)
from tests.llm.made_up import TextGenerator, brute_force_components, make_documents
from tests.support import query_duckdb, assert_rows_equal, collect_tuples

CLASS_COLUMNS = ["doc_id", "n_links", "class_id"]


def brute_force_clusters(rows):
    tokenized = [(text or "").lower().split() for _, text in rows]
    shingle_sets = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, bool(w)))}
        for w in tokenized
    ]

    def is_near_duplicate(i, j):
        smaller, larger = sorted([shingle_sets[i], shingle_sets[j]], key=len)
        if not smaller or len(smaller) < 0.8 * len(larger):
            return False
        intersection_size = len(smaller & larger)
        return (
            intersection_size / (len(smaller) + len(larger) - intersection_size) >= 0.8
        )

    return brute_force_components([doc_id for doc_id, _ in rows], is_near_duplicate)


def test_clusters_near_threshold_match_brute_force_across_tiles(spark):
    generator, texts = TextGenerator(1), []
    for cluster_size in (2, 5, 30, 150):
        original = generator.prose(20)
        texts += [
            generator.edited(original, generator.chance.randint(0, 4))
            for _ in range(cluster_size)
        ]
    edit_chain = [generator.prose(20)]
    for _ in range(30):
        edit_chain.append(generator.edited(edit_chain[-1], 3))
    rows = list(enumerate(texts + edit_chain))
    result_df = near_duplicate_classes(make_documents(spark, rows), slice_rows=16)
    assert_rows_equal(result_df.select(CLASS_COLUMNS), brute_force_clusters(rows))


def test_handles_edge_case_rows(spark):
    generator = TextGenerator(2)
    text = generator.prose(20)
    other_text = generator.prose(20)
    long_text = generator.prose(12_000)
    unique_words = [f"w{n}" for n in range(104)]
    rows = [
        *[(1, None), (2, None), (3, ""), (4, " \n")],
        *[(5, "Two words"), (6, "two  WORDS"), (7, "two")],
        *[
            (8, text),
            (8, text),
            (None, text),
            (8, other_text),
            (None, generator.prose(3)),
        ],
        *[
            (9, long_text),
            (10, generator.edited(long_text, 500)),
            (11, long_text[: len(long_text) // 2]),
        ],
        *[
            (12, " ".join(unique_words)),
            (13, " ".join(unique_words[:84])),
            (14, " ".join(unique_words[21:])),
        ],
    ]
    result_df = near_duplicate_classes(make_documents(spark, rows))
    assert_rows_equal(result_df.select(CLASS_COLUMNS), brute_force_clusters(rows))


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    generator = TextGenerator(3)
    text = generator.prose(20)
    other_text = generator.prose(20)
    rows = [
        (2, text),
        (2, text),
        (3, generator.edited(text, 1)),
        (3, other_text),
        (4, ""),
    ]
    docs_df = make_documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows_equal(
        deduped_df,
        collect_tuples(make_documents(spark, [(2, text), (3, other_text), (4, "")])),
    )


def test_handles_empty_input(spark):
    assert_rows_equal(near_duplicate_classes(make_documents(spark, [])), [])


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    expected = brute_force_clusters(
        collect_tuples(query_duckdb(sample_dir, "SELECT doc_id, text FROM documents"))
    )
    result_df = queries.ngram_jaccard_join(spark, sample_dir).select(
        *CLASS_COLUMNS, "kept"
    )
    assert_rows_equal(result_df, [(*row, row[0] == row[2]) for row in expected])


def test_posterior_matches_beta_tail_probability():
    rates = np.linspace(0, 1, 200_001)
    density = rates**20 * (1 - rates) ** 12
    tail_probability = density[rates >= 0.7].sum() / density.sum()
    assert posterior(20, 32, 0.7) == pytest.approx(tail_probability, 1e-3)


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    def compute_retention_rate(num_shared_words):
        originals = [[f"t{n}w{k}" for k in range(104)] for n in range(500)]
        texts = [
            " ".join(words[:end])
            for words in originals
            for end in (None, num_shared_words)
        ]
        similarity = ShingleSimilarity()
        left_indices = np.arange(0, 1000, 2)
        signatures = text_bytes(similarity.sign(pa.array(texts)))[0].reshape(1000, -1)
        return similarity.plausible(signatures, left_indices, left_indices + 1).mean()

    assert compute_retention_rate(84) == 1
    assert compute_retention_rate(54) == 0
