from unittest import mock

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import queries
from starmart.llm.decontamination import LeakRule, lcs_length, flag_contaminated
from starmart.llm.latent import NUM_TERMS, Passages, fit_latent_space
from starmart.llm.words import extract_normalized_words
from tests.llm.made_up import TextGenerator, make_documents, with_clashing_columns
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    collect_tuples,
)

# All benchmark items in this module are synthetic.
ITEMS_SCHEMA = "item_id bigint, text string, answer string"


def find_leaked_items(spark, rows, items, **options):
    docs_df = make_documents(spark, rows)
    benchmark_df = with_clashing_columns(create_df(spark, ITEMS_SCHEMA, items))
    flagged_df = flag_contaminated(
        docs_df, benchmark_df, answer_column="answer", **options
    )
    return flagged_df.select("doc_id", "leaks.item_id")


@settings(deadline=None)
@given(st.text("abc", max_size=80), st.text("abcd", max_size=80))
def test_lcs_length_matches_dynamic_programming_reference(left, right):
    row = [0] * (len(right) + 1)
    for left_char in left:
        prev_row, row = row, [0]
        for j, right_char in enumerate(right):
            row.append(
                prev_row[j] + 1
                if left_char == right_char
                else max(row[-1], prev_row[j + 1])
            )
    assert lcs_length(left, right) == row[-1]


def test_distributed_svd_matches_exact_svd(spark):
    generator = TextGenerator(1)
    topics = [generator.words(40) for _ in range(6)]
    sampled_texts = [
        " ".join(generator.chance.choices(topics[n % 6], k=70)) for n in range(99)
    ]
    corpora = [sampled_texts[:90], sampled_texts[90:]]
    dfs = [
        make_documents(spark, list(enumerate(texts))).repartition(3)
        for texts in corpora
    ]
    with mock.patch("starmart.llm.latent._FAN_IN", 4):
        space = fit_latent_space(*dfs, rank=6, passes=3)

    def build_term_matrix(texts):
        terms = Passages(extract_normalized_words(pa.array(texts))).terms
        rows = np.zeros((len(terms), NUM_TERMS))
        np.put_along_axis(rows, terms.astype(int), space.idf[terms], axis=1)
        return rows / np.linalg.norm(rows, axis=1, keepdims=True) / np.sqrt(len(rows))

    term_matrix = np.vstack([build_term_matrix(texts) for texts in corpora])
    nonzero_cols = term_matrix.any(axis=0)
    _, singular_values, axes = np.linalg.svd(
        term_matrix[:, nonzero_cols], full_matrices=False
    )
    assert np.allclose(space.singular_values, singular_values[:6], rtol=1e-3)
    assert np.allclose(
        np.linalg.svd(axes[:6] @ space.axes[nonzero_cols])[1], 1, atol=1e-3
    )


def test_flags_copied_and_paraphrased_items_but_not_reversed_word_order(spark):
    generator = TextGenerator(2)
    items = [(n, generator.sentence(15 + n % 45), None) for n in range(400)]

    def pad_with_prose(text):
        return f"{generator.prose(generator.chance.randint(0, 9))} {text} {generator.prose(4)}"

    def reverse_words(text):
        return " ".join(reversed(text.split()))

    copied_rows = [
        (n, pad_with_prose(text.title().replace(" ", " — ")))
        for n, text, _ in items[:100]
    ]
    paraphrased_rows = [
        (n, pad_with_prose(generator.edited(t, len(t.split()) // 5)))
        for n, t, _ in items[100:200]
    ]
    reversed_rows = [
        (n, pad_with_prose(reverse_words(text))) for n, text, _ in items[200:300]
    ]
    clean_rows = [(n, generator.prose(12)) for n in range(300, 600)]
    assert_rows_equal(
        find_leaked_items(
            spark,
            copied_rows + paraphrased_rows + reversed_rows + clean_rows,
            items,
            block_bytes=50_000,
        ),
        [(n, (n,) if n < 200 else ()) for n in range(600)],
    )


def test_flags_short_stopword_heavy_items_surrounded_by_rare_words(spark):
    generator = TextGenerator(6)
    rare_words = sorted({word for word in generator.vocabulary if len(word) > 3})

    def make_phrase(num_words):
        return " ".join(generator.chance.sample(rare_words, num_words))

    items = [
        (n, f"the {make_phrase(2)} of a {make_phrase(1)} and {make_phrase(1)}", None)
        for n in range(2000)
    ]
    rows = [
        (n, f"{make_phrase(20 + n % 16)} {text} {make_phrase(30)}")
        for n, text, _ in items
    ]
    rows += [(n, generator.prose(7)) for n in range(2000, 2500)]
    leaks_by_doc = dict(collect_tuples(find_leaked_items(spark, rows, items)))
    assert sum(n in leaks_by_doc[n] for n, _, _ in items) == len(items)
    assert sum(bool(leaks_by_doc[n]) for n in range(2000, 2500)) == 0


def test_flags_paraphrased_items_shorter_than_a_passage_among_rare_words(spark):
    generator = TextGenerator(9)
    rare_words = sorted({word for word in generator.vocabulary if len(word) > 3})

    def make_phrase(num_words):
        return " ".join(generator.chance.sample(rare_words, num_words))

    def make_item(num_words):
        return " ".join(("of", "the", make_phrase(1))[i % 3] for i in range(num_words))

    def paraphrase(text):
        return " ".join(
            "a" if i % 6 == 3 else word for i, word in enumerate(text.split())
        )

    items = [(n, make_item(13 + n % 19), None) for n in range(3000)]
    rows = [
        (n, f"{make_phrase(20 + n % 16)} {paraphrase(text)} {make_phrase(30)}")
        for n, text, _ in items
    ]
    leaks_by_doc = dict(collect_tuples(find_leaked_items(spark, rows, items)))
    assert [n for n, _, _ in items if n not in leaks_by_doc[n]] == []


def test_flags_exact_copy_regardless_of_cosine_similarity(spark):
    generator = TextGenerator(10)
    items = [(n, generator.sentence(n), None) for n in range(7, 20)]
    rows = [
        (n, f"{generator.prose(4)} {text} {generator.prose(4)}") for n, text, _ in items
    ]
    leaks_df = find_leaked_items(spark, rows, items, rule=LeakRule(cosine=1.0))
    assert_rows_equal(leaks_df, [(n, (n,) if n >= 8 else ()) for n, _ in rows])


def test_flags_weak_match_only_when_answer_is_present(spark):
    generator = TextGenerator(3)
    question = generator.sentence(30)
    weak_match = generator.edited(question, 12)
    rows = [
        (1, f"{weak_match} It is Forty-Two."),
        (2, f"{weak_match} It is seven."),
        (3, "forty two"),
    ]
    rows += [(n, generator.prose(10)) for n in range(4, 50)]
    leaks_df = find_leaked_items(spark, rows, [(9, question, "forty two")])
    assert_rows_equal(leaks_df, [(n, (9,) if n == 1 else ()) for n, _ in rows])


def test_flags_13_gram_overlap_at_any_offset(spark):
    generator = TextGenerator(7)
    rare_words = sorted({word for word in generator.vocabulary if len(word) > 3})
    item_words = [generator.chance.sample(rare_words, 59) for _ in range(500)]
    items = [(n, " ".join(words), None) for n, words in enumerate(item_words)]
    long_ngrams = [*(item_words[n][n : n + 13] for n in range(47)), item_words[47][:30]]
    short_ngrams = [item_words[n][5:17] for n in range(48, 60)]
    rows = [
        (n, f"{generator.prose(5)} {' '.join(ngram)} {generator.prose(5)}")
        for n, ngram in enumerate(long_ngrams + short_ngrams)
    ]
    # An n-gram must not match across adjacent rows.
    rows += [(60 + k, " ".join(item_words[60][7 * k : 7 * k + 7])) for k in range(8)]
    assert_rows_equal(
        find_leaked_items(spark, rows, items),
        [(n, (n,) if n < 48 else ()) for n, _ in rows],
    )


def test_ignores_stopword_only_ngram_overlap(spark):
    generator = TextGenerator(8)
    stopwords = "the of and a of the a and the a of and the"
    remaining_words = generator.words(50)
    rows = [(1, stopwords), (2, " ".join([stopwords, *remaining_words[:10]]))]
    rows += [(n, generator.prose(10)) for n in range(3, 50)]
    leaks_df = find_leaked_items(
        spark, rows, [(9, " ".join([stopwords, *remaining_words]), None)]
    )
    assert_rows_equal(leaks_df, [(n, (9,) if n == 2 else ()) for n, _ in rows])


def test_handles_edge_case_rows(spark):
    generator = TextGenerator(4)
    item = generator.sentence(20)
    long_item_words = generator.words(600)
    items = [
        (1, item, None),
        (1, item, None),
        (None, " ".join(long_item_words), ""),
        (3, None, None),
    ]
    rows = [
        *[
            (1, None),
            (2, ""),
            (3, "the of"),
            (4, item),
            (4, item),
            (4, generator.prose(3)),
        ],
        *[
            (None, item),
            (5, f"{generator.prose(10_000)} {item}"),
            (6, " ".join(long_item_words[200:300])),
        ],
    ]
    expected = [(), (), (), (1,), (1,), (), (1,), (1,), (None,)]
    leaks_df = find_leaked_items(
        spark, rows, [*items, (4, "", None), (5, "the of", None)]
    )
    assert_rows_equal(
        leaks_df, [(doc_id, item_ids) for (doc_id, _), item_ids in zip(rows, expected)]
    )


def test_handles_empty_benchmark_or_corpus(spark):
    text = TextGenerator(5).sentence(20)
    assert_rows_equal(find_leaked_items(spark, [(1, text)], []), [(1, ())])
    assert_rows_equal(find_leaked_items(spark, [], [(1, text, None)]), [])
    assert_rows_equal(find_leaked_items(spark, [], []), [])


def test_sample_corpus_flags_match_sql_reference(spark, sample_dir):
    words_expr = r"trim(regexp_replace(lower(text), '[^\pL\pN]+', ' ', 'g')) AS words"
    reference_sql = f"""
        SELECT doc_id, bool_or(contains(d.words, b.words)) AS contaminated
        FROM (SELECT doc_id, {words_expr} FROM documents) d, (SELECT {words_expr} FROM benchmark) b
        GROUP BY doc_id
    """
    flagged_df = queries.benchmark_decontamination(spark, sample_dir)
    assert_matches_sql(
        flagged_df.select("doc_id", "contaminated"), sample_dir, reference_sql
    )
