"""Synthetic text data for the corpus operator tests."""

import random
import string

from pyspark.sql import functions as F

from tests.support import create_df

# Column names that the operators use internally.
CLASHING_COLUMNS = """
    rank digest row block shard size value node salt n_rows span first repeats cut place leaks
    n_removed score label draw address host rule section content payload
""".split()


def with_clashing_columns(df):
    return df.withColumns({name: F.lit(f"my {name}") for name in CLASHING_COLUMNS})


def make_documents(spark, rows):
    """Create a ``(doc_id, text)`` DataFrame with extra columns to test for name collisions."""
    return with_clashing_columns(create_df(spark, "doc_id bigint, text string", rows))


def nulls_last_key(row_id):
    return float("inf") if row_id is None else row_id


class TextGenerator:
    """Generate random text from a fixed vocabulary with a few high-frequency stop words."""

    def __init__(self, seed):
        self.chance = rng = random.Random(seed)
        rare_words = (
            "".join(rng.choices(string.ascii_lowercase + "éß", k=6))
            for _ in range(3000)
        )
        self.vocabulary = [*rare_words, *["the", "of", "and", "a"] * 250]

    def words(self, count):
        return self.chance.choices(self.vocabulary, k=count)

    def sentence(self, num_words=10):
        return " ".join(self.words(num_words)) + "."

    def prose(self, num_sentences):
        return " ".join(
            self.sentence(self.chance.randint(4, 14)) for _ in range(num_sentences)
        )

    def edited(self, text, num_edits):
        words = text.split()
        for index in self.chance.sample(range(len(words)), num_edits):
            words[index] = f"edit{self.chance.randrange(10**6)}"
        return " ".join(words)


def brute_force_components(ids, has_edge):
    """Return each node's id, its degree and the minimum id in its connected component."""
    nodes = range(len(ids))
    adjacency = [
        [other for other in nodes if other != node and has_edge(node, other)]
        for node in nodes
    ]
    component_ids = {}
    for root in sorted(nodes, key=lambda node: nulls_last_key(ids[node])):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = ids[root]
                stack += adjacency[node]
    return [(ids[node], len(adjacency[node]), component_ids[node]) for node in nodes]
