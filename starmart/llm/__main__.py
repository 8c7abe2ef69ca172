"""Command-line entry point for the corpus operators: ``python -m starmart.llm --help``."""

import sys

from starmart import cli
from starmart.llm import queries
from starmart.llm.warc import read_warc

COMMANDS = (
    queries.suffix_array_dedup,
    queries.sentence_span_dedup,
    queries.ngram_jaccard_join,
    queries.embedding_near_dedup,
    queries.benchmark_decontamination,
    queries.quality_classifier,
    queries.judge_pages,
    queries.format_chats,
    queries.warc_round_trip,
    read_warc,
    queries.encode_documents,
    queries.bpe_round_trip,
)

if __name__ == "__main__":
    sys.exit(cli.main(jobs=COMMANDS))
