"""Run one corpus operator over a directory of tables: ``python -m gaugewatch.llm QUERY TABLES OUTPUT``."""

import argparse
from collections.abc import Sequence

from gaugewatch.llm import queries
from gaugewatch.session import build_session

_QUERIES = (
    queries.score_document_toxicity,
    queries.judge_document_quality,
    queries.filter_urls,
    queries.class_near_duplicates,
    queries.class_by_fingerprints,
    queries.cut_repeated_passages,
    queries.count_document_tokens,
    queries.mix_sources,
    queries.pack_documents,
    queries.shard_by_bytes,
    queries.repair_turns,
    queries.trie_of_conversations,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m gaugewatch.llm", description="Prepare a text corpus."
    )
    commands = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _QUERIES:
        command = commands.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        command.add_argument(
            "tables",
            help="a folder of tables such as documents.parquet and labels.parquet",
        )
        command.add_argument("output", help="a new folder for the result, as Parquet")
        command.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session("gaugewatch-corpus"), args.tables).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
