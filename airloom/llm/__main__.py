"""Command-line entry point for the corpus queries: ``python -m airloom.llm --help``."""

from airloom import cli
from airloom.llm import queries

COMMANDS = [
    queries.quality_verdicts,
    queries.secret_findings,
    queries.language_model_scores,
    queries.document_classes,
    queries.embedding_groups,
    queries.bpe_round_trip,
    queries.packed_pieces,
    queries.archived_pages,
]

if __name__ == "__main__":
    cli.main(
        parser=cli.build_parser(
            {command.__name__: command for command in COMMANDS}, "airloom.llm"
        )
    )
