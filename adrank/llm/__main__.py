"""Run one corpus query over a folder of Parquet tables."""

import argparse
import logging
from collections.abc import Sequence

from adrank.llm import queries
from adrank.monitoring import logger
from adrank.session import build_session

QUERIES = (
    queries.quality_verdicts,
    queries.url_verdicts,
    queries.near_duplicate_classes,
    queries.personal_data_spans,
    queries.toxicity_scores,
    queries.word_piece_counts,
    queries.nearest_vectors,
    queries.source_mixture,
    queries.packed_sequences,
    queries.interleaved_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="adrank.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data-dir", required=True, help="folder with the Parquet tables"
        )
        subparser.add_argument(
            "--save", help="write the whole result to this new Parquet folder"
        )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)

    result = args.query(build_session(), args.data_dir)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


if __name__ == "__main__":
    main()
