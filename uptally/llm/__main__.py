"""Run one corpus operator over a folder of tables: python -m uptally.llm NAME FOLDER OUTPUT."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from uptally.llm import presets
from uptally.session import build_session

COMMANDS = (
    presets.quality_perplexity,
    presets.near_duplicates,
    presets.line_dedup,
    presets.toxicity_scores,
    presets.personal_data,
    presets.sequence_packing,
    presets.exact_top_k,
    presets.nearest_neighbours,
    presets.sentencepiece_round_trip,
    presets.page_main_text,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(prog="uptally.llm")
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for command in COMMANDS:
        subparser = subparsers.add_parser(command.__name__, help=command.__doc__)
        subparser.add_argument("folder", help="the folder of the Parquet tables")
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(command=command)
    args = parser.parse_args(argv)
    args.command(spark or build_session(), args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
