"""Run a corpus report and write it as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from ledgerline.llm import queries
from ledgerline.session import build_session

REPORTS = (
    queries.benchmark_contamination,
    queries.quality_rule_verdicts,
    queries.word_piece_counts,
    queries.secret_findings,
    queries.byte_pair_round_trip,
    queries.personal_data_findings,
    queries.language_predictions,
    queries.repeated_passage_removal,
    queries.simhash_groups,
    queries.quality_scores,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Write the selected report. Fail without overwriting if the output directory exists."""
    parser = argparse.ArgumentParser(
        prog="python -m ledgerline.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(metavar="report", required=True)
    for report in REPORTS:
        subparser = subparsers.add_parser(report.__name__, help=report.__doc__)
        subparser.add_argument(
            "data_dir", help="the folder with documents, labels and benchmark"
        )
        subparser.add_argument("out_dir", help="a new folder for the Parquet files")
        subparser.set_defaults(report=report)
    args = parser.parse_args(argv)
    args.report(spark or build_session(), args.data_dir).write.parquet(args.out_dir)
