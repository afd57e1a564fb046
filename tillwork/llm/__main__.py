"""CLI for the corpus operators: python -m tillwork.llm JOB --data IN --out OUT."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwork.llm.arc_to_warc import convert_archives
from tillwork.llm.bpe import token_round_trip
from tillwork.llm.chat import format_chats
from tillwork.llm.corpus import load
from tillwork.llm.decontamination import benchmark_leaks
from tillwork.llm.licenses import document_licenses
from tillwork.llm.near_duplicates import near_duplicate_groups
from tillwork.llm.permutation_index import nearest_embeddings
from tillwork.llm.quality import document_quality
from tillwork.llm.repeats import repeated_passages
from tillwork.llm.url_rules import url_verdicts
from tillwork.session import build_session


def training_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation as training text with a loss mask."""
    return format_chats(load(spark, data_dir, "conversations"))


JOBS = (
    url_verdicts,
    document_licenses,
    document_quality,
    near_duplicate_groups,
    repeated_passages,
    benchmark_leaks,
    token_round_trip,
    training_chats,
    nearest_embeddings,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: `sys.argv[1:]`) and run the selected job."""
    parser = argparse.ArgumentParser(
        prog="tillwork.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in (convert_archives, *JOBS):
        summary = inspect.getdoc(job).splitlines()[0].replace("%", "%%")
        job_parser = subparsers.add_parser(job.__name__, help=summary)
        job_parser.set_defaults(job=job)
        job_parser.add_argument("--data", required=True, help="folder of the input")
        job_parser.add_argument(
            "--out", required=True, help="new folder for the result"
        )
        job_parser.add_argument(
            "--master", help="Spark master, if not given to spark-submit"
        )
    arguments = parser.parse_args(argv)
    spark = build_session(arguments.master)
    if arguments.job is convert_archives:
        convert_archives(spark, arguments.data, arguments.out).filter(
            "damaged > 0"
        ).show()
    else:
        arguments.job(spark, arguments.data).write.parquet(arguments.out)


if __name__ == "__main__":
    main()
