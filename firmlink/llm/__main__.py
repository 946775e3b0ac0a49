"""Run a built-in corpus job on a directory of Parquet tables and write the result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from firmlink.llm.queries import JOBS


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m firmlink.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0]
        )
        job_parser.add_argument(
            "--data", required=True, help="the folder of input tables"
        )
        job_parser.add_argument("--out", required=True, help="a new folder")
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("firmlink corpus").getOrCreate()
    args.job(spark, args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
