"""Command line: build the lake and star from raw tables, or write one answer.

    spark-submit -m reelake build --raw /data/raw --out /lake
    spark-submit -m reelake build --raw /data/snapshots --out /lake \
        --catalog-files '/landing/netflix/movie_titles*.csv' \
        --block-files '/landing/netflix/combined_data_*.txt' --review-files /landing/amazon/
    spark-submit -m reelake answer most_rated_titles --raw /data/raw --out /answers/most_rated
    spark-submit -m reelake erase --raw /data/raw --requests /data/erasure_requests --out /lake/erased
    python -m reelake list

`--raw` is a folder of raw line tables (title_lines, rating_lines, review_rows) and the
stored dimension snapshots (product_dim_snapshot, time_dim_snapshot), as Parquet. With the
three `--*-files` options the raw tables are read from the files instead, and `--raw` only
needs to hold the snapshots. `erase` writes every table without the customers in `--requests`, a
Parquet table of company and customer_id.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from reelake import answers


def _answer_names() -> list[str]:
    """The functions that need no more than a session and a folder."""
    return sorted(
        n
        for n, f in inspect.getmembers(answers, inspect.isfunction)
        if f.__module__ == answers.__name__
        and [p.name for p in inspect.signature(f).parameters.values() if p.default is p.empty] == ["spark", "folder"]
        and not n.startswith(("session_", "_"))
    )


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="reelake")
    sub = p.add_subparsers(dest="cmd", required=True)
    b = sub.add_parser("build", help="write bronze, silver and star tables")
    b.add_argument("--raw", required=True)
    b.add_argument("--out", required=True)
    b.add_argument("--fact-mode", choices=["overwrite", "append"], default="overwrite")
    b.add_argument("--catalog-files")
    b.add_argument("--block-files")
    b.add_argument("--review-files")
    a = sub.add_parser("answer", help="write one job's or question's result as Parquet")
    a.add_argument("name", choices=_answer_names())
    a.add_argument("--raw", required=True)
    a.add_argument("--out", required=True)
    e = sub.add_parser("erase", help="write every table without the customers of a list")
    e.add_argument("--raw", required=True)
    e.add_argument("--requests", required=True)
    e.add_argument("--out", required=True)
    sub.add_parser("list", help="list the answers")
    args = p.parse_args(argv)

    if args.cmd == "list":
        print("\n".join(_answer_names()))
        return 0

    from reelake.plans import jobs
    from reelake.plans.lake import Lake
    from reelake.session import build_session

    spark = build_session(app_name=f"reelake-{args.cmd}")
    if args.cmd == "answer":
        getattr(answers, args.name)(spark, args.raw).write.mode("overwrite").parquet(args.out)
        return 0
    if args.cmd == "erase":
        answers.erase_customers(spark, args.raw, spark.read.parquet(args.requests), args.out).show(truncate=False)
        return 0

    files = (args.catalog_files, args.block_files, args.review_files)
    if any(files):
        if not all(files):
            p.error("--catalog-files, --block-files and --review-files go together")
        from reelake.plans.lake import RawTables

        lake = Lake(RawTables.from_files(spark, *files))
    else:
        lake = Lake.read(spark, args.raw)
    out = args.out.rstrip("/")
    jobs.ingest_catalog(lake.raw.title_lines, f"{out}/bronze/movies_netflix", f"{out}/bronze/movies_netflix_rejects")
    jobs.ingest_block_ratings(lake.raw.rating_lines, f"{out}/bronze/rating_netflix", f"{out}/bronze/rating_netflix_rejects")
    jobs.ingest_reviews(lake.bronze_reviews, f"{out}/bronze/rating_amazon")
    jobs.build_silver(
        spark,
        f"{out}/bronze/movies_netflix",
        f"{out}/bronze/rating_netflix",
        f"{out}/bronze/rating_amazon",
        f"{out}/silver/movies",
        f"{out}/silver/rating",
    )
    rd = spark.read.parquet
    paths = jobs.load_star(
        spark,
        rd(f"{out}/silver/movies"),
        rd(f"{out}/silver/rating"),
        f"{args.raw}/product_dim_snapshot.parquet",
        f"{args.raw}/time_dim_snapshot.parquet",
        f"{out}/gold",
        fact_mode=args.fact_mode,
    )
    print(paths)
    return 0


if __name__ == "__main__":
    sys.exit(main())
