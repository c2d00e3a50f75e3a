"""Run one job from the command line.

    python -m cinder films.film_popularity /data/tables --show 20
    python -m cinder similarity.film_similarities /data/tables --out /data/out/sims

The job is ``cinder.plans.<module>.<function>``; it receives the session and the data
folder. Its result is shown, or written as Parquet to ``--out``.
"""

from __future__ import annotations

import argparse
import importlib

from cinder.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m cinder", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="<module>.<function> inside cinder.plans")
    parser.add_argument("data_dir", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
    parser.add_argument("--master", help="Spark master, e.g. local[*]; default from spark-submit")
    args = parser.parse_args(argv)

    module_name, _, func_name = args.job.rpartition(".")
    if not module_name:
        parser.error("job must be <module>.<function>, e.g. films.film_popularity")
    job = getattr(importlib.import_module(f"cinder.plans.{module_name}"), func_name)
    spark = build_session(master=args.master)
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
