"""Run one job from the command line.

    python -m reelrank <job> <data_dir> <output_dir> [--param name=value ...]

``<job>`` is any job name of ``reelrank.plans`` (see ``python -m reelrank --list``).  Report jobs
write one CSV file into ``<output_dir>/<type>_<N>.csv`` together with a quarantine of rejected
lines; every other job writes its result as Parquet to ``<output_dir>/<job>``.  Under
``spark-submit`` the submitted session and its settings are used.

The streaming jobs ``stream_daily_ratings`` and ``stream_votes_by_day`` take the folder that
daily dump files land in as ``<data_dir>`` and keep their table, checkpoint and quarantine under
``<output_dir>``; each run processes what has landed since the last one.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

from pyspark.sql import SparkSession

import reelrank.plans as plans_pkg

#: Jobs that write more than their result, and what runs them.
WRITERS = {
    "merge_daily_ratings": "run_merge_daily_ratings_under",
    "merge_people": "run_merge_people",
    "catalog_documents": "run_catalog_documents",
    "quarantine_bad_lines": "run_quarantine_bad_lines",
    "export_titles_partitioned": "run_export_titles_partitioned",
    "credit_edges": "run_credit_edges",
    "top_titles_report": "run_top_titles_report",
    "top_titles_report_documented": "run_top_titles_report_documented",
    "top_titles_report_latest": "run_top_titles_report_latest",
    "top_titles_report_all_types": "run_top_titles_report_all_types",
}
NOT_JOBS = {"coded_report_rows", "documented_report_rows", "format_report", "report_order",
            "rank_coded", "rank_documented", "scored_documented", "adult_label", "format_list",
            "union_all", "data_lines", "titles_with_decade", "write_titles_partitioned",
            "read_titles_partitioned", "oracle_queries", "features", "rating_pipeline",
            "fit_rating_model", "labelled", "coded_table", "clean_table",
            "clean_table_for_keys", "ingest_rejects"}


def available_jobs() -> dict:
    """Job name -> function, for every public ``(spark, data_dir, ...)`` function of the plans."""
    jobs = {}
    for info in pkgutil.iter_modules(plans_pkg.__path__):
        if info.name in ("jobs", "inputs", "oracles"):
            continue
        module = importlib.import_module(f"reelrank.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and name not in NOT_JOBS and params[:2] == ["spark", "data_dir"]):
                jobs[name] = fn
    return jobs


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m reelrank", description=__doc__.split("\n")[1])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--param", action="append", default=[], help="name=value")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    streams = ("stream_daily_ratings", "stream_votes_by_day")
    if args.list or not args.job:
        print("\n".join(sorted(list(jobs) + list(streams))))
        return
    if args.job in streams and args.data_dir and args.output_dir:
        run_stream(args.job, args.data_dir, args.output_dir.rstrip("/"))
        return
    if args.job not in jobs or not args.data_dir or not args.output_dir:
        parser.error("give a known job, a data folder and an output folder")
    params = dict(p.split("=", 1) for p in args.param)
    params = {k: _value(v) for k, v in params.items()}
    spark = SparkSession.builder.appName(f"reelrank-{args.job}").getOrCreate()
    from reelrank.plans import ingest
    from reelrank.plans import jobs as runners
    from reelrank.sinks.files import write_quarantine

    if args.job in WRITERS:
        getattr(runners, WRITERS[args.job])(spark, args.data_dir, args.output_dir, **params)
    else:
        result = jobs[args.job](spark, args.data_dir, **params)
        result.write.mode("overwrite").parquet(f"{args.output_dir.rstrip('/')}/{args.job}")
        if args.job.startswith("clean_"):
            write_quarantine(ingest.quarantine_bad_lines(spark, args.data_dir), f"{args.output_dir}/quarantine")
        elif args.job.startswith("ingest_"):
            write_quarantine(ingest.ingest_rejects(spark, args.data_dir), f"{args.output_dir}/literal_quarantine")


def run_stream(job: str, landing_dir: str, out: str) -> None:
    """Process the landed daily dump files once and update the job's table under ``out``."""
    from reelrank.streaming import daily as stream

    spark = SparkSession.builder.appName(f"reelrank-{job}").getOrCreate()
    if job == "stream_daily_ratings":
        query = stream.latest_ratings_stream(spark, landing_dir, f"{out}/{job}",
                                             f"{out}/_checkpoints/{job}", f"{out}/quarantine_daily")
    else:
        query = stream.votes_by_day_stream(spark, landing_dir, f"{out}/{job}_winners",
                                           f"{out}/_checkpoints/{job}")
    query.awaitTermination()
    if job == "stream_votes_by_day":
        stream.votes_by_day(spark, f"{out}/{job}_winners").write.mode("overwrite") \
            .parquet(f"{out}/{job}")


if __name__ == "__main__":
    main()
