"""Command line: run one report job over a folder of input tables.

    spark-submit --py-files touchline.zip -m touchline report campaign_daily_mart \\
        --tables s3://bucket/marketing --out s3://bucket/reports/mart --format parquet

    python -m touchline stream-attribution --sessions DIR --leads DIR --store DIR
    python -m touchline stream-traffic --sessions DIR --table DIR
    python -m touchline refresh-mart --batch 7 --tables DIR_OF_NEW_ROWS --store DIR

``report`` writes the report to a new folder (``--out`` must not exist).
The streams run until stopped unless ``--once`` is given, which processes what
is present and exits; restarting on the same store resumes.
"""

from __future__ import annotations

import argparse
import inspect

from touchline.plans import jobs, load, refresh
from touchline.session import build_session
from touchline.sources.export import write_csv
from touchline.sources.tables import load_tables


def report_jobs() -> dict:
    """Every job that takes ``(spark, tables_dir)`` and returns a report."""
    found = {"dashboard_refresh": refresh.dashboard_refresh, "attribution_input_load": load.attribution_input_load}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if fn.__module__ == jobs.__name__ and params[:2] == ["spark", "tables_dir"] and not name.startswith("_") \
                and name not in ("publish_campaign_daily_mart",):
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="touchline", description=__doc__.splitlines()[0])
    parser.add_argument("--shuffle-partitions", type=int, default=200)
    sub = parser.add_subparsers(dest="command", required=True)

    rep = sub.add_parser("report", help="run one report job and write its rows")
    rep.add_argument("name", choices=sorted(report_jobs()))
    rep.add_argument("--tables", required=True, help="folder with sessions, leads, vk_ads, ya_ads")
    rep.add_argument("--out", required=True, help="new folder for the report")
    rep.add_argument("--format", choices=["parquet", "csv"], default="parquet")

    sa = sub.add_parser("stream-attribution", help="keep the attribution table current")
    sa.add_argument("--sessions", required=True)
    sa.add_argument("--leads", required=True)
    sa.add_argument("--store", required=True)
    sa.add_argument("--once", action="store_true")

    st = sub.add_parser("stream-traffic", help="keep the daily channel traffic table current")
    st.add_argument("--sessions", required=True)
    st.add_argument("--table", required=True)
    st.add_argument("--once", action="store_true")

    rm = sub.add_parser("refresh-mart", help="merge one batch of new rows into the stored mart")
    rm.add_argument("--batch", type=int, required=True)
    rm.add_argument("--tables", required=True, help="folder with the batch's new rows")
    rm.add_argument("--store", required=True)

    args = parser.parse_args(argv)
    spark = build_session(shuffle_partitions=args.shuffle_partitions)
    if args.command == "report":
        df = report_jobs()[args.name](spark, args.tables)
        if args.format == "csv":
            write_csv(df, args.out)
        else:
            df.write.mode("errorifexists").parquet(args.out)
    elif args.command == "stream-attribution":
        from touchline.streaming.attribution import start_attribution_stream

        start_attribution_stream(spark, args.sessions, args.leads, args.store,
                                 available_now=args.once).awaitTermination()
    elif args.command == "stream-traffic":
        from touchline.streaming.traffic import start_traffic_stream

        start_traffic_stream(spark, args.sessions, args.table,
                             available_now=args.once).awaitTermination()
    else:
        from touchline.plans.upsert import MartRefresh

        MartRefresh(spark, args.store).apply(args.batch, load_tables(spark, args.tables))


if __name__ == "__main__":
    main()
