"""Command line: run one query, one monthly report, or the monthly run of all reports.

    python -m shelterlens query uri_infection_rate --data /extract --out /results/uri_rates
    python -m shelterlens report uri --data /extract --year 2025 --month 6 --out /reports
    python -m shelterlens monthly-run --data /extract --as-of 2025-07-01 --out /reports

Data folders hold one Parquet table per name (``animal.parquet``, ``visit.parquet``, ...).
The session's ``spark.checkpoint.dir`` must name a shared folder for jobs that cut lineage.
"""

from __future__ import annotations

import argparse
import datetime as dt

from . import jobs
from .plans import disease, kitten, operations, stay, surgery, waits
from .session import build_session
from .sources.sinks import write_table
from .sources.tables import load_tables

REPORTS = {
    "diarrhea": lambda t, y, m: disease.disease_report(t, "diarrhea", y, m),
    "uri": lambda t, y, m: disease.disease_report(t, "uri", y, m),
    "parvo": lambda t, y, m: disease.disease_report(t, "parvo", y, m),
    "ringworm": lambda t, y, m: disease.disease_report(t, "ringworm", y, m),
    "kitten": kitten.kitten_report,
    "stay": stay.los_report,
    "surgical": surgery.surgical_report,
    "dental": surgery.dental_report,
    "waits": waits.wait_time_report,
    "euthanasia": operations.euthanasia_report,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shelterlens")
    sub = parser.add_subparsers(dest="command", required=True)
    q = sub.add_parser("query", help="run one query and write its result")
    q.add_argument("name")
    q.add_argument("--data", required=True)
    q.add_argument("--out", required=True)
    q.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    r = sub.add_parser("report", help="write one report's bundle and archive its month")
    r.add_argument("name", choices=sorted(REPORTS))
    r.add_argument("--data", required=True)
    r.add_argument("--year", type=int, required=True)
    r.add_argument("--month", type=int, required=True)
    r.add_argument("--out", required=True)
    m = sub.add_parser("monthly-run", help="all ten reports for the month before --as-of")
    m.add_argument("--data", required=True)
    m.add_argument("--as-of", required=True, type=dt.date.fromisoformat)
    m.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = build_session(driver_memory=None)
    if args.command == "query":
        write_table(getattr(jobs, args.name)(spark, args.data), args.out, args.format)
    elif args.command == "report":
        REPORTS[args.name](load_tables(spark, args.data), args.year, args.month).write(args.out)
    else:
        counts = operations.monthly_report_run(load_tables(spark, args.data), args.as_of, args.out)
        for row in counts.collect():
            print(row.report, row.table_name, row.report_month, row.row_count)


if __name__ == "__main__":
    main()
