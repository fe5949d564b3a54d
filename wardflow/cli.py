"""Command line for scheduled runs (``spark-submit -m wardflow ...`` or ``python -m wardflow``).

    python -m wardflow lookups  --extracts DIR --store DIR
    python -m wardflow sync     --extracts DIR --store DIR [--on-orphan keep|quarantine|error] [--no-backfill]
    python -m wardflow worklist --extracts DIR --store DIR --out DIR [--as-of YYYY-MM-DD]
    python -m wardflow arrivals --extracts DIR --store DIR
    python -m wardflow edits    --extracts DIR --store DIR
    python -m wardflow save     --decisions FILE --store DIR
    python -m wardflow release  --store DIR
    python -m wardflow fold     --store DIR

``sync`` reads by event time with an overlap, ``arrivals`` by order of arrival. ``save`` takes a
Parquet file of patient_id and decision. ``release`` stores quarantined admissions that have their
labels by now. ``fold`` joins the files of many commits. The session comes from the environment
(``spark-submit`` settings); the store must be in a folder every executor can reach.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json

from pyspark.sql import SparkSession

from wardflow.operators import worklist as W
from wardflow.operators.decisions import apply_edits, counted_edits, load_decisions
from wardflow.plans import sync as S
from wardflow.plans.arrivals import arrival_pass
from wardflow.plans.registry import release_quarantined, store_decisions
from wardflow.presets import TBI_SCREENING
from wardflow.session import configure
from wardflow.sources.store import Store
from wardflow.sources.tables import load_sources


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="wardflow", description="Cohort screening jobs on Spark.")
    p.add_argument("command", choices=["lookups", "sync", "arrivals", "worklist", "edits", "save", "release", "fold"])
    p.add_argument("--extracts", help="folder of the warehouse extracts")
    p.add_argument("--decisions", help="Parquet file of decisions to save")
    p.add_argument("--store", required=True, help="folder of the registry store")
    p.add_argument("--out", help="output folder of the worklist export")
    p.add_argument("--as-of", type=dt.date.fromisoformat, default=dt.date.today(), help="day on which ages are taken (default: today)")
    p.add_argument("--on-orphan", default="keep", choices=S.ORPHAN_MODES)
    p.add_argument("--no-backfill", action="store_true")
    p.add_argument("--large-cluster", action="store_true", help="apply the large-cluster shuffle and scan sizing")
    return p


def main(argv: list[str] | None = None) -> int:
    parser = _parser()
    args = parser.parse_args(argv)
    needed = {"save": "decisions", "release": "store", "fold": "store"}.get(args.command, "extracts")
    if getattr(args, needed) is None:
        parser.error(f"--{needed} is required for {args.command}")
    builder = SparkSession.builder.appName(f"wardflow-{args.command}")
    spark = configure(builder, large_cluster=args.large_cluster).getOrCreate()
    store = Store(spark, args.store)
    src = load_sources(spark, args.extracts) if args.extracts else None
    preset = TBI_SCREENING
    if args.command == "lookups":
        for r in S.setup_lookups(spark, store, src, preset).collect():
            print(json.dumps(r.asDict()))
    elif args.command == "sync":
        for r in S.sync_pass(spark, store, src, preset, on_orphan=args.on_orphan, backfill=not args.no_backfill):
            print(json.dumps({"entity": r.entity, "fetched": r.fetched, "written": r.written,
                              "synced_to": None if r.synced_to is None else r.synced_to.isoformat()}))
    elif args.command == "worklist":
        if not args.out:
            raise SystemExit("--out is required for worklist")
        decisions = store.read("decisions", S.DECISIONS) if store.exists("decisions") else load_decisions(src.decisions)
        wl = W.worklist(W.overview(S.read_stored(store, preset), args.as_of), decisions)
        wl.write.mode("errorifexists").parquet(args.out)
        print(json.dumps(W.decision_counts(spark.read.parquet(args.out)).first().asDict()))
    elif args.command == "arrivals":
        arrival_pass(spark, store, src, preset)
    elif args.command == "edits":
        edits = counted_edits(src.edits)
        with store.transaction() as tx:
            if not tx.exists("decisions"):
                tx.replace_bucketed("decisions", load_decisions(src.decisions), "patient_id")
            tx.merge_keys("decisions", S.DECISIONS, "patient_id", edits, lambda old: apply_edits(old, edits))
    elif args.command == "save":
        store_decisions(store, spark.read.parquet(args.decisions))
    elif args.command == "release":
        counts = release_quarantined(store, preset).groupBy("released").count().collect()
        print(json.dumps({"released" if r["released"] else "kept aside": r["count"] for r in counts}))
    elif args.command == "fold":
        for name in store.tables():
            store.fold(name)
    return 0
