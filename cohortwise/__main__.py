"""Command line: run extracts with spark-submit or ``python -m cohortwise``.

    python -m cohortwise extract-discharges --source /data/discharges --start 2021-01-01 \\
        --end 2021-12-31 --age 18,40 --icd J44,J45 --cci 1WZ19 --out /extracts/copd
    python -m cohortwise extract-claims --source /data/claims --start 2020-12-01 \\
        --end 2020-12-15 --age 65+ --diag 493,496 --out /extracts/asthma_billing
    python -m cohortwise run-extracts --discharges /data/discharges --claims /data/claims \\
        --out /extracts/shipped
    python -m cohortwise run-requests --requests /data/extract_requests \\
        --codes /data/cohort_codes --discharges /data/discharges --claims /data/claims \\
        --out /extracts/batch_2021_01

Sources are Parquet paths or catalog table names. Extracts are written as
new snapshots under ``--out``; the command prints what it wrote.
"""

from __future__ import annotations

import argparse
import json
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cohortwise import schemas as S
from cohortwise.plans.extract import extract_claims, extract_discharges, run_extracts
from cohortwise.plans.requests import run_extract_requests
from cohortwise.sources.sinks import write_extract
from cohortwise.sources.tables import scan


def _codes(text: str | None) -> list[str] | None:
    return [c.strip() for c in text.split(",")] if text else None


def _age(text: str | None):
    if not text:
        return None
    if text.endswith("+"):
        return text
    low, _, high = text.partition(",")
    try:
        return (float(low), float(high) if high else None)
    except ValueError as exc:
        raise SystemExit(f"--age must be LOW,HIGH or N+, got {text!r}") from exc


def _columns(text: str | None, preset: Sequence[str]) -> list[str] | None:
    if text is None:
        return list(preset)
    if text == "*":
        return None
    return text.split(",")


def parser() -> argparse.ArgumentParser:
    top = argparse.ArgumentParser(prog="cohortwise", description="Cohort extracts on Spark.")
    commands = top.add_subparsers(dest="command", required=True)

    stays = commands.add_parser("extract-discharges", help="extract a stay cohort")
    stays.add_argument("--source", required=True)
    stays.add_argument("--icd", help="ICD-10-CA prefixes, comma separated")
    stays.add_argument("--cci", help="CCI prefixes, comma separated")

    claims = commands.add_parser("extract-claims", help="extract a claim cohort")
    claims.add_argument("--source", required=True)
    claims.add_argument("--diag", help="ICD-9 codes, comma separated")

    for sub in (stays, claims):
        sub.add_argument("--start", required=True)
        sub.add_argument("--end", required=True)
        sub.add_argument("--age", help="LOW,HIGH or N+")
        sub.add_argument("--columns", help="comma separated; '*' for all; default the preset")
        sub.add_argument("--out", required=True)

    run = commands.add_parser("run-extracts", help="the shipped stay and claim extracts")
    run.add_argument("--discharges", required=True)
    run.add_argument("--claims", required=True)
    run.add_argument("--out", required=True)

    batch = commands.add_parser("run-requests", help="answer a batch of extraction requests")
    batch.add_argument("--requests", required=True)
    batch.add_argument("--codes", required=True)
    batch.add_argument("--discharges", required=True)
    batch.add_argument("--claims", required=True)
    batch.add_argument("--out", required=True)
    return top


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> dict:
    args = parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"cohortwise {args.command}").getOrCreate()
    if args.command == "extract-discharges":
        extract = extract_discharges(scan(spark, args.source), args.start, args.end,
                                     columns=_columns(args.columns, S.DISCHARGE_COLUMNS),
                                     age=_age(args.age), icd_codes=_codes(args.icd),
                                     cci_codes=_codes(args.cci))
        sort = [S.ADMISSION_DATE] if S.ADMISSION_DATE in extract.columns else None
        result = {"written": write_extract(extract, args.out, sort_within=sort)}
    elif args.command == "extract-claims":
        extract = extract_claims(scan(spark, args.source), args.start, args.end,
                                 columns=_columns(args.columns, S.CLAIM_COLUMNS),
                                 age=_age(args.age), diag_codes=_codes(args.diag))
        sort = [S.SERVICE_DATE] if S.SERVICE_DATE in extract.columns else None
        result = {"written": write_extract(extract, args.out, sort_within=sort)}
    elif args.command == "run-extracts":
        report = run_extracts(scan(spark, args.discharges), scan(spark, args.claims), args.out)
        counts = {r["dataset"]: r["row_count"] for r in report.counts.collect()}
        result = {"written": report.extracts, "row_counts": counts}
    else:
        sources = {S.DISCHARGES: scan(spark, args.discharges), S.CLAIMS: scan(spark, args.claims)}
        outcome = run_extract_requests(scan(spark, args.requests), scan(spark, args.codes),
                                       sources, args.out)
        result = {"quarantine": outcome.quarantine, "staged": outcome.staged,
                  "extracts": {str(k): v for k, v in sorted(outcome.extracts.items())}}
    print(json.dumps(result, indent=2, default=str))
    return result


if __name__ == "__main__":
    main(sys.argv[1:])
