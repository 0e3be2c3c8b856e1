"""Command line: ``python -m batchwright <command> ...`` (run it with spark-submit on a cluster).

Commands:

* ``publish``  - landing CSV folder -> validate all tables -> curate -> dated Parquet.
* ``validate`` - print the validation report of a landing CSV folder; exit 1 on blocking failures.
* ``report``   - run one report over a folder of ``<table>.parquet`` files and write it as Parquet.
* ``sales-reports`` - write all sales reports, de-duplicating the transactions only once.
"""

from __future__ import annotations

import argparse
import sys

from batchwright.contracts import Batch
from batchwright.operators import quality
from batchwright.plans import integrity, job, monitoring, profiling, sales, validation
from batchwright.retail.contracts import CONTRACTS
from batchwright.session import build_session

REPORTS = {
    "validate_batch": validation.validate_batch_job,
    "daily_store_sales": sales.daily_store_sales_job,
    "monthly_category_sales": sales.monthly_category_sales_job,
    "customer_purchase_summary": sales.customer_purchase_summary_job,
    "employee_sales_ranking": sales.employee_sales_ranking_job,
    "top_products_by_store": sales.top_products_by_store_job,
    "refund_rate_by_product": sales.refund_rate_by_product_job,
    "store_sales_rollup": sales.store_sales_rollup_job,
    "customer_purchase_gaps": sales.customer_purchase_gaps_job,
    "basket_size_distribution": sales.basket_size_distribution_job,
    "orphan_references": integrity.orphan_references_job,
    "invoice_total_reconciliation": integrity.invoice_total_reconciliation_job,
    "line_total_reconciliation": integrity.line_total_reconciliation_job,
    "employee_store_mismatch": integrity.employee_store_mismatch_job,
    "exact_duplicate_rows": integrity.exact_duplicate_rows_job,
    "conflicting_duplicate_keys": integrity.conflicting_duplicate_keys_job,
    "discount_campaign_match": integrity.discount_campaign_match_job,
    "refund_to_sale_match": integrity.refund_to_sale_match_job,
    "column_profile": profiling.column_profile_job,
    "approx_column_profile": profiling.approx_column_profile_job,
    "placeholder_profile": profiling.placeholder_profile_job,
    "hot_key_report": monitoring.hot_key_report_job,
    "approx_hot_keys": monitoring.approx_hot_keys_job,
}


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="batchwright", description=__doc__,
                                formatter_class=argparse.RawDescriptionHelpFormatter)
    p.add_argument("--master", default=None, help="Spark master; leave unset under spark-submit")
    sub = p.add_subparsers(dest="command", required=True)

    pub = sub.add_parser("publish", help="validate, curate and publish one landing batch")
    pub.add_argument("--landing", required=True, help="folder holding <table>.csv files")
    pub.add_argument("--root", required=True, help="publish root; tables go to <root>/<table>/batch_date=<date>")
    pub.add_argument("--date", required=True, help="batch date, yyyy-MM-dd")
    pub.add_argument("--ingested-at", default=None, help="ingestion instant (ISO 8601); default midnight UTC")
    pub.add_argument("--source-system", default="csv")
    pub.add_argument("--load-type", default="full")

    val = sub.add_parser("validate", help="print the validation report of a landing folder")
    val.add_argument("--landing", required=True)

    rep = sub.add_parser("report", help="run one report over a Parquet table folder")
    rep.add_argument("name", choices=sorted(REPORTS))
    rep.add_argument("--tables", required=True, help="folder holding <table>.parquet files")
    rep.add_argument("--out", required=True, help="output path; must not exist yet")

    sal = sub.add_parser("sales-reports", help="write every sales report from one de-duplicated table")
    sal.add_argument("--tables", required=True, help="folder holding <table>.parquet files")
    sal.add_argument("--out", required=True, help="output folder; must not exist yet")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(args.master)
    if args.command == "publish":
        batch = Batch.of(args.date, args.ingested_at, args.source_system, args.load_type)
        report = job.run_landing_batch(spark, args.landing, batch, args.root)
        warnings = [r for r in report if r["severity"] == "warn" and r["violations"] > 0]
        for r in warnings:
            print(f"warning {r['table_name']}.{r['column_name']} {r['check_name']}: {r['violations']}")
        return 0
    if args.command == "validate":
        tables = job.read_landing_with_contracts(spark, args.landing, CONTRACTS)
        rows = quality.validation_report(spark, tables, CONTRACTS).collect()
        for r in rows:
            print(f"{r['severity']:5} {r['table_name']}.{r['column_name']} {r['check_name']}: {r['violations']}")
        return 1 if quality.failures(rows) else 0
    if args.command == "sales-reports":
        for name, path in sales.write_sales_reports(spark, args.tables, args.out).items():
            print(f"{name}: {path}")
        return 0
    REPORTS[args.name](spark, args.tables).write.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
