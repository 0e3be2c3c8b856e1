"""Integrity reports: repeats, conflicts, references, totals and rule quarantine.

These jobs look across rows and tables for problems that single-row checks
cannot see. Each is expressed as aggregates and equi-joins so Spark can use
partial aggregation, adaptive join selection (a dimension side is broadcast
only when its measured size is under the broadcast threshold) and adaptive
skew splitting.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwright.contracts import Rule
from batchwright.functions.time import utc_day
from batchwright.operators import dedupe
from batchwright.operators.ordered import prefix_max
from batchwright.plans.curation import SNAPSHOT_BATCH
from batchwright.plans.sales import line_kind
from batchwright.retail.contracts import CONTRACTS, TABLES
from batchwright.retail.recipes import RECIPES
from batchwright.session import written
from batchwright.sources.tables import read_table, read_tables


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------- repeated rows

def exact_duplicate_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per table: rows, distinct rows, repeated rows and groups of repeats."""
    parts = [dedupe.duplicate_row_stats(df).select(F.lit(name).alias("table_name"), "*")
             for name, df in read_tables(spark, folder, TABLES).items()]
    return _union(parts)


def conflicting_duplicate_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    """Keys carrying two or more different row versions, per keyed table."""
    parts = []
    for name in ("customers", "products", "transactions", "discounts"):
        found = dedupe.conflicting_keys(read_table(spark, folder, name), CONTRACTS[name].key)
        parts.append(found.select(F.lit(name).alias("table_name"), "*"))
    return _union(parts)


def drop_exact_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct transactions rows."""
    return dedupe.drop_exact_duplicates(read_table(spark, folder, "transactions"))


# ----------------------------------------------------------------- references

# (relation name, referring table, referring column, referenced table)
REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("transactions.customer", "transactions", "customer_id", "customers"),
    ("transactions.product", "transactions", "product_id", "products"),
    ("transactions.store", "transactions", "store_id", "stores"),
    ("transactions.employee", "transactions", "employee_id", "employees"),
    ("employees.store", "employees", "store_id", "stores"),
)


def orphan_references(tables: dict[str, DataFrame],
                      references: Sequence[tuple[str, str, str, str]] = REFERENCES) -> DataFrame:
    """(relation, missing_id, rows) for ids referred to but absent from the referenced table.

    Referring rows are counted per id first (partial aggregation), so the
    anti-join sees one row per distinct id, not one per referring row.
    """
    parts = []
    for relation, source, column, target in references:
        target_df = tables[target]
        present = target_df.select(F.col(target_df.columns[0]).alias("_id")).distinct()
        counts = (tables[source].where(F.col(column).isNotNull())
                  .groupBy(F.col(column).alias("_id")).agg(F.count(F.lit(1)).alias("rows")))
        missing = counts.join(present, "_id", "left_anti")
        parts.append(missing.select(F.lit(relation).alias("relation"),
                                    F.col("_id").cast("bigint").alias("missing_id"), "rows"))
    return _union(parts)


def orphan_references_job(spark: SparkSession, folder: str) -> DataFrame:
    tables = read_tables(spark, folder, ("transactions", "customers", "products", "stores", "employees"))
    return orphan_references(tables)


def employee_store_mismatch(transactions: DataFrame, employees: DataFrame) -> DataFrame:
    """Lines whose employee exists but belongs to another store than the line's store."""
    staff = employees.select(F.col("employee_id").alias("_eid"), F.col("store_id").alias("employee_store_id"))
    joined = transactions.join(staff, transactions["employee_id"] == staff["_eid"], "inner")
    return (joined.where(~F.col("store_id").eqNullSafe(F.col("employee_store_id")))
            .select("invoice_id", "line", "store_id", "employee_id", "employee_store_id"))


def employee_store_mismatch_job(spark: SparkSession, folder: str) -> DataFrame:
    return employee_store_mismatch(read_table(spark, folder, "transactions"), read_table(spark, folder, "employees"))


# --------------------------------------------------------------------- totals

def expected_line_total(unit_price: Column, quantity: Column, discount: Column) -> Column:
    """unit_price x quantity x (1 - discount), NULL discount as 0, rounded half away from zero.

    Computed in decimal so that cents round exactly as written (2.675 is
    2.68), not as the nearest binary double would.
    """
    d = F.coalesce(discount, F.lit(0.0))
    raw = unit_price.cast("decimal(20,6)") * quantity.cast("decimal(20,0)") * (F.lit(1) - d.cast("decimal(20,6)"))
    return F.round(raw, 2).cast("double")


def line_total_reconciliation(transactions: DataFrame) -> DataFrame:
    """Lines whose line_total differs from the expected total by more than half a cent."""
    expected = expected_line_total(F.col("unit_price"), F.col("quantity"), F.col("discount"))
    return (transactions.select("invoice_id", "line", "line_total", expected.alias("expected"))
            .where(F.abs(F.col("line_total") - F.col("expected")) > F.lit(0.005)))


def line_total_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    return line_total_reconciliation(read_table(spark, folder, "transactions"))


def invoice_total_reconciliation(transactions: DataFrame) -> DataFrame:
    """Invoices whose stated total differs from the sum of their distinct lines."""
    per_invoice = dedupe.drop_exact_duplicates(transactions).groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.round(F.sum("line_total"), 2).alias("line_sum"),
        F.min("invoice_total").alias("stated_min"),
        F.max("invoice_total").alias("stated_max"),
    )
    off = ((F.abs(F.col("stated_min") - F.col("line_sum")) > F.lit(0.005))
           | (F.abs(F.col("stated_max") - F.col("line_sum")) > F.lit(0.005)))
    return per_invoice.where(off)


def invoice_total_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    return invoice_total_reconciliation(read_table(spark, folder, "transactions"))


# ----------------------------------------------------------------- quarantine

QUARANTINE_RULES: tuple[Rule, ...] = (
    Rule("range", "invoice_total", "range", lower=0, upper=100000, name="invoice_total_range"),
    Rule("range", "quantity", "range", lower=1, upper=100, name="quantity_range"),
    Rule("range", "unit_price", "range", lower=0, name="unit_price_min"),
    Rule("range", "discount", "range", lower=0, upper=100, name="discount_range"),
    Rule("allowed_values", "transaction_type", "allowed", values=("Sale", "Refund"),
         name="transaction_type_allowed"),
    Rule("allowed_values", "payment_method", "allowed", values=("Cash", "Credit Card", "GCash"),
         name="payment_method_allowed"),
)


def failed_rules(rules: Sequence[Rule]) -> Column:
    """Array of the names of the rules a row breaks, in rule order; empty when it passes."""
    flags = F.array(*[F.when(r.failed(), F.lit(r.rule_name)) for r in rules])
    return F.filter(flags, lambda x: x.isNotNull())


def tag_failed_rules(df: DataFrame, rules: Sequence[Rule] = QUARANTINE_RULES) -> DataFrame:
    return df.withColumn("failed_rules", failed_rules(rules))


def quarantine(df: DataFrame, valid_path: str, quarantine_path: str,
               rules: Sequence[Rule] = QUARANTINE_RULES,
               curate: Callable[[DataFrame], DataFrame] | None = None) -> tuple[DataFrame, DataFrame]:
    """Write rows passing every rule to ``valid_path`` and the rest, tagged, to ``quarantine_path``.

    ``curate`` (for example a table's curation recipe) is applied to the
    passing rows before they are written; quarantined rows keep their raw
    values so they can be inspected and replayed. Both paths must not exist
    yet: the split never replaces earlier output.

    Each output is one filtered pass over the source, so nothing is cached.
    Returns the two written outputs read back.
    """
    tagged = tag_failed_rules(df, rules)
    ok = F.size("failed_rules") == 0
    valid = tagged.where(ok).drop("failed_rules")
    (valid if curate is None else curate(valid)).write.parquet(valid_path)
    tagged.where(~ok).write.parquet(quarantine_path)
    spark = df.sparkSession
    return spark.read.parquet(valid_path), spark.read.parquet(quarantine_path)


def quarantine_invalid_transactions_job(spark: SparkSession, folder: str,
                                        output_root: str | None = None) -> DataFrame:
    """Split transactions into curated valid rows and quarantined rows; return every row's failed rules.

    Without ``output_root`` the outputs go to a fresh folder under the shared
    checkpoint folder.
    """
    from batchwright.session import scratch_path

    root = output_root or scratch_path(spark, "quarantine")
    valid, bad = quarantine(read_table(spark, folder, "transactions"),
                            f"{root}/transactions", f"{root}/transactions_quarantine",
                            curate=lambda df: RECIPES["transactions"](df, SNAPSHOT_BATCH))
    empty = F.array().cast("array<string>")
    return (valid.select("invoice_id", "line", empty.alias("failed_rules"))
            .unionByName(bad.select("invoice_id", "line", "failed_rules")))


# ----------------------------------------------------------- campaign matching

def _norm(c: str) -> Column:
    return F.lower(F.trim(F.col(c)))


def window_days(start: str = "start", end: str = "end") -> Column:
    """Days from ``start`` to ``end`` inclusive; empty when the window is reversed or open."""
    days = F.sequence(F.col(start), F.col(end))
    return F.when(F.col(start) <= F.col(end), days).otherwise(F.array().cast("array<date>"))


def campaign_days(discounts: DataFrame) -> DataFrame:
    """One row per campaign row and day it covers: (day, category, sub_category, rate, global).

    Campaign windows are short, so expanding them to days keeps every match an
    equi-join on (category, sub_category, day) instead of a range join.
    """
    return discounts.select(
        F.explode(window_days()).alias("day"),
        _norm("category").alias("n_category"), _norm("sub_category").alias("n_sub_category"),
        F.col("discont").alias("rate"),
        (F.col("category").isNull() & F.col("sub_category").isNull()).alias("is_global"),
    )


def discount_campaign_match(transactions: DataFrame, products: DataFrame, discounts: DataFrame) -> DataFrame:
    """Each line with the largest matching campaign rate and the number of matching campaigns.

    Matching is computed once per distinct (product, day) and joined back to
    the lines, so the work grows with products x days, not with lines x campaigns.
    """
    lines = transactions.withColumn("_day", utc_day("date"))
    keys = lines.select("product_id", "_day").distinct()
    groups = products.select("product_id", _norm("category").alias("n_category"),
                             _norm("sub_category").alias("n_sub_category")).distinct()
    days = campaign_days(discounts)
    targeted = days.where(~F.col("is_global"))
    by_group = (keys.join(groups, "product_id")
                .join(targeted, (F.col("_day") == targeted["day"])
                      & (groups["n_category"] == targeted["n_category"])
                      & (groups["n_sub_category"] == targeted["n_sub_category"]))
                .select("product_id", "_day", "rate"))
    global_days = days.where(F.col("is_global")).select(F.col("day").alias("_gday"), "rate")
    by_day = keys.join(global_days, F.col("_day") == F.col("_gday")).select("product_id", "_day", "rate")
    matches = (by_group.unionByName(by_day).groupBy("product_id", "_day")
               .agg(F.max("rate").alias("campaign_rate"), F.count(F.lit(1)).alias("campaigns")))
    out = lines.join(matches, ["product_id", "_day"], "left")
    return out.select("invoice_id", "line", "discount", "campaign_rate",
                      F.coalesce(F.col("campaigns"), F.lit(0)).cast("bigint").alias("campaigns"))


def discount_campaign_match_job(spark: SparkSession, folder: str) -> DataFrame:
    return discount_campaign_match(read_table(spark, folder, "transactions"),
                                   read_table(spark, folder, "products"), read_table(spark, folder, "discounts"))


def overlapping_discount_campaigns(discounts: DataFrame) -> DataFrame:
    """Pairs of campaign rows with equal (category, sub_category) whose windows overlap.

    Two windows overlap (each starts on or before the other ends) exactly when
    the later-starting one starts on a day the other covers and the earlier
    one starts on or before the later one ends (which only matters for a
    reversed window). So each campaign is matched by an equi-join on
    (category, sub_category, day) against the days of the campaigns that
    started before it (ties broken by a row id): each overlapping pair is
    produced once and no non-overlapping pair is ever formed.
    """
    rows = discounts.withColumn("_id", F.monotonically_increasing_id())
    later = rows.select(F.col("category").alias("l_cat"), F.col("sub_category").alias("l_sub"),
                        F.col("start").alias("l_start"), F.col("end").alias("l_end"),
                        F.col("discont").alias("l_rate"), F.col("description").alias("l_desc"),
                        F.col("_id").alias("l_id"))
    earlier = rows.select(F.explode(window_days()).alias("e_day"),
                          F.col("category").alias("e_cat"), F.col("sub_category").alias("e_sub"),
                          F.col("start").alias("e_start"), F.col("end").alias("e_end"),
                          F.col("discont").alias("e_rate"), F.col("description").alias("e_desc"),
                          F.col("_id").alias("e_id"))
    cond = (later["l_cat"].eqNullSafe(earlier["e_cat"]) & later["l_sub"].eqNullSafe(earlier["e_sub"])
            & (later["l_start"] == earlier["e_day"]))
    pairs = later.join(earlier, cond).where(F.col("e_start") <= F.col("l_end")).where(
        (F.col("e_start") < F.col("l_start"))
        | ((F.col("e_start") == F.col("l_start")) & (F.col("e_id") < F.col("l_id"))))
    l_key = F.struct("l_start", "l_end", "l_rate", "l_desc")
    e_key = F.struct("e_start", "e_end", "e_rate", "e_desc")
    l_first = l_key <= e_key

    def pick(lc: str, ec: str) -> Column:
        return F.when(l_first, F.col(lc)).otherwise(F.col(ec))

    return pairs.select(
        F.col("l_cat").alias("category"), F.col("l_sub").alias("sub_category"),
        pick("l_start", "e_start").alias("a_start"), pick("l_end", "e_end").alias("a_end"),
        pick("l_rate", "e_rate").alias("a_rate"),
        pick("e_start", "l_start").alias("b_start"), pick("e_end", "l_end").alias("b_end"),
        pick("e_rate", "l_rate").alias("b_rate"))


def overlapping_discount_campaigns_job(spark: SparkSession, folder: str) -> DataFrame:
    return overlapping_discount_campaigns(read_table(spark, folder, "discounts"))


# -------------------------------------------------------------- refund match

def refund_to_sale_match(transactions: DataFrame) -> DataFrame:
    """Each distinct refund row with the latest earlier-or-same-time sale of its customer and product.

    Sales and refunds are one ordered stream per (customer, product); the
    match is a running maximum of (date, invoice_id, line) over sale rows,
    computed with :func:`operators.ordered.prefix_max`, which splits each
    group by UTC day so a hot customer does not land in one task. The distinct
    rows' few columns are stored first, since that function reads them twice.
    """
    lines = dedupe.drop_exact_duplicates(transactions).withColumn("_kind", line_kind()).where(F.col("_kind").isin("sale", "refund"))
    is_sale = F.col("_kind") == F.lit("sale")
    stream = lines.select("customer_id", "product_id", "date", "invoice_id", "line",
                          F.when(is_sale, 0).otherwise(1).alias("_is_refund"))
    stream = written(stream, "sales-and-refunds")
    sale_key = F.when(F.col("_is_refund") == 0, F.struct(F.col("date"), F.col("invoice_id"), F.col("line")))
    matched = prefix_max(stream, ["customer_id", "product_id"],
                         [F.col("date"), F.col("_is_refund"), F.col("invoice_id"), F.col("line")],
                         bucket=utc_day("date"), value=sale_key, out="_sale", inclusive=True)
    return matched.where(F.col("_is_refund") == 1).select(
        F.col("invoice_id").alias("refund_invoice_id"), F.col("line").alias("refund_line"),
        F.col("_sale.invoice_id").alias("sale_invoice_id"), F.col("_sale.line").alias("sale_line"))


def refund_to_sale_match_job(spark: SparkSession, folder: str) -> DataFrame:
    return refund_to_sale_match(read_table(spark, folder, "transactions"))


# ------------------------------------------------------ currency consistency

def _usual(df: DataFrame, group: str, value: str, out: str) -> DataFrame:
    """Per ``group``: the most frequent non-NULL ``value`` (ties to the smallest value).

    Counted per (group, value) with partial aggregation first, so a group
    holding a large share of the rows costs one partial count per task.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    top = counts.groupBy(group).agg(F.max("_n").alias("_top"))
    return (counts.join(top, group).where(F.col("_n") == F.col("_top"))
            .groupBy(group).agg(F.min(value).alias(out)))


def currency_consistency(transactions: DataFrame) -> DataFrame:
    """Lines whose currency is not their store's usual one, or whose symbol is not the currency's usual one.

    A store's usual currency is the one on most of its lines; a currency's
    usual symbol the one most often written with it. Output: invoice_id,
    line, store_id, currency, store_currency, currency_symbol, usual_symbol.

    Both maps are stored first: Spark then knows their size before it plans the
    joins, and sends them to the lines' tasks instead of shuffling all lines by
    a handful of currencies.
    """
    store_currency = written(_usual(transactions, "store_id", "currency", "store_currency"), "store-currencies")
    usual_symbol = written(_usual(transactions, "currency", "currency_symbol", "usual_symbol"), "currency-symbols")
    lines = (transactions.select("invoice_id", "line", "store_id", "currency", "currency_symbol")
             .join(store_currency, "store_id", "left").join(usual_symbol, "currency", "left"))
    off_currency = ~F.col("currency").eqNullSafe(F.col("store_currency"))
    off_symbol = F.col("currency_symbol").isNotNull() & ~F.col("currency_symbol").eqNullSafe(F.col("usual_symbol"))
    return lines.where(off_currency | off_symbol).select(
        "invoice_id", "line", "store_id", "currency", "store_currency", "currency_symbol", "usual_symbol")


def currency_consistency_job(spark: SparkSession, folder: str) -> DataFrame:
    return currency_consistency(read_table(spark, folder, "transactions"))
