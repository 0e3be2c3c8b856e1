"""Schema drift of landing batches against table contracts, before anything loads.

For each landing batch folder and each table in it, the header and inferred
types are compared with the table's contract. Integer ids that fit 32 bits
are inferred as ``int``; they count as matching a ``bigint`` contract, since
widening them loses nothing.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from batchwright.contracts import TableContract
from batchwright.retail.contracts import CONTRACTS
from batchwright.sources.landing import ingest_landing

_WIDENS_TO = {("int", "bigint")}


def type_matches(actual: str, expected: str) -> bool:
    return actual == expected or (actual, expected) in _WIDENS_TO


def table_drift(df: DataFrame, contract: TableContract) -> list[tuple[str, str]]:
    """(column_name, issue) for missing, extra and mistyped columns of one table."""
    issues = []
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    for name in contract.columns:
        if name not in actual:
            issues.append((name, "missing"))
        elif not type_matches(actual[name], contract.schema[name].dataType.simpleString()):
            issues.append((name, "type"))
    issues += [(name, "extra") for name in actual if name not in contract.columns]
    return issues


def drift_report(spark: SparkSession, batches: Mapping[str, str],
                 contracts: Mapping[str, TableContract] = CONTRACTS) -> DataFrame:
    """(batch, table_name, column_name, issue) across several landing batch folders.

    Inference reads each file once; nothing is written or loaded.
    """
    rows = []
    for batch, folder in batches.items():
        for table, df in ingest_landing(spark, folder).items():
            if table not in contracts:
                rows.append((batch, table, "*", "no_contract"))
                continue
            rows += [(batch, table, c, issue) for c, issue in table_drift(df, contracts[table])]
    return spark.createDataFrame(rows, "batch string, table_name string, column_name string, issue string")
