"""Landing folders of CSV files: discovery, inferred scans and contract-typed reads.

A landing folder holds one CSV per table, named ``<table>.csv``. A table may
also be a folder named ``<table>.csv/`` of part files with one header each, as
Spark itself writes CSV. Discovery is not recursive: sub-folders (an
``archive/``) and other extensions are ignored; names starting with ``_`` or
``.`` are hidden.

CSV reading uses options that round-trip text exactly: doubled quotes are an
escaped quote, outer spaces and tabs are kept, an unquoted empty field is NULL
and a quoted empty field (``""``) is the empty string.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from batchwright.contracts import TableContract
from batchwright.operators.quality import names_status

# An unquoted empty field is reported as this sentinel by the CSV parser and
# then turned into NULL, so that a quoted empty field can stay the empty string.
_NULL_SENTINEL = "\u0000"

READ_OPTIONS: dict[str, str] = {
    "header": "true",
    "escape": '"',
    "nullValue": _NULL_SENTINEL,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

WRITE_OPTIONS: dict[str, str] = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def list_landing_tables(spark: SparkSession, folder: str, extension: str = ".csv") -> dict[str, str]:
    """Table name (file stem) to path for every ``*.csv`` directly inside ``folder``.

    Uses the Hadoop file system of the path, so local folders, HDFS and
    object stores behave the same. Raises ``FileNotFoundError`` when the
    folder does not exist; an empty folder gives no tables.
    """
    fs, root = _fs_path(spark, folder)
    if not fs.exists(root):
        raise FileNotFoundError(f"landing folder does not exist: {folder}")
    found: dict[str, str] = {}
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith(("_", ".")) or not name.endswith(extension):
            continue
        stem = name[: -len(extension)]
        if stem:
            found[stem] = status.getPath().toString()
    return dict(sorted(found.items()))


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """A CSV table with its header row and types inferred from the values.

    Inference costs one extra pass over the file; use
    :func:`read_csv_with_contract` when the types are known.
    """
    return spark.read.options(**READ_OPTIONS).option("inferSchema", "true").csv(path)


def ingest_landing(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Every landing table of a folder, read with inferred types, by table name."""
    return {name: read_csv_inferred(spark, path) for name, path in list_landing_tables(spark, folder).items()}


def landing_summary(spark: SparkSession, folder: str, infer: bool = False) -> DataFrame:
    """(table_name, row_count, column_count) of each landing table.

    Row counts of all tables are computed by one union, so their scans run as
    stages of a single job. Without ``infer`` the files are read as text
    columns, which is enough to count rows and header fields.
    """
    parts = []
    for name, path in list_landing_tables(spark, folder).items():
        df = read_csv_inferred(spark, path) if infer else spark.read.options(**READ_OPTIONS).csv(path)
        parts.append(df.groupBy().agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("table_name"), "row_count",
                             F.lit(len(df.columns)).alias("column_count")))
    if not parts:
        return spark.createDataFrame([], "table_name string, row_count bigint, column_count int")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def header_of(spark: SparkSession, path: str) -> list[str]:
    """Header names of a CSV table; only the first line is read."""
    return spark.read.options(**READ_OPTIONS).csv(path).columns


def contract_schema_for(header: list[str], contract: TableContract) -> StructType:
    """The contract's types arranged in the file's column order, after checking names.

    CSV schemas bind by position, so binding by name means ordering the
    contract fields like the header. Raises ``ValueError`` when names differ
    from the contract (case-sensitive, any order).
    """
    status = names_status(header, contract)
    missing = [c for c, s in status if s == "missing"]
    extra = [c for c, s in status if s == "extra"]
    if missing or extra:
        raise ValueError(f"{contract.table}: header does not match contract: missing={missing} extra={extra}")
    return StructType([StructField(c, contract.schema[c].dataType, True) for c in header])


def read_csv_with_contract(spark: SparkSession, path: str, contract: TableContract,
                           mode: str = "FAILFAST") -> DataFrame:
    """Read a landing CSV with the contract's types, bound by column name.

    The header is checked first; values are then parsed with the contract
    types in ``FAILFAST`` mode, so an unparseable value fails the read instead
    of silently becoming NULL. Columns come back in contract order.
    """
    header = header_of(spark, path)
    schema = contract_schema_for(header, contract)
    df = (spark.read.options(**READ_OPTIONS).option("enforceSchema", "false").option("mode", mode)
          .schema(schema).csv(path))
    return df.select(*contract.columns)


CORRUPT_COLUMN = "_raw_record"


def read_csv_with_quarantine(spark: SparkSession, path: str, contract: TableContract) -> DataFrame:
    """Parse a landing CSV with contract types, keeping malformed records' raw text.

    Returns contract columns plus ``_raw_record``: NULL for good records, the
    record's text as written for records with a field that does not parse
    (whose other fields are still parsed where possible).
    """
    header = header_of(spark, path)
    schema = contract_schema_for(header, contract)
    with_raw = StructType(schema.fields + [StructField(CORRUPT_COLUMN, StringType(), True)])
    df = (spark.read.options(**READ_OPTIONS).option("enforceSchema", "false")
          .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
          .schema(with_raw).csv(path))
    return df.select(*contract.columns, CORRUPT_COLUMN)


def load_with_quarantine(spark: SparkSession, path: str, contract: TableContract,
                         good_path: str, quarantine_path: str,
                         curate: Callable[[DataFrame], DataFrame] | None = None) -> tuple[DataFrame, DataFrame]:
    """Write good records to ``good_path`` and malformed ones (with raw text) to ``quarantine_path``.

    ``curate`` (for example the table's recipe) is applied to the good records
    before they are written.

    Each output is one pass over the file, so nothing is cached. ``curate`` must
    use every column: Spark parses only those that are used, and a record counts
    as malformed by its parsed fields. Returns both outputs read back.
    """
    parsed = read_csv_with_quarantine(spark, path, contract)
    bad = F.col(CORRUPT_COLUMN).isNotNull()
    good = parsed.where(~bad).drop(CORRUPT_COLUMN)
    (good if curate is None else curate(good)).write.parquet(good_path)
    parsed.where(bad).write.parquet(quarantine_path)
    return spark.read.parquet(good_path), spark.read.parquet(quarantine_path)


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write a DataFrame as a new landing CSV table folder ``path`` (part files with headers)."""
    df.write.options(**WRITE_OPTIONS).csv(path)
