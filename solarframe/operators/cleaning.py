"""From raw landed readings to prepared readings.

Preparing is a pure per-row scan: rename, derive a local timestamp, filter. It never shuffles, so it
scales with the number of input splits, and its predicates on the irradiances reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solarframe.functions.timestamps import local_timestamp
from solarframe.schema import DATE_PARTS, FIELDS, RAW_TO_TABLE, TRAILING_FIELD, field_schema

BOM = "\ufeff"

# Names under which the empty trailing field can arrive: its table name, and the name Spark gives a
# 19th column whose header cell is blank.
TRAILING_NAMES = (TRAILING_FIELD, "_c18")


def rename_raw_headers(df: DataFrame) -> DataFrame:
    """Give raw columns their table names, keeping every column.

    A byte-order mark before the first name is removed; each known raw header (``Clearsky DHI``) becomes
    its table name (``clearsky_dhi``); names already in that form, and unknown names, are kept.
    """
    renames = {}
    for i, name in enumerate(df.columns):
        clean = name[len(BOM):] if i == 0 and name.startswith(BOM) else name
        clean = RAW_TO_TABLE.get(clean, clean)
        if clean != name:
            renames[name] = clean
    return df.withColumnsRenamed(renames) if renames else df


def normalize_headers(df: DataFrame) -> DataFrame:
    """Give raw columns their table names and drop the empty trailing field.

    Column order is otherwise kept, rows and values are untouched, and applying it twice equals applying
    it once; on a table already under its own names it only drops ``unnamed_18``.
    """
    out = rename_raw_headers(df)
    drop = [c for c in out.columns if c in TRAILING_NAMES]
    return out.drop(*drop) if drop else out


def conform_raw_types(df: DataFrame) -> DataFrame:
    """Bring the raw fields present in ``df`` (under table names) to their declared types.

    Used after type inference, which may type a whole-number measure as int or a column holding one bad
    token as string; a value that does not convert becomes null instead of failing the job.
    """
    types = {f.name: f.dataType for f in field_schema().fields}
    return df.select(
        *[
            F.expr(f"try_cast(`{c}` AS {types[c].simpleString()})").alias(c) if c in types else F.col(c)
            for c in df.columns
        ]
    )


def with_timestamp(df: DataFrame, name: str = "timestamp") -> DataFrame:
    """Append the local wall-clock timestamp built from the date parts (null when impossible)."""
    return df.withColumn(name, local_timestamp(*DATE_PARTS))


def irradiance_valid(cols=("ghi", "dni", "dhi")) -> Column:
    """All three irradiances are ``>= 0``. Null fails; NaN, ordered above every number, passes.

    The plain conjunction is null rather than false when a value is null, which a filter treats as false;
    keeping it plain lets the comparisons reach the Parquet scan as pushed filters.
    """
    cond = None
    for c in cols:
        term = F.col(c) >= 0
        cond = term if cond is None else cond & term
    return cond


def valid_timestamp_filter(df: DataFrame) -> DataFrame:
    """Rows whose date parts form a real local time, with the timestamp attached."""
    return with_timestamp(df).where(F.col("timestamp").isNotNull())


def valid_irradiance_filter(df: DataFrame) -> DataFrame:
    """Rows whose three irradiances are all non-negative; the -9999 missing code and night-time
    negatives go, NaN stays."""
    return df.where(irradiance_valid())


def prepare_readings(df: DataFrame) -> DataFrame:
    """Clean raw readings into prepared readings.

    Columns get their table names, the trailing field is dropped, ``timestamp`` is appended, and only
    rows with a valid time and non-negative ghi, dni and dhi are kept. There is no deduplication,
    imputation or upper bound, so repeated rows all stay.
    """
    return (
        normalize_headers(df)
        .transform(with_timestamp)
        .where(F.col("timestamp").isNotNull() & irradiance_valid())
    )


def rejection_reason(ts: str | Column = "timestamp") -> Column:
    """``'timestamp'`` for an invalid local time, else ``'irradiance'`` for a failing irradiance, else
    null for a row that prepared readings keep."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return (
        F.when(t.isNull(), F.lit("timestamp"))
        .when(~F.coalesce(irradiance_valid(), F.lit(False)), F.lit("irradiance"))
    )


def with_rejection_reason(df: DataFrame) -> DataFrame:
    """Raw rows (table names) with ``timestamp`` and ``reason`` attached; ``reason`` is null when kept."""
    return normalize_headers(df).transform(with_timestamp).withColumn("reason", rejection_reason())


def quarantine_split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into (prepared rows, rejected rows with ``reason``).

    Both sides come from one labelled projection, so together they account for every input row once.
    Rejected rows keep the raw fields and landing columns but not the timestamp.
    """
    labelled = with_rejection_reason(df)
    kept = labelled.where(F.col("reason").isNull()).drop("reason")
    rejected = labelled.where(F.col("reason").isNotNull()).drop("timestamp")
    return kept, rejected


def data_quality_counts(labelled: DataFrame, keys=("site_id",)) -> DataFrame:
    """Per key: all rows, rows rejected for time, rows rejected for irradiance, rows kept.

    ``labelled`` carries ``reason`` as from :func:`with_rejection_reason`. One partial aggregate.
    """
    reason = F.col("reason")
    return labelled.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(reason == "timestamp", 1)).alias("invalid_timestamp"),
        F.count(F.when(reason == "irradiance", 1)).alias("invalid_irradiance"),
        F.count(F.when(reason.isNull(), 1)).alias("kept"),
    )


def site_data_quality(raw: DataFrame) -> DataFrame:
    """Per site, how many raw rows were kept and how many were rejected, by reason."""
    return data_quality_counts(with_rejection_reason(raw).select("site_id", "reason"))


def raw_fields(df: DataFrame) -> DataFrame:
    """Only the 19 raw fields, under table names, trailing field included."""
    named = rename_raw_headers(df)
    return named.select(*[c for c in FIELDS if c in named.columns])

