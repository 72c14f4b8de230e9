"""Tables written between the steps of a job, and small helpers for its columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solarframe.sources.storage import scratch_path

#: Stands for a null id wherever ids are compared, so that it ranks last.
NULL_ID = (1 << 63) - 1


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    This cuts the lineage, so a lost executor costs a reread, not a recomputation, and later joins know
    the table's real size when Spark decides whether to broadcast it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_up_to(table: DataFrame, rows: int) -> DataFrame:
    """A stored table, marked for broadcast if it has no more than ``rows`` rows; else joins shuffle."""
    return F.broadcast(table) if table.count() <= rows else table


def known_id(column: str | Column) -> Column:
    """The id as a long, a null one replaced by :data:`NULL_ID`."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(column.cast("long"), F.lit(NULL_ID))


def back_to_id(column: str | Column) -> Column:
    """Undo :func:`known_id`."""
    column = F.col(column) if isinstance(column, str) else column
    return F.nullif(column, F.lit(NULL_ID))


def texts_of(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only ``id`` (see :func:`known_id`) and ``text`` (null as empty)."""
    return docs.select(
        known_id(docs[id_col]).alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text")
    )
