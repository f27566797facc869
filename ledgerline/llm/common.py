"""Column helpers and the intermediate storage that the operators share."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import ensure_checkpoint_dir

WHITE = " \t\n\x0b\f\r"
WHITE_RUN = "[\\x20\\x09-\\x0D]+"
WORD = "[^\\x20\\x09-\\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for NULL."""
    marks = F.translate(F.regexp_replace(text, WORD, "x"), WHITE, "")
    return F.coalesce(F.length(marks), F.lit(0)).cast("long")


def fold(key: Column, folds: int) -> Column:
    """``crc32(key as text) mod folds``, a split that any tool can repeat; 0 for NULL."""
    return F.coalesce(F.crc32(key.cast("string")) % folds, F.lit(0))


def text_key(text: Column) -> Column:
    """Tells apart rows that share an id but not a text."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def saved(df: DataFrame, *parts: str) -> DataFrame:
    """``df`` written once to the cluster's shared checkpoint folder and read back.

    The table is partitioned by the columns ``parts``, if any.
    Cuts lineage: what follows survives the loss of the executors that computed ``df``, and
    reads the same rows however often it is evaluated.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").partitionBy(*parts).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, most_rows: int = 20_000) -> DataFrame:
    """``df`` marked for broadcast if it holds at most ``most_rows`` rows, else as it is."""
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df


def rows_kept(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` named in ``kept`` (doc_id, text_key), one for each name.

    Columns of ``docs`` stay as they are, whatever they are called.
    """
    names = docs.columns
    packed = docs.select(
        F.col("doc_id").alias("_id"), text_key(F.col("text")).alias("_key"), F.struct(*[F.col(f"`{c}`") for c in names]).alias("_row")
    )
    kept = kept.select(F.col("doc_id").alias("_kept_id"), F.col("text_key").alias("_kept_key"))
    found = packed.join(kept, F.col("_id").eqNullSafe(F.col("_kept_id")) & (F.col("_key") == F.col("_kept_key")), "left_semi")
    return found.dropDuplicates(["_id", "_key"]).select("_row.*")
