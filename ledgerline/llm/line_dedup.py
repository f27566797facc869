"""Lines that earlier documents already have, by levelled sorted runs of line hashes.

The runs hold each line seen so far once, with the document that had it first.  A batch of
documents is checked against them, and its new lines become a run of their own.  When a level
has as many runs as the fan-out allows, they are merged into one run of the next level, so a
batch meets few runs however many came before, and each line is rewritten only once a level.

A log beside the runs names those that count, so a later session goes on where the last complete
batch ended.  Runs that were merged stay on disk until someone clears them.
"""

from __future__ import annotations

import time
import uuid
from decimal import Decimal

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import WHITE, lower_ascii, read, saved, text_key
from ledgerline.session import ensure_checkpoint_dir

LOG = "written long, levels array<array<string>>"


def line_key(line: Column) -> Column:
    """What makes two lines equal: ASCII white space stripped at both ends, A-Z lower-cased."""
    return lower_ascii(F.btrim(line, F.lit(WHITE)))


def lines_of(docs: DataFrame, least: int = 10) -> DataFrame:
    """Position and 128-bit key hash of each line whose key has ``least`` characters or more.

    doc_id and text_key name the document.  Texts split at line feeds; a NULL or empty text is one empty line.
    """
    named = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), "text")
    lines = named.select("doc_id", "text_key", F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n", -1)).alias("position", "line"))
    keys = lines.select("doc_id", "text_key", "position", line_key(F.col("line")).alias("key")).where(F.length("key") >= least)
    return keys.select("doc_id", "text_key", "position", F.xxhash64("key").alias("first"), F.xxhash64(F.lit(1), "key").alias("second"))


def _place(lines: DataFrame) -> Column:
    """doc_id and text_key as one value that sorts like the two; NULL ids come first.

    Of a number, Spark keeps the least for each line in a hash table; for text ids it has to sort the lines.
    """
    if dict(lines.dtypes)["doc_id"] == "string":
        return F.concat(F.coalesce(F.concat(F.lit("+"), "doc_id"), F.lit("")), F.lit("\0"), F.hex("text_key"))
    doc_id = F.coalesce(F.col("doc_id"), F.lit(-(1 << 63))).cast("decimal(19,0)")
    return (doc_id * F.lit(Decimal(10**19)) + F.shiftrightunsigned("text_key", 1)).cast("decimal(38,0)")


def _rank(lines: DataFrame) -> Column:
    """A whole number that ascends with doc_id: the first seven bytes of a text id, else the id itself."""
    if dict(lines.dtypes)["doc_id"] == "string":
        return F.conv(F.rpad(F.substring(F.hex("doc_id"), 1, 14), 14, "0"), 16, 10).cast("long")
    return F.col("doc_id")


class LineRuns:
    """Runs of line hashes in the folder ``folder``, or in a new one in the checkpoint folder.

    A folder that has runs already is continued.  One session at a time may add to it, and all of
    its batches must have ids of the same kind, numbers or text.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, fan_out: int = 3):
        self.spark, self.fan_out = spark, fan_out
        self.folder = folder or f"{ensure_checkpoint_dir(spark).rstrip('/')}/lines-{uuid.uuid4().hex}"
        self.levels: list[list[str]] = self._logged() if folder else []

    def _logged(self) -> list[list[str]]:
        """The runs of the last complete batch; none in a new folder."""
        try:
            log = self.spark.read.schema(LOG).parquet(f"{self.folder}/log")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        last = log.orderBy("written", ascending=False).first()
        return last["levels"] if last else []

    def _read(self, runs: list[str]) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.folder}/{run}" for run in runs])

    def all(self) -> DataFrame:
        """Every line seen so far: its hash and the document that had it first."""
        runs = [run for level in self.levels for run in level]
        return self._read(runs) if runs else self.spark.createDataFrame([], "first long, second long, owner string")

    def _write(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        name = f"runs/level-{level}-{uuid.uuid4().hex}"
        run.sortWithinPartitions("first", "second").write.option("compression", "zstd").parquet(f"{self.folder}/{name}")
        self.levels[level].append(name)
        if len(self.levels[level]) >= self.fan_out:
            merged = self._read(self.levels[level])
            self.levels[level] = []
            self._write(merged.repartition("first", "second"), level + 1)

    def add(self, lines: DataFrame) -> None:
        """Take in the lines of a batch; the document with the smallest id of the batch owns a new line."""
        new = lines.groupBy("first", "second").agg(F.min(_place(lines)).alias("owner"))
        if any(self.levels):
            new = new.join(self.all(), ["first", "second"], "left_anti")
        self._write(new.select("first", "second", "owner"), 0)
        self.spark.createDataFrame([(time.time_ns(), self.levels)], LOG).coalesce(1).write.mode("append").parquet(f"{self.folder}/log")

    def repeated(self, lines: DataFrame) -> DataFrame:
        """The rows of ``lines`` whose line another document had first."""
        return lines.join(self.all(), ["first", "second"]).where(_place(lines) != F.col("owner")).drop("owner")


def _without(lines: Column, gone: Column) -> Column:
    """The array ``lines`` without the positions in the sorted array ``gone``.

    A byte for each line up to the last dropped one says whether it goes, so that no line is looked up in a list.
    """
    mark = lambda at, nth: F.concat(F.repeat(F.lit("-"), at - F.coalesce(F.get(gone, nth - 1), F.lit(-1)) - 1), F.lit("x"))
    marks = F.array_join(F.transform(gone, mark), "").cast("binary")
    return F.filter(lines, lambda _, at: F.substring(marks, at + 1, F.lit(1)) != F.lit(b"x"))


def drop_repeated_lines(docs: DataFrame, batches: int = 3, least: int = 10, runs: LineRuns | None = None) -> DataFrame:
    """Drop lines of ``docs`` (doc_id, text) that a document with a smaller id has too.

    Documents are taken in ``batches`` ranges of ascending ids, which are whole numbers or text.  Returns
    doc_id, text, n_lines and n_dropped.  Lines whose key is shorter than ``least`` always stay, as do
    repeats inside the document that owns the line.  Documents without an id come first, and texts that
    share an id come in a fixed order of their own.  Rows that share both id and text count as one document.

    With ``runs``, lines that documents of earlier calls own go too, and the runs take in the new ones.
    """
    lines = saved(lines_of(docs, least))
    runs, rank = runs or LineRuns(docs.sparkSession), _rank(lines)
    ends = lines.agg(F.percentile_approx(rank, [i / batches for i in range(1, batches)], 1_000)).first()[0] or []
    limits = [None, *sorted(set(ends)), None]
    for low, high in zip(limits, limits[1:]):
        part = lines if low is None else lines.where(rank > low)
        runs.add(part if high is None else part.where(F.coalesce(rank <= high, F.lit(low is None))))
    gone = runs.repeated(lines).groupBy(F.col("doc_id").alias("gone_id"), F.col("text_key").alias("gone_key"))
    gone = gone.agg(F.sort_array(F.collect_set("position")).alias("gone"))

    named = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), F.coalesce("text", F.lit("")).alias("text"))
    joined = named.join(gone, F.col("doc_id").eqNullSafe(F.col("gone_id")) & (F.col("text_key") == F.col("gone_key")), "left")
    kept = F.array_join(_without(F.split("text", "\n", -1), F.col("gone")), "\n")
    return joined.select(
        "doc_id", F.when(F.col("gone").isNull(), F.col("text")).otherwise(kept).alias("text"),
        (F.length("text") - F.length(F.translate("text", "\n", "")) + 1).cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def drop_lines_of_all_documents(spark: SparkSession, root: str) -> DataFrame:
    """Lines dropped from every document and the digest of what is left of its text."""
    found = drop_repeated_lines(read(spark, root, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
