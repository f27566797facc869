"""Mix documents of several sources to target weights.

Each source gets a token budget.  A budget is filled with complete passes over the source
first; the rest is a weighted random sample without replacement after Efraimidis and
Spirakis: a document of weight ``w`` draws the key ``u ** (1 / w)`` with ``u`` uniform, the
source is sorted by descending key, and documents are taken while their running size stays
within the rest of the budget.  Keys are held as logarithms, so those of low weights stay apart.

A source may hold most of all rows, so no task sorts a whole source.  Keys are dealt into many
bins, none of which gets more than a small share of a source, whatever its weights; the running size of the bins finds the one bin of each source where its budget
ends, and only that bin is sorted row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import read, saved, small_side, text_key, word_count

SYMBOLS = "#$%&*|!~^_=+<>{}[]\\/@"


def text_quality(text: Column) -> Column:
    """Sampling weight from 0.05 to 1: the square of the share of characters that aren't symbols."""
    length = F.length(text)
    clean = F.length(F.translate(text, SYMBOLS, "")) / length
    return F.when(length > 0, F.greatest(F.lit(0.05), clean * clean)).otherwise(F.lit(0.05))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most_epochs: float) -> DataFrame:
    """Budget of each source from ``sizes`` (source, source_size), one row for each source.

    Sources in code-point order, NULL last, take ``weights`` in turn and share ``share`` of
    all sizes.  No budget exceeds ``most_epochs`` times its source; the excess goes to the
    other sources by weight until none exceeds it.  With sources in ascending order of
    ``cap / weight`` the capped ones come first, so running sums over the sources find the
    common level of the others.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(order) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    every = Window.partitionBy()
    ranked = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(most_epochs)))
    ranked = ranked.withColumn("ratio", F.col("cap") / F.col("weight"))
    rising = Window.orderBy("ratio", F.col("source").isNull(), "source")
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    onwards = rising.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.sum("source_size").over(every) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onwards)
    ranked = ranked.withColumn("level", level)
    uncapped = F.when(F.col("level") <= F.col("ratio"), F.struct("ratio", "level"))
    common = F.coalesce(F.min(uncapped).over(every)["level"], F.max("ratio").over(every))
    return ranked.select("source", "source_size", F.least(F.col("cap"), common * F.col("weight")).alias("target"))


def key_bin(draw: Column, bins: int) -> Column:
    """Bin of the logarithm of a key, the largest keys first."""
    return F.least(F.floor(F.log1p(-draw) / 8 * bins), F.lit(bins - 1))


def mix(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most_epochs: float = 2.0,
    quality: Column | None = None,
    bins: int = 65_536,
) -> tuple[DataFrame, DataFrame]:
    """Decide how often the mix takes each document of ``docs`` (doc_id, text, source).

    Returns ``(rows, plan)``: a row for each document with doc_id, text_key, source, size,
    source_size, target and copies, and a row for each source.  Documents are taken whole, so
    a source ends within half a document of its target.  Keys come from a hash of the row,
    so reruns agree.  Rows equal in doc_id and text share a key and are taken alike.  NULL
    texts have size 0; NULL sources form one source.  Without rows the result is empty.
    """
    text = F.col("text")
    quality = text_quality(text) if quality is None else quality
    uniform = (F.pmod(F.xxhash64(F.lit("mix"), "doc_id", text_key(text)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    rows = docs.select("doc_id", text_key(text).alias("text_key"), "source", word_count(text).alias("size"), (F.log(uniform) / quality).alias("draw"))
    rows = saved(rows).withColumn("bin", key_bin(F.col("draw"), bins))

    by_bin = saved(rows.groupBy("source", "bin").agg(F.sum("size").alias("bin_size")))
    targets = source_targets(by_bin.groupBy("source").agg(F.sum("bin_size").alias("source_size")), weights, share, most_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    plan = targets.withColumn("epochs", epochs).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    plan = saved(plan)

    p, b = small_side(plan).alias("p"), by_bin.alias("b")
    inside = Window.partitionBy("b.source").orderBy("b.bin")
    ends = (
        b.join(p, F.col("b.source").eqNullSafe(F.col("p.source")))
        .withColumn("before", F.sum("b.bin_size").over(inside) - F.col("b.bin_size"))
        .where((F.col("before") <= F.col("p.rest")) & (F.col("p.rest") < F.col("before") + F.col("b.bin_size")))
        .select("b.source", F.col("b.bin").alias("end_bin"), "before", "p.rest")
    )
    ends = saved(ends)
    r, e = rows.alias("r"), small_side(ends).alias("e")
    falling = Window.partitionBy("r.source").orderBy(F.desc("r.draw"), "r.doc_id", "r.text_key")
    cuts = (
        r.join(e, F.col("r.source").eqNullSafe(F.col("e.source")) & (F.col("r.bin") == F.col("e.end_bin")))
        .withColumn("middle", F.col("before") + F.sum("r.size").over(falling) - F.col("r.size") / 2)
        .where(F.col("middle") <= F.col("e.rest"))
        .groupBy("r.source")
        .agg(F.min("r.draw").alias("cut"))
    )
    cuts = saved(cuts)
    plan = plan.join(ends.select(F.col("source").alias("s1"), "end_bin"), F.col("source").eqNullSafe(F.col("s1")), "left")
    plan = plan.join(cuts.withColumnRenamed("source", "s2"), F.col("source").eqNullSafe(F.col("s2")), "left").drop("s1", "s2")
    plan = saved(plan)
    chosen = F.when(F.col("end_bin").isNull(), F.lit(False)).otherwise(
        (F.col("bin") < F.col("end_bin")) | ((F.col("bin") == F.col("end_bin")) & F.coalesce(F.col("draw") >= F.col("cut"), F.lit(False)))
    )
    small = small_side(plan.withColumnRenamed("source", "planned"))
    out = rows.join(small, F.col("source").eqNullSafe(F.col("planned")))
    copies = (F.col("epochs") + chosen.cast("int")).cast("int")
    return out.select("doc_id", "text_key", "source", "size", "source_size", "target", copies.alias("copies")), plan


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` as the mix takes them, each repeated as often as it is taken."""
    names = docs.columns
    rows, _ = mix(docs, **options)
    taken = rows.where("copies > 0").groupBy("doc_id", "text_key").agg(F.max("copies").alias("_copies"))
    taken = taken.select(F.col("doc_id").alias("_taken_id"), F.col("text_key").alias("_taken_key"), "_copies")
    packed = docs.select(
        F.col("doc_id").alias("_id"), text_key(F.col("text")).alias("_key"), F.struct(*[F.col(f"`{c}`") for c in names]).alias("_row")
    )
    found = packed.join(taken, F.col("_id").eqNullSafe(F.col("_taken_id")) & (F.col("_key") == F.col("_taken_key")))
    return found.select("_row", F.explode(F.sequence(F.lit(1), "_copies"))).select("_row.*")


def mix_all_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all documents takes from each, sources weighing 3, 1, 2 in turn."""
    rows, _ = mix(read(spark, root, "documents"))
    return rows.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
