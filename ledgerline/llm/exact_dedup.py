"""Exact duplicates by deterministic block naming.

Each normalised text is cut into blocks of a fixed number of bytes.  Distinct blocks are
sorted and numbered, so a block becomes an integer name; then neighbouring names are paired
and distinct pairs numbered in turn, until one name is left for each document.  Texts of as
many blocks go through the same pairings, so two texts are equal exactly when their number of
blocks and their last names are equal: nothing rests on a hash being free of collisions.

Blocks sort by a 64-bit digest first and by content second.  A document can then look up its
names by digest alone, and contents are shuffled only once; where contents share a digest,
their order among them is looked up by content.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import WHITE_RUN, read, rows_kept, saved, text_key

NO_NAME = -1


def normalised(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; NULL is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_RUN, " ")


def _digest(block: Column) -> Column:
    return F.xxhash64(block)


def _blocks(data: Column, size: int) -> Column:
    """Blocks of ``size`` bytes; one empty block for empty data."""
    last = F.floor(F.greatest(F.octet_length(data) - 1, F.lit(0)) / size).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(data, i * size + 1, F.lit(size)))


def _exploded(docs: DataFrame, size: int, digest: Callable[[Column], Column], *keep: str) -> DataFrame:
    """A row for each block of each document: ``keep``, position, digest and block."""
    return docs.select(
        *keep, F.posexplode(F.flatten(F.transform(F.array(F.col("norm").cast("binary")), lambda d: _blocks(d, size)))).alias("position", "block")
    ).withColumn("digest", digest(F.col("block")))


def _numbered(distinct: DataFrame, *order: str) -> DataFrame:
    """Integer names for distinct rows, ascending in ``order`` inside each partition."""
    return saved(distinct.sortWithinPartitions(*order).withColumn("name", F.monotonically_increasing_id()))


def named_documents(docs: DataFrame, block_bytes: int = 16_384, digest: Callable[[Column], Column] = _digest) -> DataFrame:
    """``docs`` (doc_id, text) with an identity that equal texts and no others share.

    Returns doc_id, text_key, row, text_sha256, blocks and name; ``(blocks, name)`` is the
    identity.  NULL and empty texts are equal.  A repeated row gets a row of its own.
    """
    plain = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), normalised(F.col("text")).alias("norm"))
    contents = _exploded(plain, block_bytes, digest).groupBy("digest").agg(F.sort_array(F.collect_set("block")).alias("contents"))
    contents = contents.select("digest", F.when(F.size("contents") > 1, F.col("contents")).alias("clash"), F.explode(F.sequence(F.lit(1), F.size("contents"))).alias("nth"))
    names = _numbered(contents, "digest", "nth")

    heads = saved(
        plain.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            "text_key",
            F.sha2("norm", 256).alias("text_sha256"),
            F.flatten(F.transform(F.array(F.col("norm").cast("binary")), lambda d: F.transform(_blocks(d, block_bytes), digest))).alias("digests"),
        )
    )
    found = heads.select("row", F.size("digests").alias("blocks"), F.posexplode("digests").alias("position", "digest"))
    clashes = names.where("clash is not null")
    if clashes.isEmpty():
        level = found.join(names.select("digest", "name"), "digest").select("row", "blocks", "position", "name")
    else:
        spelled = _exploded(plain, block_bytes, digest, "doc_id", "text_key").join(clashes, "digest")
        spelled = spelled.where(F.element_at("clash", F.col("nth")) == F.col("block")).groupBy("doc_id", "text_key", "position").agg(F.min("name").alias("spelled"))
        keys = heads.select("row", F.struct("doc_id", "text_key").alias("key"))
        spelled = spelled.select(F.struct("doc_id", "text_key").alias("key"), F.col("position"), "spelled")
        spelled = keys.join(spelled, keys["key"].eqNullSafe(spelled["key"])).select("row", "position", "spelled")
        single = names.where("clash is null").select("digest", "name")
        level = found.join(single, "digest", "left").join(spelled, ["row", "position"], "left")
        level = level.select("row", "blocks", "position", F.coalesce("spelled", "name").alias("name"))

    level = saved(level.withColumn("left_over", F.col("blocks")))
    done = [level.where("left_over = 1")]
    level = level.where("left_over > 1")
    while not level.isEmpty():
        pairs = level.groupBy("row", "blocks", "left_over", F.floor(F.col("position") / 2).alias("position")).agg(
            F.max(F.when(F.col("position") % 2 == 0, F.col("name"))).alias("first"),
            F.coalesce(F.max(F.when(F.col("position") % 2 == 1, F.col("name"))), F.lit(NO_NAME)).alias("second"),
        )
        pairs = saved(pairs)
        names = _numbered(pairs.select("first", "second").distinct(), "first", "second")
        level = pairs.join(names, ["first", "second"]).select(
            "row", "blocks", F.col("position").cast("int").alias("position"), "name", F.ceil(F.col("left_over") / 2).cast("int").alias("left_over")
        )
        level = saved(level)
        done.append(level.where("left_over = 1"))
        level = level.where("left_over > 1")
    identity = done[0]
    for more in done[1:]:
        identity = identity.unionByName(more)
    return heads.drop("digests").join(identity.select("row", "blocks", "name"), "row")


def exact_groups(docs: DataFrame, **options) -> DataFrame:
    """Each document with the group of equal texts it belongs to.

    Returns doc_id, text_key, keep_id, group_size, kept and text_sha256.  The smallest doc_id
    of a group stays (NULL ids come last), and one row of it if that id is repeated.  Groups
    are summed and stored before they are joined back, so Spark can split the join of a large one.
    """
    named = saved(named_documents(docs, **options))
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row")
    groups = saved(named.groupBy("blocks", "name").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("group_size")))
    return named.join(groups, ["blocks", "name"]).select(
        "doc_id", "text_key", F.col("first.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256"
    )


def first_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text an earlier row has, all columns as they were."""
    return rows_kept(docs, exact_groups(docs).where("kept"))


def dedup_all_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group of equal texts, the row that stays and the text's digest, for every document."""
    return exact_groups(read(spark, root, "documents")).drop("text_key")
