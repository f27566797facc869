"""A Merkle manifest of a dataset: one root digest, and a proof for every document.

Each document is a leaf.  The leaves of a source, and then the roots of all sources, are hashed in
runs of ``FAN_OUT`` until one digest is left.  Every run is stored as a row that names its parent,
so a recursive query can climb from any document to the root with nothing but the digests beside
its path.  A changed document leads to another root.

The documents of one run share all digests above it.  They climb together, each with a digest of
its own, so the shared part of their proofs is held and moved once.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import lower_ascii, read, saved
from ledgerline.operators.ordering import global_positions

FAN_OUT = 16
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

#: ``starts`` has a row for each run of documents, ``nodes`` one for each run above them.
CLIMB_SQL = """
with recursive climb as (
  select run, parent, nth, folded, '' as siblings, subroot, root from {starts}
  union all
  select run, parent, nth, transform(folded, d -> sha2(concat(before, d, after), 256)), concat(siblings, before, after), subroot, root
  from (
    select c.run, n.parent, n.nth, c.folded, c.siblings, coalesce(c.subroot, n.subroot) as subroot, n.digest as root,
           array_join(slice(n.children, 1, c.nth), '') as before, array_join(slice(n.children, c.nth + 2, {fan_out}), '') as after
    from climb c join {nodes} n on n.node = c.parent
  )
)
select run, folded, siblings, subroot, root from climb where parent is null
"""


def leaf_digest(**changed: Column) -> Column:
    """SHA-256 of a document's fields, each with its length; ``changed`` replaces fields by other values."""
    values = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def _node(tree: Column | str, level: int, place: Column) -> Column:
    return F.concat_ws("/", tree, F.lit(level), F.floor(place / FAN_OUT))


def _linked(rows: DataFrame, level: int) -> DataFrame:
    """``rows`` of a level with their ``parent`` and their place ``nth`` in its run.

    ``size`` is the number of nodes that the row's tree has on this level; where it is 1, the row is
    the root of its tree and hangs at ``place_above`` in the tree of all sources, if there is one.
    """
    inner, top = F.col("size") > 1, F.col("place_above").isNotNull()
    parent = F.when(inner, _node("tree", level + 1, F.col("place"))).when(top, _node(F.lit("all"), 1, F.col("place_above")))
    nth = (F.when(inner, F.col("place")).otherwise(F.col("place_above")) % FAN_OUT).cast("int")
    return rows.withColumns({"parent": parent, "nth": nth})


def _level(below: DataFrame, level: int, *carried: str) -> DataFrame:
    """The runs of the nodes ``below`` (tree, size, place_above, place, digest), stored with their links."""
    run = F.floor(F.col("place") / FAN_OUT).alias("run_place")
    nodes = F.sort_array(F.collect_list(F.struct("place", "digest", *carried)))
    runs = below.groupBy("tree", "size", "place_above", run).agg(nodes.alias("members")).select(
        "tree", F.ceil(F.col("size") / FAN_OUT).alias("size"), "place_above", F.col("run_place").alias("place"), "members",
        _node("tree", level, F.col("run_place") * FAN_OUT).alias("node"), F.col("members.digest").alias("children"),
        F.sha2(F.array_join("members.digest", ""), 256).alias("digest"),
    )
    return saved(_linked(runs, level))


def _levels(below: DataFrame, first: int, most: int) -> tuple[list[DataFrame], DataFrame]:
    """All levels from ``first`` up, for trees of at most ``most`` nodes below it, and the roots among them."""
    found, tops = [], below.where("size = 1")
    while most > 1:
        below = _level(below.where("size > 1"), first)
        found.append(below)
        tops = tops.unionByName(below.where("size = 1").select(*tops.columns))
        first, most = first + 1, -(-most // FAN_OUT)
    return found, tops


@contextmanager
def _any_number_of_rows(spark: SparkSession) -> Iterator[None]:
    """Lift Spark's limit on the rows of a recursive query: this one ends at the root in any case."""
    before = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, "-1")
    try:
        yield
    finally:
        spark.conf.set(ROW_LIMIT, before)


def prove(docs: DataFrame, **received: Column) -> DataFrame:
    """Check every row of ``docs`` against the root digest of them all.

    ``received`` gives fields as they came back from elsewhere, as columns over ``docs``; a proof
    starts from them.  Returns doc_id, source, leaf, subroot (that of the source), root, proof_sha256
    (digest of all digests beside the path), folded_root (what the received row leads to) and
    verified.  NULL and empty fields differ.  NULL sources form one source, which comes first, and
    so do NULL ids within a source.  Repeated rows are leaves of their own, next to each other.
    Without rows the result is empty.
    """
    spark = docs.sparkSession
    leaves = saved(docs.select("doc_id", "source", leaf_digest().alias("digest"), leaf_digest(**received).alias("received")))
    first = lambda *names: [F.col(n).asc_nulls_first() for n in names]
    placed = saved(global_positions(leaves, first("source", "doc_id", "digest", "received")))
    sources = placed.groupBy("source").agg(F.min("position").alias("start"), F.count(F.lit(1)).alias("size"))
    sources = saved(global_positions(sources, first("source"), "nth_source", total_col="n_sources"))
    n_sources, most = sources.agg(F.count(F.lit(1)), F.max("size")).first()
    if not n_sources:
        return spark.createDataFrame([], _result_schema(docs))

    above = F.when(F.col("n_sources") > 1, F.col("nth_source") - 1)
    s = sources.select(F.col("source").alias("known"), "start", "size", F.col("nth_source").cast("string").alias("tree"), above.alias("place_above"))
    below = placed.join(s, F.col("source").eqNullSafe(F.col("known"))).withColumn("place", F.col("position") - F.col("start"))
    runs = _level(below.where("size > 1"), 1, "doc_id", "source", "received")
    lone = _linked(below.where("size = 1"), 0).withColumn("node", _node("tree", 0, F.col("place")))
    lone = lone.withColumn("members", F.array(F.struct("place", "digest", "doc_id", "source", "received")))

    upper, roots = _levels(runs.select("tree", "size", "place_above", "place", "digest"), 2, -(-most // FAN_OUT))
    roots = roots.unionByName(lone.select(*roots.columns))
    forest, _ = _levels(roots.select(F.lit("all").alias("tree"), F.lit(n_sources).alias("size"), F.lit(None).cast("long").alias("place_above"), F.col("place_above").alias("place"), "digest"), 1, n_sources)
    columns = ["node", "parent", "nth", "digest", "children"]
    nodes = spark.createDataFrame([], "node string, parent string, nth int, digest string, children array<string>, subroot string")
    for level in upper:
        nodes = nodes.unionByName(level.select(*columns, F.when(F.col("size") == 1, F.col("digest")).alias("subroot")))
    for level in forest:
        nodes = nodes.unionByName(level.select(*columns, F.lit(None).cast("string").alias("subroot")))

    beside = lambda i: F.concat(F.slice("members.digest", F.lit(1), i), F.slice("members.digest", i + 2, F.lit(FAN_OUT)))
    fold = lambda m, i: F.sha2(
        F.concat(F.array_join(F.slice("members.digest", F.lit(1), i), ""), m["received"], F.array_join(F.slice("members.digest", i + 2, F.lit(FAN_OUT)), "")), 256
    )
    top = F.when(F.col("size") == 1, F.col("digest")).alias("subroot")
    start = lambda rows, folded: rows.select(F.col("node").alias("run"), "parent", "nth", folded.alias("folded"), top, F.col("digest").alias("root"))
    starts = start(runs, F.transform("members", fold)).unionByName(start(lone, F.col("members.received")))
    with _any_number_of_rows(spark):
        climbed = saved(spark.sql(CLIMB_SQL, starts=starts, nodes=nodes, fan_out=FAN_OUT))

    members = runs.select("node", "members").unionByName(lone.select("node", "members"))
    each = F.transform("members", lambda m, i: F.struct(m["doc_id"].alias("doc_id"), m["source"].alias("source"), m["digest"].alias("leaf"), F.array_join(beside(i), "").alias("own"), F.element_at("folded", i + 1).alias("folded_root")))
    found = members.join(climbed, F.col("node") == F.col("run")).select("siblings", "subroot", "root", F.inline(each))
    return found.select(
        "doc_id", "source", "leaf", "subroot", "root", F.sha2(F.concat("own", "siblings"), 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )


def _result_schema(docs: DataFrame) -> str:
    kinds = dict(docs.dtypes)
    return f"doc_id {kinds['doc_id']}, source {kinds['source']}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def prove_all_documents(spark: SparkSession, root: str) -> DataFrame:
    """Find the documents whose text was lower-cased on its way, one in five by a hash of the id."""
    changed = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    text = F.when(changed, lower_ascii(F.col("text"))).otherwise(F.col("text"))
    return prove(read(spark, root, "documents"), text=text).drop("source")
