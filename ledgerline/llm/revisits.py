"""Resolve not-modified revisits of a web archive to the responses they stand for.

A crawler that is told "not modified" keeps a revisit record without a body.  Each revisit is
joined to the latest earlier full response of the same canonical URL; the validators must agree,
and headers that a not-modified answer may update are merged into the stored ones.

A URL may hold a large share of all records.  Time is cut into spans: the latest response is found
inside each span, then carried from span to span, so no task sorts all records of a URL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import saved

#: Headers that describe the stored body or one connection; a not-modified answer can't change them.
KEPT_HEADERS = [
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive", "proxy-authenticate",
    "proxy-authorization", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade",
]


def canonical_url(url: Column) -> Column:
    """Scheme and host in lower case, without default port, fragment or an empty path's slash."""
    parts = F.regexp_replace(F.trim(url), "#.*$", "")
    head = F.lower(F.regexp_extract(parts, "^([A-Za-z][A-Za-z0-9+.-]*://[^/?]*)", 1))
    rest = F.substring(parts, F.length(head) + 1, F.length(parts))
    head = F.regexp_replace(F.regexp_replace(head, "^(http://.*):80$", "$1"), "^(https://.*):443$", "$1")
    return F.concat(head, F.when(rest == "/", "").otherwise(rest))


def _lower_keys(headers: Column) -> Column:
    """Header names in lower case; of names that then agree the last counts."""
    entries = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    named = F.transform(entries, lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    last = F.filter(named, lambda e, i: ~F.exists(F.slice(named, i + 2, F.size(named)), lambda x: x["key"] == e["key"]))
    return F.map_from_entries(last)


def _opaque(tag: Column) -> Column:
    return F.regexp_replace(F.trim(tag), "^W/", "")


def resolve_revisits(records: DataFrame, span: str = "day") -> DataFrame:
    """Each revisit of ``records`` with the response it stands for.

    ``records`` has record_id, url, fetched (timestamp), kind ("response" or "revisit") and headers
    (a map).  Returns record_id, response_id, outcome and headers.  Outcomes: ``resolved``;
    ``changed`` if a validator (ETag, else Last-Modified) differs, with no headers merged; ``no
    response`` if none is earlier, or the URL or time is NULL.  Where the two records share no
    validator, the latest response is taken.  Of responses at one time the largest id counts.
    Each row is a record of its own, also where record_id is NULL or repeated: every revisit row
    comes out once, and a response without an id resolves revisits with a NULL response_id.
    """
    rows = records.select(
        F.monotonically_increasing_id().alias("row"), "record_id", canonical_url(F.col("url")).alias("page"), "fetched", "kind", _lower_keys(F.col("headers")).alias("headers"), F.date_trunc(span, "fetched").alias("span")
    )
    rows = saved(rows)
    times = rows.select("row", "record_id", "page", "fetched", "kind", "span").where("page is not null and fetched is not null")
    response = F.when(F.col("kind") == "response", F.struct("fetched", "record_id", "row"))
    spans = times.groupBy("page", "span").agg(F.max(response).alias("last"))
    earlier = Window.partitionBy("page").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = saved(spans.select("page", "span", F.max("last").over(earlier).alias("carried")))
    seconds = times.withColumn("fetched_us", F.unix_micros("fetched"))
    inside = Window.partitionBy("page", "span").orderBy("fetched_us").rangeBetween(Window.unboundedPreceding, -1)
    near = seconds.withColumn("near", F.max(response).over(inside)).where("kind = 'revisit'")
    found = near.join(carried, ["page", "span"]).select("row", F.coalesce("near", "carried")["row"].alias("response_row"))

    revisits = rows.where("kind = 'revisit'").select("row", "record_id", F.col("headers").alias("new"))
    stored = rows.where("kind = 'response'").select(F.col("row").alias("response_row"), F.col("record_id").alias("response_id"), F.col("headers").alias("old"))
    joined = revisits.join(found, "row", "left").join(stored, "response_row", "left")
    pair = lambda name: (_opaque(F.col("new")[name]), _opaque(F.col("old")[name]))
    (tag, old_tag), (date, old_date) = pair("etag"), pair("last-modified")
    agrees = F.coalesce(tag == old_tag, date == old_date, F.lit(True))
    fresh = F.map_filter("new", lambda k, v: ~k.isin(KEPT_HEADERS))
    merged = F.map_concat(F.map_filter("old", lambda k, v: ~F.map_contains_key(fresh, k)), fresh)
    outcome = F.when(F.col("response_row").isNull(), "no response").when(agrees, "resolved").otherwise("changed")
    return joined.select("record_id", "response_id", outcome.alias("outcome"), F.when(outcome == "resolved", merged).alias("headers"))
