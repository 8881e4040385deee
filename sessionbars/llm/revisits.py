"""Fill in web archive records that only say "not modified".

Such a revisit record has no body.  It stands for the latest earlier full
response for the same address, if the validators of both agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Headers that a "not modified" answer may renew; all others come from the full response.
RENEWED = ("age", "cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")


def canonical_url(url: F.Column) -> F.Column:
    """Scheme and host in lower case, without default port, fragment, ``www.`` or last slash, parameters in order; http and https are one."""
    bare = F.regexp_replace(F.trim(url), "#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?]*)", 1)), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?]*([^?]*)", 1), "/+$", "")
    query = F.array_join(F.array_sort(F.filter(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&"), lambda p: p != "")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row for each revisit: (record_id, url, captured_at, outcome, source_id, headers, body).

    ``records`` has record_id, url, captured_at, kind (``response`` or
    ``revisit``), headers (a map with names in lower case) and body.  Outcomes:
    ``resolved``; ``changed`` if ETags, or else modification dates, differ;
    ``unchecked`` if neither is in both records, which is resolved all the same;
    ``missing`` if there is no earlier response.  Without a source, body is null
    and the headers are the revisit's own.  At equal times the larger record_id
    is later, and a response comes before a revisit.  Records without url or
    time can't be joined: as revisits they are ``missing``.

    An address with very many records is handled day by day: the last response
    of each earlier day is carried forward, so no task needs all its records.
    Bodies are joined on at the end, by record.
    """
    headers = F.coalesce("headers", F.expr("cast(map() as map<string,string>)"))
    small = records.select("record_id", "url", "captured_at", "kind", headers.alias("headers"), F.coalesce(canonical_url(F.col("url")), F.lit("")).alias("_key"), F.to_date("captured_at").alias("_day")).filter("kind in ('response', 'revisit')").dropDuplicates(["record_id"])
    joinable = (F.col("_key") != "") & F.col("captured_at").isNotNull()
    response = F.when((F.col("kind") == "response") & joinable, F.struct("captured_at", F.col("record_id").alias("id"), F.col("headers")["etag"].alias("etag"), F.col("headers")["last-modified"].alias("modified")))
    marked = small.withColumn("_response", response)
    days = marked.filter("_response is not null").groupBy("_key", "_day").agg(F.max("_response").alias("_last"))
    seen = marked.select("_key", "_day").filter("_day is not null").distinct().join(days, ["_key", "_day"], "left")
    earlier_days = Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = seen.select("_key", "_day", F.last("_last", ignorenulls=True).over(earlier_days).alias("_carried"))
    today = Window.partitionBy("_key", "_day").orderBy("captured_at", "kind", "record_id").rowsBetween(Window.unboundedPreceding, -1)
    found = marked.withColumn("_same_day", F.last("_response", ignorenulls=True).over(today)).filter("kind = 'revisit'").join(carried, ["_key", "_day"], "left")
    found = found.withColumn("_source", F.when(joinable, F.coalesce("_same_day", "_carried")))
    tag = lambda c: F.regexp_replace(c, "^W/", "")
    own, source = F.col("headers"), F.col("_source")
    same = F.coalesce(tag(own["etag"]) == tag(source["etag"]), own["last-modified"] == source["modified"])
    outcome = F.when(source.isNull(), "missing").when(same.isNull(), "unchecked").when(same, "resolved").otherwise("changed")
    judged = found.withColumn("outcome", outcome).withColumn("source_id", F.when(F.col("outcome").isin("resolved", "unchecked"), source["id"]))
    full = records.filter("kind = 'response'").dropDuplicates(["record_id"]).select(F.col("record_id").alias("source_id"), headers.alias("_full"), "body")
    renewed = F.map_filter("headers", lambda k, _: k.isin(*RENEWED))
    merged = F.map_concat(F.map_filter("_full", lambda k, _: ~F.array_contains(F.map_keys(renewed), k)), renewed)
    return judged.join(full, "source_id", "left").select("record_id", "url", "captured_at", "outcome", "source_id", F.when(F.col("_full").isNull(), F.col("headers")).otherwise(merged).alias("headers"), "body")
