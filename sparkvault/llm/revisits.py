"""Full records for web captures that a server answered with "not modified"."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkvault.session import materialize

#: Headers that a "not modified" answer may bring up to date.
UPDATABLE = ("age", "cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")

#: Answers with a page's whole body: a "not modified" answer confirms these, never an error or a redirect.
CONFIRMABLE = (200, 203)


def canonical_url(url: Column) -> Column:
    """One spelling per page: no scheme, user, ``www.``, default port, fragment or last slash; sorted parameters."""
    rest = F.regexp_replace(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?|#.*$", "")
    host = F.lower(F.regexp_extract(rest, r"^[^/?]*", 0))
    host = F.regexp_replace(host, r"^www\d*\.|\.?(:80|:443)?$", "")
    path = F.regexp_replace(F.regexp_extract(rest, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.array_join(F.array_sort(F.split(F.regexp_extract(rest, r"\?(.*)$", 1), "&")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _header(headers: str, name: str) -> Column:
    """A header's value whatever the case of its name (the first, should several spellings occur)."""
    entry = F.filter(F.map_entries(headers), lambda e: F.lower(e["key"]) == name)
    return F.get(entry, 0)["value"]


def _merged(old: str, new: str) -> Column:
    """``old`` with the permitted headers that ``new`` has; names in lower case."""
    fresh = F.filter(F.map_entries(new), lambda e: F.lower(e["key"]).isin(*UPDATABLE))
    names = F.transform(fresh, lambda e: F.lower(e["key"]))
    kept = F.filter(F.map_entries(old), lambda e: ~F.array_contains(names, F.lower(e["key"])))
    entries = F.transform(F.concat(kept, fresh), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    # Spellings of one name would clash as map keys: the first stays.
    first = F.filter(entries, lambda e, i: F.array_position(F.transform(entries, lambda x: x["key"]), e["key"]) == i + 1)
    return F.map_from_entries(first)


def latest_responses(records: DataFrame) -> DataFrame:
    """(record_id, response_id): the latest full response before each revisit of its URL.

    An as-of join by carrying the last response forward in (URL, time) order.
    Rows are range-partitioned in that order, so a URL with a large share of
    all captures spans many tasks; each partition's first rows take over
    what the ones before it ended with.
    """
    response = F.when(~F.col("is_revisit"), F.struct("record_id"))
    # Rows of one URL and time stay together, so what is carried over is always earlier.
    ordered = materialize(records.select("url", "time", "record_id", "is_revisit").repartitionByRange("url", "time")
                          .withColumn("part", F.spark_partition_id()), "captures")
    ends = ordered.groupBy("part", "url").agg(F.max_by(response, F.when(~F.col("is_revisit"), F.struct("time", "record_id"))).alias("last"))
    earlier = Window.partitionBy("url").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(F.col("part").alias("_part"), F.col("url").alias("_url"), F.last("last", True).over(earlier).alias("carried"))
    before = Window.partitionBy("part", "url").orderBy(F.unix_micros(F.col("time").cast("timestamp"))).rangeBetween(Window.unboundedPreceding, -1)
    return (ordered.join(carried, (F.col("part") == F.col("_part")) & (F.col("url") == F.col("_url")))
            .withColumn("found", F.coalesce(F.last(response, True).over(before), "carried"))
            .where("is_revisit").select("record_id", F.col("found.record_id").alias("response_id")))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Give every revisit the body and current headers of the response it confirms.

    ``records`` has record_id, url, time, status, headers
    (map of strings) and body; status 304 marks a revisit.  Each revisit
    takes the latest earlier full response (``CONFIRMABLE``) of the same
    canonical URL, if the validators agree: equal entity tags, or without them
    equal modification times.  Errors and redirects in between are passed over.
    Returns record_id, url (canonical), time, status, headers, body,
    response_id and outcome: 'response' for all records but revisits, else
    'resolved', 'no_response', 'no_validator' or 'changed'; only resolved
    revisits get a body.  Rows with a NULL URL or time have no earlier response;
    a NULL status counts as a full response.  Repeated rows come back as often as
    they are there.
    """
    rows = records.select("record_id", canonical_url(F.col("url")).alias("url"), "time", "status", "headers", "body",
                          F.coalesce(F.col("status") == 304, F.lit(False)).alias("is_revisit"))
    confirmable = F.coalesce(F.col("status").isin(*CONFIRMABLE), F.lit(True))
    found = latest_responses(rows.where("url is not null and time is not null").where(F.col("is_revisit") | confirmable))
    old = rows.where(confirmable).select(F.col("record_id").alias("response_id"), F.col("headers").alias("old"), F.col("body").alias("old_body"))
    # Only revisits are joined; other records and their bodies stay where they are.
    # A capture that is there twice is one record: its answer is found once and given to both rows.
    both = (rows.where("is_revisit").join(found.dropDuplicates(["record_id"]), "record_id", "left")
            .join(old.dropDuplicates(["response_id"]), "response_id", "left"))
    tag = lambda headers: F.regexp_replace(_header(headers, "etag"), "^W/", "")
    same_tag = tag("headers") == tag("old")
    same_time = _header("headers", "last-modified") == _header("old", "last-modified")
    outcome = (F.when(F.col("response_id").isNull(), "no_response")
               .when(F.coalesce(same_tag, same_time), "resolved")
               .when(F.coalesce(same_tag, same_time).isNull(), "no_validator").otherwise("changed"))
    done = F.col("outcome") == "resolved"
    resolved = (both.withColumn("outcome", outcome)
                .select("record_id", "url", "time", F.when(done, 200).otherwise(F.col("status")).alias("status"),
                        F.when(done, _merged("old", "headers")).otherwise(F.col("headers")).alias("headers"),
                        F.when(done, F.col("old_body")).otherwise(F.col("body")).alias("body"), "response_id", "outcome"))
    full = rows.where(~F.col("is_revisit")).drop("is_revisit")
    return full.withColumn("response_id", F.lit(None).cast(resolved.schema["response_id"].dataType)).withColumn(
        "outcome", F.lit("response")).unionByName(resolved)
