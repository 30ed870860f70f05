"""Block and allow lists applied to web captures as of the time of each fetch.

A list is a log of dated changes: from a moment on, an entry blocks, allows,
or no longer holds.  The changes of an entry become intervals of validity.
Every capture is then joined with the entries that cover its URL and were
valid when it was fetched, so later changes never rewrite earlier decisions.

An entry names a domain, or a domain with the beginning of a path
(``example.org/ads/top``).  It covers the domain's subdomains, and every path
that goes on from there in whole segments.  The longest entry decides; of two
equally long ones, the one that blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOST = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
PATH = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*/([^?#]*)"
LONGEST_HOST = 253  # characters that a DNS name may have


def intervals(changes: DataFrame) -> DataFrame:
    """(entry, action, since, until) from ``changes(entry, action, changed_at)``.

    Each change holds until the next one of its entry, the last one for good
    (``until`` is NULL).  The actions are ``block``, ``allow`` and anything
    else, which ends an interval.  Of several changes at one moment, a block
    wins over an allow, and both over an end.  Rows with a NULL entry or moment
    are ignored.
    """
    rank = F.when(F.col("action") == "block", 2).when(F.col("action") == "allow", 1).otherwise(0)
    known = changes.where("entry IS NOT NULL AND changed_at IS NOT NULL")
    known = known.groupBy(F.rtrim(F.lower("entry"), F.lit("/")).alias("entry"), F.col("changed_at").alias("since")).agg(F.max(rank).alias("rank"))
    until = F.lead("since").over(Window.partitionBy("entry").orderBy("since"))
    action = F.when(F.col("rank") == 2, "block").otherwise("allow")
    return known.withColumn("until", until).where("rank > 0").select("entry", action.alias("action"), "since", "until")


def segments(path: Column, most: int) -> Column:
    """The first ``most`` segments of a URL's path, joined by slashes."""
    return F.array_join(F.slice(F.array_remove(F.split(F.lower(path), "/"), ""), 1, most), "/")


def _covering_entries(host: Column, path: Column) -> Column:
    """The names under which a list may cover a URL: its host and every parent domain, each with every beginning of the path."""
    labels, parts = F.split(host, r"\."), F.array_remove(F.split(path, "/"), "")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    depths = F.sequence(F.lit(0), F.size(parts))
    return F.flatten(F.transform(domains, lambda d: F.transform(depths, lambda n: F.array_join(F.concat(F.array(d), F.slice(parts, F.lit(1), n)), "/"))))


def apply_lists(captures: DataFrame, changes: DataFrame, url_col: str = "url", time_col: str = "fetched_at") -> DataFrame:
    """``captures`` with ``blocked``, and the deciding ``entry`` and ``since`` (NULL if none covers it).

    URLs without a host, hosts longer than DNS allows and captures without a
    fetch time are covered by no entry.  Columns of ``captures`` with these
    names are replaced.
    """
    captures = captures.drop("blocked", "entry", "since")
    valid_entries = intervals(changes)
    # No entry reaches deeper into a path than this, so what lies below need not be told apart.
    deepest = valid_entries.agg(F.max(F.size(F.split("entry", "/")))).first()[0] or 1
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), HOST, 1))
    placed = captures.withColumns({
        "_host": F.when(F.length(host) <= LONGEST_HOST, host).otherwise(""),
        "_path": segments(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), PATH, 1), deepest - 1),
        "_at": F.col(time_col),
    })
    # Captures of one place and moment are judged once, which also thins out a host that holds most of them.
    places = placed.where("_host != '' AND _at IS NOT NULL").select("_host", "_path", "_at").distinct()
    named = places.withColumn("entry", F.explode(_covering_entries(F.col("_host"), F.col("_path"))))
    valid = (F.col("_at") >= F.col("since")) & (F.col("until").isNull() | (F.col("_at") < F.col("until")))
    active = named.join(valid_entries, "entry").where(valid)
    order = F.struct(F.length("entry").alias("length"), (F.col("action") == "block").alias("blocked"), "entry", "since")
    decided = active.groupBy("_host", "_path", "_at").agg(F.max(order).alias("_decision"))
    judged = placed.join(decided, ["_host", "_path", "_at"], "left")
    return judged.select(
        *[captures[c] for c in captures.columns],
        F.coalesce("_decision.blocked", F.lit(False)).alias("blocked"), F.col("_decision.entry").alias("entry"), F.col("_decision.since").alias("since"),
    )
