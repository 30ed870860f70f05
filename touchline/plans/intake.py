"""Taking in a delivery whose rows are not all good.

Accepted rows are written as typed sources of a new version and rows set
aside beside them, each with its reason, so that somebody can mend and
resend them.  The star is then built from the accepted rows alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.quarantine import ACCEPTED, RAW_REFERENCES, route_rows
from touchline.plans.publish import StoredSources, write_table
from touchline.plans.storage import VersionedStore, new_version
from touchline.sources.readers import Sources


def quarantine_bad_rows(sources: Sources, store: VersionedStore) -> tuple[str, DataFrame]:
    """Write accepted and set-aside rows as a new version; returns it and the counts.

    Accepted rows are under ``sources/<table>``, unchanged.  The others are
    under ``quarantined/<table>`` with ``reason`` and ``rows``, the number of
    equal rows that one stands for.  The counts, one row per table and
    status, come from the written tables and add up to the rows read.
    """
    version, report = new_version(), None
    lookups = [sources.raw(n) for n in ("fixtures", "teams", "venues", "players")]
    for name, refs in RAW_REFERENCES.items():
        raw = sources.raw(name)
        routed = write_table(sources.spark, route_rows(raw, refs, *lookups), f"routed-{name}")
        accepted = F.col("status") == ACCEPTED
        store.write(version, f"sources/{name}", routed.where(accepted).select(*raw.columns))
        store.write(version, f"quarantined/{name}", routed.where(~accepted).withColumnRenamed("status", "reason"))
        good = store.read(f"sources/{name}", version).select(F.lit(ACCEPTED).alias("status"), F.lit(1).alias("rows"))
        bad = store.read(f"quarantined/{name}", version).select(F.col("reason").alias("status"), "rows")
        counts = good.unionByName(bad).groupBy("status").agg(F.sum("rows").alias("rows"))
        part = counts.select(F.lit(name).alias("table_name"), "status", "rows")
        report = part if report is None else report.unionByName(part)
    store.commit(version, [f"{kind}/{name}" for kind in ("sources", "quarantined") for name in RAW_REFERENCES])
    return version, report


def accepted_sources(sources: Sources, store: VersionedStore, version: str) -> Sources:
    """Sources whose split tables hold only the accepted rows of ``version``; all others are as delivered."""
    stored = StoredSources(sources.spark, store, version)
    return sources.with_tables({name: stored.raw(name) for name in RAW_REFERENCES})
