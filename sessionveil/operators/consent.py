"""Identify visitors who have withdrawn analytics consent and flag their rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, pmod, struct

from sessionveil.operators.silver import flatten_documents
from sessionveil.sources.tables import cross_join_domains
from sessionveil.storage import checkpoint

MAX_BROADCAST_BYTES = 64 * 2**20
SALTS = 256
# Per-row hash table overhead, excluding the key.
_ROW_BYTES = 48


def withdrawn_visitors(documents: DataFrame) -> DataFrame:
    """Return visitors whose latest ``consent`` is an analytics opt-out. Ties resolve to opt-out."""
    latest_consent = F.max(
        struct("modified_at", (~col("consent")).alias("against"))
    ).alias("latest")
    consent_records = documents.filter("visitor_id IS NOT NULL AND consent IS NOT NULL")
    withdrawn = (
        consent_records.groupBy("visitor_id")
        .agg(latest_consent)
        .filter("latest.against")
    )
    return checkpoint(withdrawn.select("visitor_id"))


def withdrawn_visitors_from_files(files: DataFrame) -> DataFrame:
    """Return visitors who have withdrawn consent according to the given Bronze files."""
    documents = flatten_documents(files, ["visitor_id", "consent"])
    return withdrawn_visitors(documents.filter("reason IS NULL"))


def with_withdrawn_flag(df: DataFrame, visitors: DataFrame) -> DataFrame:
    """Add ``withdrawn``: whether a row's ``visitor_id`` is in ``visitors``, which must be distinct.

    The lookup table is broadcast if its measured size is small enough. Otherwise it is replicated
    for a salted join, so that shared or null ids do not skew a single task.
    """
    lookup = visitors.select("visitor_id", lit(True).alias("withdrawn"))
    lookup_bytes = (
        visitors.agg(F.sum(octet_length("visitor_id") + _ROW_BYTES)).first()[0] or 0
    )
    if lookup_bytes <= MAX_BROADCAST_BYTES:
        joined = df.join(broadcast(lookup), "visitor_id", "left")
    else:
        salted = df.withColumn("_salt", pmod(F.hash(*df.columns), lit(SALTS)))
        replicated_lookup = cross_join_domains(lookup, _salt=range(SALTS)).hint("merge")
        joined = salted.join(replicated_lookup, ["visitor_id", "_salt"], "left")
    return joined.select(*df.columns, col("withdrawn").isNotNull().alias("withdrawn"))
