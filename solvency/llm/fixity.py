"""Fixity audit of WARC archives: find damaged records by comparing hash trees.

Each archive has a tree.  Its leaves hold the digest and byte range of a record,
in order; each node above hashes the digests and ranges of up to ``FAN_OUT``
nodes below.  Two replicas are equal where their roots are, and only nodes under
a differing one are compared further down.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solvency import session

FAN_OUT = 16
ARCHIVE_PAGES = 1000
_NODE = ["archive", "node"]


def warc_records(pages: DataFrame, fetched_at: str) -> DataFrame:
    """``page_id`` and the WARC response record of each page, header and body.

    ``pages`` needs ``page_id``, ``url`` and ``html``; a null url or body is empty.
    """
    body = F.coalesce("html", F.lit(""))
    identity = F.md5(F.concat_ws(" ", F.col("page_id").cast("string"), "url"))
    uuid = F.regexp_replace(identity, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")
    http = F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n")
    payload = F.concat(http, body)
    return pages.select(
        F.col("page_id").cast("long"),
        F.concat(F.lit("WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"), uuid,
                 F.lit(">\r\nWARC-Date: "), F.lit(fetched_at), F.lit("\r\nWARC-Target-URI: "),
                 F.coalesce("url", F.lit("")),
                 F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
                 F.octet_length(payload).cast("string"), F.lit("\r\n\r\n"), payload,
                 F.lit("\r\n\r\n")).cast("binary").alias("record"))


def record_leaves(records: DataFrame) -> DataFrame:
    """Digest and place of each record: archive, node, first_byte, end_byte, digest, page_id.

    ``records`` needs ``page_id`` and ``record``.  An archive holds the pages of
    ``ARCHIVE_PAGES`` consecutive ids in their order; pages without id share one.
    Only digests and lengths are moved between tasks.
    """
    hashed = records.select(
        "page_id", F.sha2("record", 256).alias("digest"),
        F.coalesce(F.octet_length("record"), F.lit(0)).cast("long").alias("n_bytes"))
    order = Window.partitionBy("archive").orderBy("page_id", "digest")
    end = F.sum("n_bytes").over(order.rowsBetween(Window.unboundedPreceding, 0))
    return (hashed.withColumn("archive", F.coalesce(F.floor(F.col("page_id") / ARCHIVE_PAGES),
                                                    F.lit(-1)))
            .select("archive", (F.row_number().over(order) - 1).cast("long").alias("node"),
                    (end - F.col("n_bytes")).alias("first_byte"), end.alias("end_byte"),
                    F.coalesce("digest", F.lit("")).alias("digest"), "page_id"))


def tree_levels(leaves: DataFrame) -> list[DataFrame]:
    """The trees' levels from the leaves up to one root per archive."""
    level = session.materialize(leaves.select(*_NODE, "first_byte", "end_byte", "digest", "page_id"), "leaves")
    levels = [level]
    width = (level.agg(F.max("node")).first()[0] or 0) + 1
    while width > 1:
        children = F.array_sort(F.collect_list(F.struct("node", "first_byte", "end_byte", "digest")))
        level = (level.groupBy("archive", F.floor(F.col("node") / FAN_OUT).alias("node"))
                 .agg(F.min("first_byte").alias("first_byte"), F.max("end_byte").alias("end_byte"),
                      F.sha2(F.to_json(children), 256).alias("digest")))
        levels.append(level)
        width = -(-width // FAN_OUT)
    return levels


def damaged_records(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records that differ between two replicas, given the leaves of both.

    Returns ``archive``, ``node`` (place in the archive), the byte range in the
    original and ``fault``: ``changed``, ``moved`` (intact, but at another place, as
    after a lost record), ``missing`` (not in the replica) or ``extra`` (only there;
    with its place there and without byte range).  Records are paired by page_id,
    those that share one in their order.
    """
    ours, theirs = tree_levels(original), tree_levels(replica)
    while len(ours) < len(theirs):  # a lone root stands for itself further up
        ours.append(ours[-1])
    while len(theirs) < len(ours):
        theirs.append(theirs[-1])
    suspects = None
    for a, b in zip(reversed(ours), reversed(theirs)):
        if suspects is not None:
            parent = F.floor(F.col("node") / FAN_OUT).alias("node")
            a, b = (x.withColumn("parent", parent).join(
                suspects.withColumnRenamed("node", "parent"), ["archive", "parent"], "left_semi")
                for x in (a, b))
        content = [c for c in a.columns if c not in (*_NODE, "parent")]
        compared = (a.select(*_NODE, F.struct(*content).alias("ours"))
                    .join(b.select(*_NODE, F.struct(*content).alias("theirs")), _NODE, "full")
                    .where("not (ours <=> theirs)"))
        suspects = compared.select(*_NODE)
    compared = session.materialize(compared, "differing_leaves")
    a, b = (compared.where(F.col(side).isNotNull()).select(*_NODE, f"{side}.*") for side in ("ours", "theirs"))
    moved, a, b = _paired(a, b, ["archive", "page_id", "digest"])
    changed, a, b = _paired(a, b, ["archive", "page_id"])
    nowhere = F.lit(None).cast("long")
    found = [(moved, "moved"), (changed, "changed"), (a, "missing"),
             (b.withColumns({"first_byte": nowhere, "end_byte": nowhere}), "extra")]
    return reduce(DataFrame.union, [rows.select(*_NODE, "first_byte", "end_byte", F.lit(fault).alias("fault"))
                                    for rows, fault in found])


def _paired(ours: DataFrame, theirs: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Our leaves that have a partner with equal ``keys``, and the leaves of both sides that have none."""
    turn = F.row_number().over(Window.partitionBy(*keys).orderBy("node"))
    a, b = (x.withColumn("turn", turn) for x in (ours, theirs))

    def among(x: DataFrame, y: DataFrame, how: str) -> DataFrame:
        other = y.select(*[F.col(k).alias(f"other_{k}") for k in (*keys, "turn")])
        same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"other_{k}")) for k in (*keys, "turn")])
        return x.join(other, same, how).drop("turn")

    return among(a, b, "left_semi"), among(a, b, "left_anti"), among(b, a, "left_anti")
