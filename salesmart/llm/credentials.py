"""Detection of credentials in texts, linking parts that mean little alone.

Strict patterns find assignments to secret names, access keys and long
hexadecimal strings.  Other credentials come in parts: an identifier (an
access key or a named user or client), a secret (a long mixed string) and an
endpoint (a URL or a host with a port).  Each part is common in harmless text,
so it is reported only when a complementary part stands within ``SCOPE``
characters, counted from the end of the earlier part to the start of the later.
The parts of a text are linked by an interval join: parts are dealt to all
blocks of that length they reach into, joined on equal or neighbouring blocks,
and kept where the distance holds.

Everything runs as DataFrame expressions; texts are read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.spans import beside_known, count_kind, rank_of, scan, written
from salesmart.llm.tables import read_table

ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{24,}"
KINDS = ["assign", "access", "hex"]

SCOPE = 300
# Weak parts: what names an account, what looks random, and where it would be used.
NAMED = r"(?i:user|username|login|client_id|account_id|key_id)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9+/_.@-]{3,}"
RANDOM = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[^A-Z]{0,40}[A-Z])(?=[^a-z]{0,40}[a-z])[A-Za-z0-9+/_-]{20,}+"
# A host starts where a run of its characters starts, so that a long run is read once.
ENDPOINT = (r"[a-z][a-z0-9+]{1,9}://[^\x20\x09-\x0D\"'<>]+|"
            r"(?<![a-z0-9.-])[a-z0-9-]++(?:\.[a-z0-9-]++){1,6}+:[0-9]{2,5}")


# Pattern of each kind and a string or pattern without which a text has no match.
STRICT = {"assign": (ASSIGN, "[:=]"), "access": (ACCESS, "AKIA"), "hex": (HEX, "[0-9a-f]{24}")}
PARTS = {"identifier": (NAMED, "[:=]"), "secret": (RANDOM, "[0-9]"), "endpoint": (ENDPOINT, ":")}


def is_valid() -> Column:
    """Whether a match of a strict pattern is long enough."""
    return (F.when(F.col("kind") == "assign", F.length(F.regexp_extract("found", ASSIGN, 1)) >= 6)
            .when(F.col("kind") == "access", F.length("found") >= 20)
            .otherwise(F.col("kind") == "hex"))


def linked_parts(parts: DataFrame, scope: int = SCOPE) -> DataFrame:
    """The rows of (row, role, start, end) with at most ``scope`` characters between them and a part of another role.

    A part is dealt to every block it reaches into, so long parts are near to what
    stands before, within and after them, and looks for partners in these blocks
    and their neighbours.  The partners of a block are first gathered by role, so a
    block with many parts never forms pairs.
    """
    dealt = parts.withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / scope), F.floor(F.col("end") / scope))))
    partners = dealt.groupBy("row", "role", F.col("block").alias("at")).agg(
        F.collect_set(F.struct("start", "end")).alias("places"))
    partners = partners.select("row", F.col("role").alias("other"), "places", F.explode(F.array(
        F.col("at") - 1, F.col("at"), F.col("at") + 1)).alias("block"))
    near = F.exists("places", lambda p: (p["start"] - F.col("end") <= scope) & (F.col("start") - p["end"] <= scope))
    return (dealt.join(partners, ["row", "block"])
            .where((F.col("role") != F.col("other")) & near).select("row", "role", "start", "end").distinct())


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 scope: int = SCOPE) -> DataFrame:
    """Strict and linked spans per row: ``strict`` and ``spans`` list (start, rank, kind, end) in order.

    A row without spans has NULL lists.  NULL counts as an empty text; repeated rows are each
    searched; an empty table gives an empty result; other columns are ignored.
    """
    rows, matches = scan(docs, id_column, text_column, STRICT | PARTS)
    strict = matches.where(is_valid())
    span = F.struct("start", rank_of(KINDS + list(PARTS)).alias("rank"), "kind", "end")
    found = rows.join(strict.groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("strict")), "row", "left")
    # An access key names an account, too.
    parts = matches.where(F.col("kind").isin(*PARTS)).select("row", F.col("kind").alias("role"), "start", "end").unionByName(
        strict.where("kind = 'access'").select("row", F.lit("identifier").alias("role"), "start", "end"))
    # A part that touches a strict span is known already.
    added = (beside_known(linked_parts(parts, scope), strict).where("not touches").withColumnRenamed("role", "kind")
             .groupBy("row").agg(F.collect_set(span).alias("added")))
    return found.join(added, "row", "left").select("doc_id", "strict", F.array_sort(
        F.coalesce(F.concat("strict", "added"), "strict", "added")).alias("spans"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials found in every document of ``documents``."""
    found = find_secrets(read_table(spark, folder, "documents"))
    return found.select("doc_id", *[count_kind("strict", kind) for kind in KINDS],
                        F.sha2(written(F.col("strict")).cast("binary"), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))
