"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash.

Every text is read once and reduced to a narrow signature; texts never cross a shuffle.  The
signature lists the cheap keys first, so groups are refined from length to prefix hash to the
full SHA-256, and counts combine map-side: a text that a third of all rows share
reaches the shuffle as one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglift.llm.text import ROW_KEY, WHITE_SPACE, keep_rows, stored_rows, with_row_key
from loglift.plans.workspace import cut_lineage

#: From the cheapest key to the one that decides.
LEVELS = ["n_chars_normal", "prefix_hash", "text_sha256"]


def exact_duplicates(docs: DataFrame, prefix_chars: int = 256) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): which text group it is in and whether it stays.

    Texts are equal when they are identical after each run of ASCII white space became one space;
    NULL counts as empty.  The smallest ``doc_id`` of a group stays; NULL ids come last, and of
    repeated rows with that id the first stored one stays.  Returns ``row_key``, ``doc_id``,
    ``keep_id``, ``group_size``, ``kept``, ``text_sha256``; an empty table gives no rows.
    """
    normal = F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_SPACE, " ")
    signatures = cut_lineage(
        with_row_key(docs.select("doc_id", "text")).select(ROW_KEY, "doc_id", normal.alias("normal"))
        .select(ROW_KEY, "doc_id", F.length("normal").alias(LEVELS[0]),
                F.xxhash64(F.substring("normal", 1, prefix_chars)).alias(LEVELS[1]),
                F.sha2("normal", 256).alias(LEVELS[2])))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW_KEY)
    groups = (signatures.groupBy(*LEVELS)
              .agg(F.count(F.lit(1)).alias("group_size"), F.min(order).alias("first")))
    shared = groups.where("group_size > 1")
    return (signatures.join(shared, LEVELS, "left")
            .select(ROW_KEY, "doc_id", F.coalesce("first.doc_id", "doc_id").alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    F.coalesce(F.col(f"first.{ROW_KEY}") == F.col(ROW_KEY), F.lit(True)).alias("kept"),
                    "text_sha256"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts."""
    docs = stored_rows(docs)
    return keep_rows(docs, exact_duplicates(docs).where("kept"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Exact duplicates among all documents, to see what deduplication drops and what it keeps."""
    return exact_duplicates(spark.read.parquet(f"{root}/documents.parquet")).drop(ROW_KEY)


DOCUMENT_COPIES_SQL = r"""
WITH t AS (SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS h
           FROM documents)
SELECT doc_id, min(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       row_number() OVER (PARTITION BY h ORDER BY doc_id) = 1 AS kept, h AS text_sha256
FROM t WINDOW g AS (PARTITION BY h)
"""
