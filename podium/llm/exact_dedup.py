"""Exact duplicates of whole texts, found with an index of digests that lasts.

The index is a table with one row for each text taken in so far: its digest and
the id of the row that stays. It is bucketed and sorted by digest, so a new
delivery meets it in a merge join without shuffling what is already there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.storage import stored


def text_digest(text: Column) -> Column:
    """SHA-256 of the text in UTF-8 with each run of white space as one space;
    null counts as empty."""
    plain = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return F.unhex(F.sha2(plain.cast("binary"), 256))


class DigestIndex:
    """The table of known digests, made where there is none yet.

    ``table`` is a name in the session's catalog and ``path`` the folder of its
    files. Where the catalog forgets tables between sessions, the same name,
    folder and number of buckets open the index again.
    """

    def __init__(self, spark: SparkSession, table: str, path: str, buckets: int = 64):
        self.spark, self.table, self.buckets = spark, table, buckets
        folder = path.replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{folder}'"
        )

    def known(self) -> DataFrame:
        """digest and keep_id of every text taken in so far."""
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def add(self, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
        """Take in a delivery and say of each row whether it stays.

        Returns doc_id, keep_id (the row that stays for this text), group_size
        (rows of this delivery with the text), kept and digest for every row. Of
        equal texts in a delivery the smallest id stays, a null id last; of rows
        that are equal in both, one. Texts known from earlier deliveries are
        dropped, but for the very row that stayed then: so a delivery that is
        taken in again, after a failure say, gets the same answer. Other columns
        are ignored; no rows give no rows.
        """
        rows = stored(
            documents.select(
                F.col(id_column).cast("long").alias("doc_id"),
                text_digest(F.col(text_column)).alias("digest"),
                F.monotonically_increasing_id().alias("row"),
            ),
            "digests",
        )
        first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
        texts = stored(rows.groupBy("digest").agg(first.alias("first"), F.count("*").alias("group_size")), "texts")
        delivered = texts.repartition(self.buckets, "digest")
        new = delivered.join(self.known().hint("merge"), "digest", "left_anti")
        new.select("digest", F.col("first.doc_id").alias("keep_id")).write.insertInto(self.table)
        stays = stored(delivered.join(self.known().hint("merge"), "digest"), "kept")
        same_row = (F.col("row") == F.col("first.row")) & F.col("doc_id").eqNullSafe(F.col("keep_id"))
        return rows.join(stays, "digest").select("doc_id", "keep_id", "group_size", same_row.alias("kept"), "digest")
