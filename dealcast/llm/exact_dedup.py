"""Incremental exact deduplication against a persistent index of previously ingested texts."""

import contextlib
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    equal_null,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    struct,
    translate,
    unhex,
    when,
)

from dealcast.llm.corpus import (
    WHITE_SPACE,
    keep_documents,
    document_sort_order,
    materialize,
    text_key,
    text_or_empty,
)
from dealcast.sources import files
from dealcast.workspace import scratch_path


class DigestIndex:
    """A Parquet table with one row per distinct text, bucketed and sorted by its SHA-256.

    Each batch is repartitioned to match the buckets and sort-merge joined, so the index is never
    shuffled. Concurrent writers are not supported. ``buckets`` applies only when the index is
    created, and defaults to the session's shuffle partitions. Without a ``path``, the index is
    temporary and lasts for the lifetime of the application.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, buckets: int | None = None
    ) -> None:
        self.spark = spark
        self.path = path or scratch_path(spark, "digest-index")
        bucket_count_path = f"{self.path}/_buckets"
        if not files.exists(spark, bucket_count_path):
            default_buckets = spark.conf.get("spark.sql.shuffle.partitions")
            files.write_text_atomic(
                spark, bucket_count_path, str(buckets or default_buckets)
            )
        self.buckets = int(files.read_text(spark, bucket_count_path))

    def admit(self, docs: DataFrame, batch: str) -> DataFrame:
        """Add the new texts in ``docs`` to the index and return a keep/drop decision per row.

        Texts are compared with ASCII whitespace removed, and null is treated as empty. A text from
        an earlier batch always takes precedence. Otherwise the row with the most code points is
        kept, with ties broken by smallest id (nulls last). Among rows with the same id and text,
        exactly one is kept.

        Returns ``doc_id``, ``text_key``, ``keep_id`` (the retained id), ``group_size`` (rows in
        this batch with the same digest), ``kept`` and ``text_sha256``; other input columns are
        ignored. Retries are idempotent: resubmitting a batch under the same name returns the same
        decisions and inserts no duplicates. An empty batch is a no-op.
        """
        digests_df = materialize(_compute_digests(docs), "digests")
        sort_key = struct(
            (-col("length")).alias("shortness"), *document_sort_order(), "row"
        )
        groups_df = digests_df.groupBy("digest").agg(
            count("*").alias("group_size"), F.min(sort_key).alias("best")
        )
        groups_df = materialize(groups_df, "digest-groups")
        with self.table() as table_name:
            new_groups_df = self.unseen(groups_df, table_name)
            entries_df = new_groups_df.select(
                "digest", "best.doc_id", "best.text_key", lit(batch)
            )
            entries_df.write.insertInto(table_name)
            is_from_current_batch = (
                (col("batch") == batch)
                & equal_null("doc_id", "best.doc_id")
                & (col("text_key") == col("best.text_key"))
            )
            canonical_df = self._merge(groups_df, table_name, "inner").select(
                "digest",
                "group_size",
                col("doc_id").alias("keep_id"),
                when(is_from_current_batch, col("best.row")).alias("kept_row"),
            )
            canonical_df = materialize(canonical_df, "digest-holders")
        return digests_df.join(canonical_df, "digest").select(
            "doc_id",
            "text_key",
            "keep_id",
            "group_size",
            equal_null("row", "kept_row").alias("kept"),
            translate(F.hex("digest"), "ABCDEF", "abcdef").alias("text_sha256"),
        )

    def drop_copies(self, docs: DataFrame, batch: str) -> DataFrame:
        """Index a batch with ``admit`` and return its deduplicated rows with all their columns."""
        return keep_documents(docs, self.admit(docs, batch).filter("kept"))

    def unseen(self, digests_df: DataFrame, table_name: str) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index registered as ``table_name``."""
        return self._merge(digests_df, table_name, "left_anti")

    def _merge(self, digests_df: DataFrame, table_name: str, how: str) -> DataFrame:
        bucketed_df = digests_df.repartition(self.buckets, "digest").hint("merge")
        return bucketed_df.join(self.spark.table(table_name), "digest", how)

    @contextlib.contextmanager
    def table(self) -> Iterator[str]:
        """Temporarily register the index in the catalog and yield its table name.

        Spark reads bucketing metadata from the catalog. The table is external, so dropping it on
        exit does not delete its files.
        """
        table_name = f"digest_index_{uuid.uuid4().hex}"
        self.spark.sql(
            f"""
            CREATE TABLE {table_name} (digest binary, doc_id bigint, text_key bigint, batch string)
            USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS
            LOCATION :location
            """,
            {"location": files.qualify_path(self.spark, self.path)},
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")


def _compute_digests(docs: DataFrame) -> DataFrame:
    normalized_text = regexp_replace(text_or_empty(), f"[{WHITE_SPACE}]+", "")
    return docs.select(
        "doc_id",
        text_key(),
        length(text_or_empty()).alias("length"),
        unhex(sha2(normalized_text, 256)).alias("digest"),
        monotonically_increasing_id().alias("row"),
    )
