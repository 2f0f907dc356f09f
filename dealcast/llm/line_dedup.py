"""Line-level deduplication of boilerplate across documents, such as notices and license lines."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    equal_null,
    length,
    lit,
    md5,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    split,
    transform,
    translate,
    unhex,
)

from dealcast.llm.corpus import (
    DOCUMENT_KEY,
    WHITE_SPACE,
    join_results,
    evaluate_once,
    materialize,
    text_key,
    text_or_empty,
)


def dedup_lines(
    docs: DataFrame, min_documents: int = 3, min_length: int = 20
) -> DataFrame:
    """Deduplicate common lines, keeping each only in the highest-id document that contains it.

    Lines are split on ``\\n`` and normalised for comparison by trimming ASCII whitespace and
    lower-casing A-Z. A line is common if its normalised form has at least ``min_length`` code
    points and appears under at least ``min_documents`` distinct ids.

    Adds ``n_lines``, ``dropped_lines`` (zero-based positions) and ``kept_text``. A null or empty
    text counts as one empty line. Rows that share an id count as one document, and a null id sorts
    lowest. All rows are returned, and input columns are preserved unless an output column has the
    same name.
    """
    lines = materialize(_hash_lines(docs, min_length), "lines")
    common_lines = (
        lines.select("digest", "doc_id")
        .distinct()
        .groupBy("digest")
        .agg(count("*").alias("documents"), F.max("doc_id").alias("holder"))
        .filter(col("documents") >= min_documents)
    )
    # Materialize the common lines first to get a plain shuffle join, in which Spark can split
    # partitions skewed by a very frequent line.
    dropped_lines = (
        lines.join(materialize(common_lines, "common-lines"), "digest")
        .filter(~equal_null("doc_id", "holder"))
        .groupBy(*DOCUMENT_KEY)
        .agg(sort_array(collect_set("position")).alias("dropped_lines"))
    )
    positions = coalesce("dropped_lines", array().cast("array<int>"))
    return join_results(docs, dropped_lines).withColumns(
        {
            "dropped_lines": positions,
            "n_lines": size(_split_lines()).cast("long"),
            "kept_text": evaluate_once(
                _split_lines(), lambda all_lines: _reassemble_text(all_lines, positions)
            ),
        }
    )


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the position and 128-bit digest of each normalised line that meets ``min_length``."""
    stripped = btrim("line", lit(WHITE_SPACE))
    normalised = translate(stripped, string.ascii_uppercase, string.ascii_lowercase)
    return (
        docs.select("doc_id", text_key(), _split_lines().alias("lines"))
        .select(*DOCUMENT_KEY, posexplode_outer("lines").alias("position", "line"))
        .filter(length(stripped) >= min_length)
        .select(*DOCUMENT_KEY, "position", unhex(md5(normalised)).alias("digest"))
    )


def _reassemble_text(lines: Column, dropped_positions: Column) -> Column:
    kept_positions = array_except(sequence(lit(0), size(lines) - 1), dropped_positions)
    return array_join(transform(kept_positions, lambda position: lines[position]), "\n")
