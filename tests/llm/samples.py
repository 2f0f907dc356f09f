"""Small test corpora with edge-case rows. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.building import table

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
BENCHMARK_SCHEMA = "item_id bigint, text string"

_SYLLABLES = ["ka", "lo", "mi", "né", "su", "ta", "Ri", "vo", "ßa", "zu"]


def generate_text(seed: int, num_words: int) -> str:
    """Generate deterministic pseudorandom text that varies with the seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


NOTICE = "All rights in this Text are reserved."
PASSAGE = generate_text(1000, 70)

EDGE_CASE_ITEMS = [
    (1, PASSAGE),
    (10, "Reserved, RIGHTS"),
    (2, NOTICE),
    (2, NOTICE),
    (3, None),
    (4, " ... "),
    (None, generate_text(5, 15)),
]

EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "word"),
    (5, generate_text(5, 90)),
    (5, generate_text(5, 90)),
    (6, generate_text(5, 90).replace(" ", " \t")),
    (7, generate_text(7, 400)),
    (7, f"{NOTICE}\n{generate_text(70, 50)}"),
    (8, generate_text(7, 400) + " more"),
    (None, generate_text(7, 400)),
    (None, f"{generate_text(9, 60)}\n{NOTICE}"),
    (None, None),
    (-3, f"  {NOTICE.upper()}\r\n\n{PASSAGE}\n{NOTICE}\n"),
    (10, f"{generate_text(10, 30)} {PASSAGE} {generate_text(11, 2000)}"),
    (11, f"{NOTICE}\nreserved rights\n{NOTICE}"),
    (12, "É" * 700),
    (13, "ab " * 1500),
    (14, "日本語 İstanbul x \U0001f600\x00   it's <|endoftext|> 12,5"),
    (2**62, generate_text(15, 40_000)),
]


def make_documents(
    spark: SparkSession, rows: list[tuple] = EDGE_CASE_DOCUMENTS
) -> DataFrame:
    """Create a multi-partition documents DataFrame from (doc_id, text) tuples."""
    return table(spark, DOCUMENTS_SCHEMA, rows).repartition(3)


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, plus others that collide with the operators' internal columns."""
    default_names = [
        "text_key",
        "row",
        "digest",
        "node",
        "start",
        "count",
        "kept",
        "a.b",
        "back`tick",
    ]
    extra_columns = [
        lit("extra").alias(name) for name in dict.fromkeys([*default_names, *names])
    ]
    return df.select("*", *extra_columns, create_map(lit(1), lit(2)).alias("tags"))
