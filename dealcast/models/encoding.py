"""Feature encoding for training rows.

The win classifiers use one-hot encoded categories, dropping each column's first level. The
close-time model uses ordinal codes in sorted order. Numeric columns, product counts and codes are
min-max scaled. The fitted encoding is stored as a table, as a categorical column may have as many
levels as there are rows.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    get,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from dealcast.functions.constants import typed_literal
from dealcast.functions.names import quoted_col
from dealcast.models.sparse import ENTRIES_TYPE, sparse_entry, nonzero_entries
from dealcast.operators.joins import attach
from dealcast.operators.ordering import number_rows
from dealcast.operators.snapshots import DEAL_UPLOAD_KEY
from dealcast.workspace import scratch_path

# Maximum levels per column to inline as literals in the query plan; more require a lookup join.
INLINE_LEVELS = 64

NON_FEATURE_COLUMNS = (
    "snapshot_id",
    "opportunity_name",
    "upload_date",
    "created",
    "line_count",
    "stage_simple",
    "stage_probability",
    "offset_days",
    "days_to_close",
    "time_diff_to_close",
    "future_stage",
    "is_test",
)
CLASSIFIER_INPUTS = ("amounts", "indicators", "own_position")

_ENCODING_SCHEMA = "kind string, column_name string, level string, low double, span double, code bigint"


def ordinal_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign zero-based codes to each column's distinct non-null values, in code point order."""
    return number_rows(
        _distinct_levels(df, columns), ["level"], "code", by=["column_name"]
    )


def min_max_scale(value: Column, low: Column | float, span: Column | float) -> Column:
    """Scale ``[low, low + span]`` to ``[0, 1]`` without clipping; return 0 if ``span`` is 0."""
    return zeroifnull(try_divide(value - low, lit(span)))


def _distinct_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    strings_df = df.select(*[quoted_col(name).cast("string") for name in columns])
    return strings_df.unpivot([], None, "column_name", "level").dropna().distinct()


def _fit_encoding_table(df: DataFrame) -> DataFrame:
    """Compute categorical levels and the scaling bounds of numeric columns and product counts."""
    features_df = df.drop("product_counts", *NON_FEATURE_COLUMNS)
    numeric_cols = [
        field.name
        for field in features_df.schema
        if isinstance(field.dataType, NumericType)
    ]
    categorical_cols = [
        name for name in features_df.columns if name not in numeric_cols
    ]

    def compute_bounds(values: DataFrame, key: str, low: Column) -> DataFrame:
        span = (F.max("value") - low).cast("double")
        return values.groupBy(key).agg(
            low.cast("double").alias("low"), span.alias("span")
        )

    numeric_df = df.select(*[quoted_col(name).cast("double") for name in numeric_cols])
    counts_df = df.select(explode("product_counts").alias("level", "value"))
    in_every_row = count("*") == df.agg(count("*")).scalar()
    products_df = compute_bounds(
        counts_df, "level", when(in_every_row, F.min("value")).otherwise(0)
    )
    stats_by_kind = {
        "category": _distinct_levels(df, categorical_cols),
        "number": compute_bounds(
            numeric_df.unpivot([], None, "column_name", "value"),
            "column_name",
            F.min("value"),
        ),
        "product": products_df.withColumn("column_name", lit("product")),
    }
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        [
            stats_df.withColumn("kind", lit(kind))
            for kind, stats_df in stats_by_kind.items()
        ],
    )


def store_encoding(df: DataFrame, path: str) -> None:
    """Fit levels and scaling bounds on the training data and write them to Parquet.

    Levels are coded in sorted order, except that products present in every row come first.
    """
    encoding_df = number_rows(
        _fit_encoding_table(df),
        [F.col("low") == 0, "level"],
        "code",
        ["kind", "column_name"],
    )
    encoding_df.write.parquet(path, mode="overwrite")


def _is_inlined() -> Column:
    """Match inlined levels, including products in every row, whose absence does not scale to 0."""
    return (F.col("code") < INLINE_LEVELS) | (F.col("low") > 0)


class _Vocabulary(NamedTuple):
    """An input column's entry count in the encoding table and its leading, inlined entries."""

    kind: str
    column_name: str
    size: int
    head: list[Row]


def _collect_vocabularies(table: DataFrame) -> list[_Vocabulary]:
    """Collect each column's size and inlined entries to the driver, smallest vocabulary first."""
    inlined_entry = when(_is_inlined(), struct("code", "level", "low", "span"))
    summary_df = table.groupBy("kind", "column_name").agg(
        count("*"), sort_array(collect_list(inlined_entry))
    )
    vocabularies = map(_Vocabulary._make, summary_df.collect())
    return sorted(vocabularies, key=lambda vocab: (vocab.size, vocab.column_name))


def _indicator_name(category: _Vocabulary, code_col: str) -> Column:
    """Build the one-hot feature name, from ``code_col`` if inlined to avoid reading the string."""
    prefix = f"{category.column_name}="
    if category.size > len(category.head):
        return concat(lit(prefix), quoted_col(category.column_name).cast("string"))
    return get(
        typed_literal([prefix + row.level for row in category.head], "array<string>"),
        code_col,
    )


class Encoding:
    """Feature encoder that applies levels and bounds fitted on training data to any snapshots.

    Every column not in ``NON_FEATURE_COLUMNS`` is a feature, so additional deal attributes are
    picked up by data type. Values not seen in training are treated as missing.

    Classifier features are indexed in order: numeric columns, products, then one-hot categories.
    The highest-cardinality category, usually the customer, comes last, starting at
    ``common_width``. It grows with the data, so the classifiers store its weights in tables.
    """

    def __init__(self, table: DataFrame) -> None:
        self.table = table
        self._numbers: dict[str, Row] = {}
        self._categories: list[_Vocabulary] = []
        self._products = _Vocabulary("product", "product", 0, [])
        for vocab in _collect_vocabularies(table):
            if vocab.kind == "number":
                self._numbers[vocab.column_name] = vocab.head[0]
            elif vocab.kind == "category":
                self._categories.append(vocab)
            else:
                self._products = vocab
        self._outcome = self._numbers.pop("label", Row(low=0.0, span=0.0))
        *self._starts, self.width = accumulate(
            [category.size - 1 for category in self._categories],
            initial=len(self._numbers) + self._products.size,
        )
        self.common_width = self._starts[-1] if self._starts else self.width

    @classmethod
    def fit(cls, df: DataFrame, path: str | None = None) -> "Encoding":
        """Fit an encoding on the training data, save it and load it back."""
        path = path or scratch_path(df.sparkSession, "encoding")
        store_encoding(df, path)
        return cls.load(df.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Encoding":
        """Load the encoding saved at ``path``."""
        return cls(spark.read.schema(_ENCODING_SCHEMA).parquet(path))

    def classifier_entries(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return each row's nonzero classifier features by name, in long format."""
        names = [
            _indicator_name(category, f"_code_{i}")
            for i, category in enumerate(self._categories)
        ]
        values = [expr(f"double(_code_{i} > 0)") for i in range(len(names))]
        return self._entries(df, keep_cols, names, values)

    def regressor_entries(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return each labelled row's nonzero close-time features by name, in long format."""
        outcome = min_max_scale(F.col("label"), self._outcome.low, self._outcome.span)
        values = {**self._codes(), "outcome_class": outcome}
        return self._entries(
            df, keep_cols, list(map(lit, values)), list(values.values())
        )

    def features(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols`` with the encoded features for both model types.

        Both use ``amounts``: the position and value of each nonzero scaled numeric feature and
        product count. The close-time model also uses the scaled ``codes``. Classifiers also use
        the one-hot positions in ``indicators``, and ``own_position``, the one-hot position for
        the highest-cardinality category or null.
        """
        positions = [
            expr(f"if(_code_{i} > 0, bigint(_code_{i}) + {offset - 1}, null)")
            for i, offset in enumerate(self._starts)
        ]
        high_cardinality_position = (
            positions.pop() if positions else lit(None).cast("long")
        )
        encoded_df = self._coded(df)
        amounts = nonzero_entries(self._amounts())
        if self._has_joined_products:
            encoded_df = attach(
                encoded_df, self._joined_products_by_upload(df), DEAL_UPLOAD_KEY
            )
            amounts = concat(amounts, coalesce("_joined", array().cast(ENTRIES_TYPE)))
        return encoded_df.select(
            *keep_cols,
            amounts.alias("amounts"),
            array(*self._codes().values()).cast("array<double>").alias("codes"),
            array_compact(array(*positions).cast("array<bigint>")).alias("indicators"),
            high_cardinality_position.alias("own_position"),
        )

    def feature_names(self) -> DataFrame:
        """Return the ``feature`` name and ``position`` of each non-constant classifier feature."""
        offsets = {
            f"number {name}": position for position, name in enumerate(self._numbers)
        }
        offsets["product product"] = len(self._numbers)
        for category, offset in zip(self._categories, self._starts):
            offsets[f"category {category.column_name}"] = offset - 1
        offset = typed_literal(offsets, "map<string, bigint>")[
            concat_ws(" ", "kind", "column_name")
        ]
        has_variance = expr("if(kind = 'category', code > 0, span > 0)")
        return self.table.filter(has_variance & offset.isNotNull()).select(
            concat_ws("=", "column_name", "level").alias("feature"),
            (offset + F.col("code")).alias("position"),
        )

    def _entries(
        self,
        df: DataFrame,
        keep_cols: Sequence[str],
        names: list[Column],
        values: list[Column],
    ) -> DataFrame:
        """Unpivot the amounts and the extra ``values``, labelled by ``names``, dropping zeros."""
        amount_names = [
            *self._numbers,
            *[f"product={row.level}" for row in self._products.head],
        ]
        value_array = array(*self._amounts(), *values).cast("array<double>")
        exploded_df = self._coded(df).select(
            "*", posexplode_outer(value_array).alias("_place", "_value")
        )
        extra_names = [
            when(F.col("_place") == i, col)
            for i, col in enumerate(names, len(amount_names))
        ]
        name = coalesce(
            get(typed_literal(amount_names, "array<string>"), "_place"), *extra_names
        )
        entries_df = exploded_df.select(
            *keep_cols, name.alias("feature"), F.col("_value").alias("feature_value")
        )
        if self._has_joined_products:
            entries_df = entries_df.unionByName(
                self._joined_products(df, keep_cols).drop("code")
            )
        return entries_df.filter("feature_value != 0")

    def _coded(self, df: DataFrame) -> DataFrame:
        """Add each category's ordinal code as ``_code_<i>``, negative or null for unseen values.

        Inlined codes are added first, so the joins shuffle and sort integers instead of strings.
        """
        inlined_codes, lookups = {}, []
        for i, category in enumerate(self._categories):
            level = quoted_col(category.column_name).cast("string")
            if category.size == len(category.head):
                levels = typed_literal(
                    [row.level for row in category.head], "array<string>"
                )
                inlined_codes[f"_code_{i}"] = (array_position(levels, level) - 1).cast(
                    "int"
                )
            else:
                codes_df = self.table.filter(
                    F.col("column_name") == category.column_name
                )
                lookups.append(
                    (
                        level,
                        codes_df.select("level", "code").toDF("_level", f"_code_{i}"),
                    )
                )
        df = df.withColumns(inlined_codes)
        for level, lookup_df in lookups:
            df = df.join(lookup_df, level.eqNullSafe(F.col("_level")), "left").drop(
                "_level"
            )
        return df

    def _codes(self) -> dict[str, Column]:
        return {
            category.column_name: expr(
                f"greatest(_code_{i}, 0) / {max(category.size - 1, 1)}"
            )
            for i, category in enumerate(self._categories)
        }

    def _amounts(self) -> list[Column]:
        """Return the scaled numeric features, followed by the scaled inlined product counts."""
        counts = [
            zeroifnull(F.col("product_counts")[row.level])
            for row in self._products.head
        ]
        bounds = (*self._numbers.values(), *self._products.head)
        return [
            min_max_scale(amount.cast("double"), bound.low, bound.span)
            for amount, bound in zip((*map(quoted_col, self._numbers), *counts), bounds)
        ]

    @property
    def _has_joined_products(self) -> bool:
        return self._products.size > len(self._products.head)

    def _joined_products(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return the scaled counts of non-inlined products, in long format."""
        products_df = self.table.filter((F.col("kind") == "product") & ~_is_inlined())
        counts_df = df.select(
            *keep_cols, explode("product_counts").alias("level", "lines")
        )
        return counts_df.join(products_df, "level").select(
            *keep_cols,
            "code",
            concat(lit("product="), "level").alias("feature"),
            min_max_scale(F.col("lines"), F.col("low"), F.col("span")).alias(
                "feature_value"
            ),
        )

    def _joined_products_by_upload(self, df: DataFrame) -> DataFrame:
        entries = collect_set(
            sparse_entry(F.col("code") + len(self._numbers), F.col("feature_value"))
        )
        by_upload = self._joined_products(df, DEAL_UPLOAD_KEY).groupBy(*DEAL_UPLOAD_KEY)
        return by_upload.agg(sort_array(entries).alias("_joined"))
