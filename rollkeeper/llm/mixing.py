"""Mix sources to target weights by upsampling and downsampling documents. Uses only native DataFrame operations.

A document's ``size`` is its whitespace-delimited word count, or 0 for null text. A null source is treated as a
source of its own, and every row counts as a document, including duplicates. Texts are counted in full
regardless of length. Empty input produces empty output.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    conv,
    create_map,
    explode,
    floor,
    get,
    isnull,
    least,
    lit,
    md5,
    regexp_count,
    sequence,
    struct,
    substring,
    try_divide,
    when,
)

from rollkeeper.llm.documents import with_derived_columns
from rollkeeper.llm.words import WHITESPACE_CHARS
from rollkeeper.plans.joins import salted_lookup_join
from rollkeeper.plans.scratch import materialize
from rollkeeper.plans.slices import sort_with_rank

# Adds a ``weight`` column to a DataFrame of distinct sources.
WeightFunction = Callable[[DataFrame], DataFrame]

_DRAW_DIGITS = 13


def word_count(text: Column) -> Column:
    """Count whitespace-delimited words, returning 0 for null."""
    return coalesce(regexp_count(text, lit(f"[^{WHITESPACE_CHARS}]+")), lit(0)).cast(
        "long"
    )


def weights_by_source(
    weights: Mapping[str, float], default_weight: float = 0.0
) -> WeightFunction:
    """Return a weight function that looks up each source by name, falling back to ``default_weight``."""
    weight_map = create_map(
        *(
            lit(value)
            for name, weight in weights.items()
            for value in (name, float(weight))
        )
    )
    return lambda sources: sources.withColumn(
        "weight", coalesce(weight_map[col("source")], lit(default_weight))
    )


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a weight function that assigns ``weights`` round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        sort_key = struct(isnull("source").alias("is_null"), "source")
        ranked = sort_with_rank(sources.withColumn("order", sort_key), "order", "rank")
        weight = get(
            lit([float(weight) for weight in weights]),
            ((col("rank") - 1) % len(weights)).cast("int"),
        )
        return ranked.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def compute_sampling_rates(
    sizes: DataFrame, weigh: WeightFunction, total_share: float, max_rate: float
) -> DataFrame:
    """Compute ``source_size``, ``weight``, ``target`` (in words) and ``rate`` for each ``source`` in ``sizes``.

    A budget of ``total_share`` times the total word count is allocated by weight. Each target is capped at
    ``max_rate`` times its source's size, and the excess is redistributed until no target exceeds its cap. If every
    source is capped, the mix is smaller than requested. Sources with no words or zero weight get a target of 0.
    Sources are never collected to the driver.
    """
    totals = materialize(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes"
    )
    sources = materialize(weigh(totals), "source-weights")
    size = col("source_size")
    target = least(
        size * float(max_rate),
        col("weight") * _words_per_weight(sources, total_share, max_rate),
    )
    rate = when(size > 0, least(target / size, lit(float(max_rate)))).otherwise(0.0)
    return sources.withColumns({"target": target, "rate": rate})


def _words_per_weight(sources: DataFrame, total_share: float, max_rate: float) -> float:
    """Compute the words per unit of weight by water-filling.

    The level rises until no more sources reach their cap. Every iteration but the last caps at least one source.
    """
    size = col("source_size")
    weight = col("weight")
    level = 0.0
    while True:
        is_below_cap = weight * level < size * max_rate
        remaining_words = (
            F.sum(size) * total_share
            - F.sum(when(is_below_cap, 0).otherwise(size)) * max_rate
        )
        next_level = sources.select(
            try_divide(remaining_words, F.sum(when(is_below_cap, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return level
        level = next_level


def resample_documents(
    documents: DataFrame, rates: DataFrame, seed: int = 0
) -> DataFrame:
    """Resample documents at their source's rate, adding or replacing a zero-based ``copy`` index column.

    Each document gets ``floor(rate)`` copies, plus one with probability equal to the rate's fractional part.
    Sampling uses a hash of the seed and id, so it is deterministic across reruns and task retries. Rows with the
    same id share a random value, as do all rows with a null id. Texts are not shuffled as long as ``rates`` is
    small enough to broadcast.
    """
    digest = md5(concat_ws(":", lit(str(seed)), col("doc_id").cast("string")))
    random_value = (
        conv(substring(digest, 1, _DRAW_DIGITS), 16, 10).cast("long") / 16**_DRAW_DIGITS
    )
    num_copies = floor("rate") + (random_value < col("rate") % 1).cast("long")

    def explode_copies(df: DataFrame) -> DataFrame:
        with_copies = salted_lookup_join(
            df, rates, ["source"], "inner", nulls_match=True
        ).withColumn("copies", num_copies)
        copy_indices = when(col("copies") > 0, sequence(lit(0), col("copies") - 1))
        return with_copies.withColumn("copy", explode(copy_indices))

    return with_derived_columns(
        documents, ["doc_id", "source"], explode_copies, ["copy"]
    )


def mix_sources(
    documents: DataFrame,
    weigh: WeightFunction,
    total_share: float = 1.0,
    max_rate: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Run ``compute_sampling_rates`` on the documents' word counts, then ``resample_documents`` at those rates."""
    sizes = documents.select("source", word_count(col("text")).alias("size"))
    return resample_documents(
        documents, compute_sampling_rates(sizes, weigh, total_share, max_rate), seed
    )
