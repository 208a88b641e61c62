"""Run the text operators with standard parameters on a data directory's ``documents`` and ``benchmark`` tables."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    count,
    crc32,
    isnull,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from rollkeeper.llm.decontamination import find_contamination
from rollkeeper.llm.exact_dedup import find_exact_duplicates, open_digest_index
from rollkeeper.llm.language import fit_language_model, identify_languages
from rollkeeper.llm.mixing import (
    resample_documents,
    cyclic_weights,
    compute_sampling_rates,
    word_count,
)
from rollkeeper.llm.passages.repeats import find_repeated_passages
from rollkeeper.llm.secret_scan import BASE_RULES, BlobLedger
from rollkeeper.llm.simhash import find_near_duplicate_groups
from rollkeeper.plans.joins import salted_lookup_join
from rollkeeper.plans.scratch import materialize, new_scratch_path

# Default data mix: cyclic source weights, target size relative to the corpus, and maximum sampling rate.
MIX = {"weigh": cyclic_weights([5, 2, 1]), "total_share": 1.5, "max_rate": 2.0}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from a data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out(id_column: str) -> Column:
    """Return whether a row is in the holdout split, the third of the data excluded from training."""
    return crc32(col(id_column).cast("string")) % 3 == 1


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, along with its source's size and target."""
    documents = read_table(spark, data_dir, "documents")
    sizes = materialize(
        documents.select("doc_id", "source", word_count(col("text")).alias("size")),
        "sizes",
    )
    rates = compute_sampling_rates(sizes, **MIX)
    sampled = (
        resample_documents(sizes, rates)
        .groupBy("doc_id")
        .agg(F.sum("size").alias("taken"), count("*").alias("copies"))
    )
    report = salted_lookup_join(
        sizes, rates, ["source"], "inner", nulls_match=True
    ).join(sampled, "doc_id", "left")
    columns = ("doc_id", "size", "source_size", "target", "taken", "source", "copies")
    return report.select(*columns).fillna(0, ["taken", "copies"])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out("doc_id")
    )
    model = fit_language_model(documents.filter(~col("held_out")))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every passage that also appears in an earlier document, verbatim or with edits."""
    return find_repeated_passages(read_table(spark, data_dir, "documents"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained id and the size of each document's exact-duplicate group."""
    with open_digest_index(spark, new_scratch_path(spark, "digest-index")) as index:
        results = [
            find_exact_duplicates(batch, index)
            for batch in _split_into_deliveries(
                read_table(spark, data_dir, "documents")
            )
        ]
    combined = materialize(reduce(DataFrame.union, results), "copies")
    group_sizes = materialize(
        combined.groupBy("keep_id").agg(count("*").alias("group_size")), "group-sizes"
    )
    report = salted_lookup_join(combined, group_sizes, ["keep_id"])
    return report.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's finding count per base rule, a digest of those findings, and all spans.

    ``spans`` covers the full matches. ``secret_spans`` lists the same findings, starting at the secret itself.
    """
    ledger = BlobLedger(spark, new_scratch_path(spark, "blob-ledger"))
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scanned = reduce(
        DataFrame.union,
        [ledger.scan(batch) for batch in _split_into_deliveries(documents)],
    )

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column, start_field: str = "start") -> Column:
        spans = transform(
            findings, lambda x: concat_ws(":", x["kind"], x[start_field], x["end"])
        )
        return array_join(spans, ",")

    kinds = [rule.kind for rule in BASE_RULES]
    counts = (
        size(filter_findings(kind)).cast("long").alias(f"n_{kind}") for kind in kinds
    )
    base_digest = sha2(format_spans(filter_findings(*kinds)), 256).alias("base_sha256")
    spans = format_spans(col("findings")).alias("spans"), format_spans(
        col("findings"), "secret_start"
    ).alias("secret_spans")
    return scanned.select("doc_id", *counts, base_digest, *spans)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document fall in matching benchmark windows, and summarize the matched items."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents.select("doc_id", "text"), benchmark).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def _split_into_deliveries(documents: DataFrame) -> list[DataFrame]:
    """Split documents into two batches in id order, so the second is checked against state stored by the first."""
    midpoint = documents.select(F.min("doc_id") / 2 + F.max("doc_id") / 2).first()[0]
    is_newer = col("doc_id") > int(midpoint or 0)
    return [documents.filter(~is_newer | isnull("doc_id")), documents.filter(is_newer)]
