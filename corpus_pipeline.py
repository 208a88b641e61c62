"""Five-stage pipeline that builds a training data mix from raw documents.

Every stage takes (spark, docs, sf_dir) and returns the retained rows with all their columns. Empty input
produces empty output. Each stage's docstring describes how it handles nulls, ties and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession

from rollkeeper.llm.decontamination import drop_contaminated
from rollkeeper.llm.exact_dedup import drop_exact_duplicates, open_digest_index
from rollkeeper.llm.language import fit_language_model, filter_by_language
from rollkeeper.llm.mixing import mix_sources
from rollkeeper.llm.queries import MIX, read_table
from rollkeeper.llm.simhash import drop_near_duplicates
from rollkeeper.plans.scratch import materialize, new_scratch_path


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled documents and keep the documents it classifies confidently.

    Texts that are null, contain no letters or use an unknown script are dropped. Unlabelled documents can be
    kept, but if no document has a label the result is empty. Duplicate rows are kept or dropped together.
    """
    return filter_by_language(docs, fit_language_model(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the smallest id. Null text equals empty; null and duplicate ids are dropped."""
    with open_digest_index(spark, new_scratch_path(spark, "digest-index")) as index:
        return drop_exact_duplicates(docs, index)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster by SimHash (4-word shingles, Hamming distance at most 4) and keep the smallest id per cluster.

    Texts without words form one cluster; rows with a null or duplicate id are dropped.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a word 10-gram of a benchmark item, or a whole shorter item. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows at their source's rate, numbering the copies in ``copy``. Null is treated as its own source."""
    return mix_sources(docs, **MIX)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("decontamination", decontamination),
    ("source_mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
