"""Scan all file versions for secrets, once per distinct content and rule, using only native DataFrame operations.

Each text is identified by its SHA-256 digest, ``blob``. A ledger records the rule versions applied to each blob
and their findings, so later runs scan only new content, or existing content with new rules.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    flatten,
    inline,
    inline_outer,
    isnotnull,
    length,
    lit,
    position,
    regexp_extract_all,
    regexp_like,
    reverse,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)

from rollkeeper.llm.documents import with_derived_columns
from rollkeeper.plans.joins import prefilter_by_keys, salted_lookup_join
from rollkeeper.plans.scratch import materialize, observe_metrics
from rollkeeper.sources.folders import Folder


@dataclass(frozen=True)
class Rule:
    """A secret detection rule, defined by a Java regular expression that must not match the empty string.

    Matches are leftmost and non-overlapping. A match counts as a finding if its secret, the capture
    ``group``, has at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A hash of all fields, so an edited rule is never mistaken for one that has already run."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]


_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

BASE_RULES = (
    Rule("assign", _ASSIGNMENT, group=2, min_length=12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
DEFAULT_RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("url_password", r"://[^\s/:@]++:([^\s/@]++)@", group=1, min_length=6),
)

# A hash table of this many digests takes about 100 MB.
MAX_BROADCAST_BLOBS = 500_000

_FINDING_TYPE = (
    "struct<start: long, end: long, secret_start: long, kind: string, version: string>"
)
_LEDGER_SCHEMA = f"blob binary, versions array<string>, findings array<{_FINDING_TYPE}>"


class BlobLedger:
    """An append-only Parquet table of scan results. It stores offsets, never the secrets themselves.

    A blob's scanned rule ``versions`` and their ``findings`` share one row, so an interrupted run can't mark
    the blob as scanned and lose its findings. Duplicate rows written by separate runs count only once.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark, self._location = spark, location
        Folder(spark, location).create()

    def scans(self) -> DataFrame:
        return self._spark.read.schema(_LEDGER_SCHEMA).parquet(self._location)

    def scan(
        self, files: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
    ) -> DataFrame:
        """Run scans missing from the ledger and return every row of ``files`` with ``findings`` instead of text.

        Other columns, such as a path or revision, pass through; existing ``blob`` and ``findings`` columns are
        overwritten. Each finding has a ``kind``, the ``start`` and exclusive ``end`` of the match, and the
        ``secret_start``, all as zero-based code point offsets into the text. Findings are sorted by start, then
        by rule order. Null text is treated as empty, and duplicate rows each get their findings.
        Texts are never truncated. Empty input returns no rows and adds none to the ledger.
        """
        versions = [rule.version for rule in rules]
        blob = unhex(sha2(coalesce("text", lit("")), 256)).alias("blob")
        file_metadata = materialize(
            files.withColumn("blob", blob).drop("text"), "paths"
        )
        if pending := self._unseen(files.select(blob, "text"), file_metadata, versions):
            _scan_blobs(pending, rules).write.mode("append").parquet(self._location)
        findings = materialize(self._findings(file_metadata, versions), "findings")

        def join_findings(df: DataFrame) -> DataFrame:
            return salted_lookup_join(df, findings, ["blob"]).withColumn(
                "findings", coalesce("findings", array())
            )

        return with_derived_columns(
            file_metadata, ["blob"], join_findings, ["findings"]
        )

    def _unseen(
        self, texts: DataFrame, file_metadata: DataFrame, versions: list[str]
    ) -> DataFrame | None:
        """Return each distinct blob that needs scanning, with its text and missing rule ``versions``, or None."""
        scans = prefilter_by_keys(self.scans(), file_metadata, ["blob"])
        scanned = scans.groupBy("blob").agg(
            flatten(collect_list("versions")).alias("done")
        )
        missing = array_except(lit(versions), coalesce("done", array())).alias(
            "versions"
        )
        is_recurring = (isnotnull("done") | (col("count") > 1)).alias("recurs")
        is_pending = size("versions") > 0
        blobs = (
            file_metadata.groupBy("blob")
            .count()
            .join(scanned, "blob", "left")
            .select("blob", missing, is_recurring)
        )
        blobs, metrics = observe_metrics(
            blobs, due=count_if(is_pending), recurring=count_if("recurs")
        )
        blobs = materialize(blobs, "blobs")
        if not metrics.get["due"]:
            return None

        def get_distinct_pending(candidates: DataFrame, max_rows: int) -> DataFrame:
            pending = candidates.filter(is_pending).drop("recurs")
            if max_rows <= MAX_BROADCAST_BLOBS:
                return texts.join(broadcast(pending), "blob").dropDuplicates(["blob"])
            return texts.dropDuplicates(["blob"]).join(pending, "blob")

        if metrics.get["recurring"] > MAX_BROADCAST_BLOBS:
            return get_distinct_pending(blobs, metrics.get["due"])
        # New texts with no duplicates are scanned without being shuffled.
        new_unique = texts.join(broadcast(blobs.filter("recurs")), "blob", "left_anti")
        recurring = get_distinct_pending(
            blobs.filter("recurs"), metrics.get["recurring"]
        )
        return new_unique.withColumn("versions", lit(versions)).unionByName(recurring)

    def _findings(self, file_metadata: DataFrame, versions: list[str]) -> DataFrame:
        """Return sorted findings for these rule versions, covering at least the blobs in ``file_metadata``."""
        scans = prefilter_by_keys(self.scans(), file_metadata, ["blob"])
        recorded = scans.select("blob", inline("findings")).filter(
            col("version").isin(versions)
        )
        sort_key = struct(
            "start",
            array_position(lit(versions), col("version")),
            "kind",
            "end",
            "secret_start",
        )
        findings = transform(
            sort_array(collect_set(sort_key)),
            lambda finding: struct(
                *(
                    finding[name].alias(name)
                    for name in ("kind", "start", "end", "secret_start")
                )
            ),
        )
        return recorded.groupBy("blob").agg(findings.alias("findings"))


def _scan_blobs(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan each blob with the rules listed in its ``versions`` and return one ledger row per blob.

    Spark's regex functions return the text of every match but not its offset. The matches and the gaps between
    them cover the whole text, so offsets are computed as a running sum of their lengths.
    """
    matches = flatten(
        array_compact(array(*(_matches(rule) for rule in dict.fromkeys(rules))))
    )
    match_rows = blobs.select("blob", "versions", inline_outer(matches))
    running_window = Window.partitionBy("blob", "version").orderBy("number")
    with_offsets = match_rows.withColumn(
        "end", F.sum(col("gap") + col("length")).over(running_window)
    )
    start = col("end") - col("length")
    secret_start = (start + col("secret_offset")).alias("secret_start")
    finding = when(
        col("is_finding"),
        struct(start.alias("start"), "end", secret_start, "kind", "version"),
    )
    return with_offsets.groupBy("blob", "versions").agg(
        collect_list(finding).alias("findings")
    )


def _matches(rule: Rule) -> Column:
    """Return metadata for each match of a rule in ``text``, or null if the rule isn't pending or doesn't match."""
    pattern = lit(rule.pattern)
    parts = arrays_zip(
        split("text", pattern).alias("gap"),
        regexp_extract_all("text", pattern, 0).alias("whole"),
        regexp_extract_all("text", pattern, rule.group).alias("secret"),
    )

    def build_match_struct(part: Column, index: Column) -> Column:
        offset_from_end = position(reverse(part["secret"]), reverse(part["whole"])) - 1
        return struct(
            lit(rule.kind).alias("kind"),
            lit(rule.version).alias("version"),
            index.alias("number"),
            length(part["gap"]).alias("gap"),
            length(part["whole"]).alias("length"),
            (length(part["whole"]) - length(part["secret"]) - offset_from_end).alias(
                "secret_offset"
            ),
            (length(part["secret"]) >= rule.min_length).alias("is_finding"),
        )

    should_scan = array_contains("versions", rule.version) & regexp_like(
        "text", pattern
    )
    return when(
        should_scan,
        transform(
            F.filter(parts, lambda part: part["whole"].isNotNull()), build_match_struct
        ),
    )
