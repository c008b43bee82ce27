"""Incremental secret scanning across all versions of a text corpus.

Each text is a blob identified by its SHA-256. A ledger records the rule versions each blob has been scanned
with, along with their findings. A run scans only the (blob, rule version) pairs missing from the ledger, then
joins each blob's findings back to its paths. Uses only built-in Spark functions.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_except,
    array_join,
    array_position,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    decode,
    encode,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from airloom.llm.columns import content_hash, let, prefix_scan, sanitize_text
from airloom.llm.sieve import split_by_bloom_filter
from airloom.sources.published import PublishedTable
from airloom.sources.scratch import materialize


@dataclass(frozen=True)
class Rule:
    """Detects leftmost, non-overlapping Java regex matches whose ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        definition = f"{self.group} {self.min_length} {self.pattern}"
        return f"{self.kind}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[^-]*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("url_login", r"://[^\s:/@]{1,64}+:[^\s/@]{3,128}+@"),
)

_SPANS_TYPE = "array<struct<rule string, start int, end int>>"
_LEDGER_SCHEMA = f"blob binary, rules array<string>, spans {_SPANS_TYPE}"


class SecretLedger:
    """Tracks which blobs have been scanned. Stores match offsets, never the secrets themselves.

    Each run's entries are committed atomically, so an interrupted run can safely be retried.
    """

    def __init__(
        self, spark: SparkSession, location: str, rules: Sequence[Rule] = RULES
    ):
        if len({rule.kind for rule in rules}) != len(rules) or not rules:
            raise ValueError("give at least one rule, and each its own kind")
        self.entries = PublishedTable(spark, location, _LEDGER_SCHEMA)
        self._rules = rules

    def scan(self, df: DataFrame, id_cols: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Scan ``text`` and add a ``findings`` array of (``start``, ``end``, ``kind``), sorted by start, then rule.

        ``id_cols`` are the columns that identify a row, such as file name and commit. They may contain nulls or
        duplicates; every input row is returned once. Offsets are zero-based code points with an exclusive end.
        Texts are never truncated, and null or empty texts have no findings.
        """
        self._record_unseen(df, id_cols)
        hashed_df = df.drop("findings").select(
            struct("*").alias("row"), content_hash(sanitize_text()).alias("blob")
        )
        findings_df = materialize(self._findings())
        # Most rows have no findings and bypass this join. For the rest, AQE handles skew from hot blobs.
        candidates_df, clean_df = split_by_bloom_filter(
            hashed_df, findings_df, ["blob"]
        )
        result_df = candidates_df.join(findings_df, "blob", "left").unionByName(
            clean_df, allowMissingColumns=True
        )
        return result_df.select(
            "row.*", coalesce("findings", array()).alias("findings")
        )

    def _record_unseen(self, df: DataFrame, id_cols: Sequence[str]) -> None:
        texts_df = df.select(
            content_hash(sanitize_text()).alias("blob"),
            xxhash64(*id_cols).alias("copy"),
            sanitize_text().alias("text"),
        )
        seen_df = (
            self.entries.read()
            .groupBy("blob")
            .agg(flatten(collect_list("rules")).alias("seen"))
        )
        blobs_df = materialize(
            texts_df.groupBy("blob")
            .agg(F.min("copy").alias("copy"), count("*").alias("n_copies"))
            .join(seen_df, "blob", "left")
            .withColumn(
                "rules", array_except(self._versions(), coalesce("seen", array()))
            )
            .drop("seen")
        )
        needs_scan = size("rules") > 0
        is_duplicate = (col("n_copies") > 1) | (size("rules") < len(self._rules))
        n_pending, n_duplicates = blobs_df.agg(
            count_if(needs_scan), count_if(is_duplicate)
        ).first()
        if not n_pending:
            return
        # Shuffle only candidates for the smaller set (duplicate or pending). Scan or skip the rest without a shuffle.
        if n_duplicates < n_pending:
            candidates_df, new_df = split_by_bloom_filter(
                texts_df, blobs_df.filter(is_duplicate), ["blob"]
            )
        else:
            candidates_df = split_by_bloom_filter(
                texts_df, blobs_df.filter(needs_scan), ["blob", "copy"]
            )[0]
            new_df = texts_df.limit(0)
        # Select one copy per blob. Including "copy" in the join key also salts it, spreading duplicates across tasks.
        selected_df = candidates_df.join(
            blobs_df.filter(needs_scan).drop("n_copies"), ["blob", "copy"]
        )
        pending_df = selected_df.unionByName(
            new_df.withColumn("rules", self._versions())
        )
        rule_spans = [
            when(array_contains("rules", rule.version), _find_spans(col("text"), rule))
            for rule in self._rules
        ]
        scanned_df = pending_df.select(
            "blob", "rules", flatten(array_compact(array(*rule_spans))).alias("spans")
        )
        self.entries.append(scanned_df.dropDuplicates(["blob"]))

    def _findings(self) -> DataFrame:
        """Return each blob's findings for the current rule versions, omitting blobs with none."""
        spans_df = (
            self.entries.read()
            .select("blob", inline("spans"))
            .withColumn(
                "rank", array_position(self._versions(), col("rule")).cast("int")
            )
            .filter(col("rank") > 0)
            .withColumn(
                "kind", get(lit([rule.kind for rule in self._rules]), col("rank") - 1)
            )
        )
        ordered = sort_array(collect_list(struct("start", "rank", "end", "kind")))
        return spans_df.groupBy("blob").agg(
            transform(ordered, lambda span: span.dropFields("rank")).alias("findings")
        )

    def _versions(self) -> Column:
        return lit([rule.version for rule in self._rules])


def _find_spans(text: Column, rule: Rule) -> Column:
    """Return a rule's match spans, or null. Spark exposes no match offsets, so sum the match and gap lengths."""
    pattern = lit(rule.pattern)

    def build_span(match: Column, end: Column) -> Column:
        return struct(
            lit(rule.version).alias("rule"),
            (end - length(match)).alias("start"),
            end.alias("end"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        end_offsets = prefix_scan(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        )
        spans = zip_with(
            zip_with(matches, end_offsets, build_span),
            regexp_extract_all(text, pattern, rule.group),
            lambda span, value: when(length(value) >= rule.min_length, span),
        )
        return when(size(matches) > 0, F.filter(spans, lambda span: span.isNotNull()))

    return let(regexp_extract_all(text, pattern, 0), locate_matches)


def redacted(text: Column, findings: Column, mask: str = "[REDACTED]") -> Column:
    """Replace each group of overlapping findings with a single mask. Text without findings is unchanged."""
    # Fixed-width UTF-32 allows slicing by byte offset, whereas each substring of a string rescans from the start.
    char_bytes = 4

    def apply_mask(utf32: Column) -> Column:
        segment_starts = array_prepend(
            prefix_scan(findings["end"], lambda acc, x: greatest(acc, x)), 0
        )
        segment_ends = array_append(findings["start"], length(text))
        segments = zip_with(
            segment_starts,
            segment_ends,
            lambda start, end: when(
                start <= end,
                substring(utf32, start * char_bytes + 1, (end - start) * char_bytes),
            ),
        )
        # The decoder strips one leading byte-order mark, so prepend one to preserve any in the text itself.
        bom = lit("\ufeff".encode("utf-32-be"))
        return array_join(
            transform(segments, lambda segment: decode(concat(bom, segment), "UTF-32")),
            mask,
        )

    return when(size(findings) > 0, let(encode(text, "UTF-32"), apply_mask)).otherwise(
        text
    )
