"""Incremental secret scanning with a content-addressed cache.

Every version of a text is a blob identified by its SHA-256. The cache records which rule versions have scanned each
blob and what they found, including clean results. A run scans only the uncached (blob, rule version) pairs,
deduplicated across paths, and then joins the findings back to every path. Editing a rule changes its version, so
only that rule is rerun. The cache stores offsets, never the secret values.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    element_at,
    flatten,
    inline,
    lit,
    lower,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from netloft.llm.batches import Columns, map_text_batches
from netloft.llm.spans import rewrite_documents
from netloft.operators.joins import prepare_lookup, prepare_lookup_with_stats
from netloft.session import settle, unique_name
from netloft.sources.folders import Folder, Manifest
from netloft.sources.tables import create_empty_df

_SCANS_SCHEMA = "blob binary, rules array<string>, matches array<struct<rule:string,start:long,end:long,value_start:long>>"
_FINDINGS_TYPE = "array<struct<kind:string,start:long,end:long,value_start:long>>"


@dataclass(frozen=True)
class SecretRule:
    """A regex rule that detects one kind of secret.

    It reports the leftmost non-overlapping matches whose ``group`` has at least ``min_length`` characters. The
    secret value runs from the start of that group to the end of the match. ``hint`` is an optional RE2 prefilter
    that must match every text containing such a match, so that other texts can be skipped cheaply.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0
    hint: str = ""

    @property
    def version(self) -> str:
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]

    def spans(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Yield the start, end and value start of each match, in code points."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            if len(match[self.group] or "") >= self.min_length:
                yield match.start(), match.end(), match.start(self.group)


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        group=2,
        hint="(?i)passw|secret|token|api_?key",
    ),
    SecretRule("access", "AKIA[A-Z0-9]+", min_length=20, hint="AKIA"),
    SecretRule("hex", "[0-9a-f]{24,}", hint="[0-9a-f]{24}"),
)
STANDARD_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----",
        hint="-----BEGIN ",
    ),
    SecretRule(
        "prefixed_token",
        r"\b(gh[pousr]_|xox[abprs]-|sk_live_)[A-Za-z0-9-]{20,}",
        hint="gh._|xox.-|sk_live_",
    ),
    SecretRule(
        "web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}", hint=r"\.eyJ"
    ),
    SecretRule(
        "url_password", r"://[^\s/:@]+:([^\s/@]+)(?=@)", group=1, hint="://[^ /]*@"
    ),
)


def content_hash(text: Column) -> Column:
    return unhex(sha2(coalesce(text, lit("")), 256))


class ScanCache:
    """A persistent cache of scan results. Updates are atomic, so an interrupted run leaves it unchanged."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._manifest = Manifest(self._folder)

    def scans(self) -> DataFrame:
        """Return one row per scan of a blob: ``blob``, the versions of the ``rules`` applied, and ``matches``."""
        run_paths = [
            self._folder / run_name
            for run_name in self._manifest.latest()[1].get("runs", [])
        ]
        return (
            self._spark.read.schema(_SCANS_SCHEMA).parquet(*run_paths)
            if run_paths
            else create_empty_df(self._spark, _SCANS_SCHEMA)
        )

    def scan(
        self,
        docs: DataFrame,
        rules: Sequence[SecretRule] = STANDARD_RULES,
        key_cols: Sequence[str] = ("doc_id",),
    ) -> DataFrame:
        """Scan any uncached ``text`` in ``docs``, update the cache, and return the findings for every input row.

        ``key_cols`` identify a document version, such as path and revision. The result has these columns, ``blob``
        in hex, and ``findings``: kind, start, end and value_start in code points, ordered by start and then by rule.
        Null text is treated as empty, texts are never truncated, and rows with null or duplicate keys are reported
        like any other. Empty input returns no rows.
        """
        text = coalesce("text", lit(""))
        texts = docs.select(
            struct(*key_cols).alias("place"),
            content_hash(text).alias("blob"),
            text.alias("text"),
        )
        locations = settle(texts.drop("text"))
        self._scan_unseen(texts, locations, rules)
        return locations.join(
            prepare_lookup(self._findings(rules)), "blob", "left"
        ).select(
            "place.*",
            lower(F.hex("blob")).alias("blob"),
            coalesce("findings", array().cast(_FINDINGS_TYPE)).alias("findings"),
        )

    def _scan_unseen(
        self, texts: DataFrame, locations: DataFrame, rules: Sequence[SecretRule]
    ) -> None:
        manifest_version, state = self._manifest.latest()
        empty_array = array().cast("array<string>")
        # Read each blob's text from one location, so a heavily duplicated blob is not a hot key in the join below.
        location_hash = xxhash64("place").alias("carrier")
        distinct_blobs = locations.groupBy("blob").agg(
            F.min(location_hash).alias("carrier")
        )
        cached = (
            self.scans()
            .groupBy("blob")
            .agg(flatten(collect_set("rules")).alias("done"))
        )
        pending_rules = array_except(
            lit([rule.version for rule in rules]), coalesce("done", empty_array)
        )
        pending = distinct_blobs.join(cached, "blob", "left").select(
            "blob", "carrier", pending_rules.alias("rules")
        )
        pending, stats = prepare_lookup_with_stats(
            pending.filter(size("rules") > 0), count=count("*")
        )
        if stats["count"]:
            to_scan = (
                texts.select("blob", location_hash, "text")
                .join(pending, ["blob", "carrier"])
                .drop("carrier")
            )
            run_name = unique_name(f"run-{manifest_version + 1}")
            map_text_batches(
                to_scan, lambda batch: _scan_batch(batch, rules), _SCANS_SCHEMA
            ).write.parquet(self._folder / run_name)
            self._manifest.commit(
                manifest_version, {"runs": [*state.get("runs", []), run_name]}
            )

    def _findings(self, rules: Sequence[SecretRule]) -> DataFrame:
        """Return the cached findings of the given rule versions, omitting blobs that have none."""
        rank = array_position(lit([rule.version for rule in rules]), col("rule")).cast(
            "int"
        )
        matches = (
            self.scans()
            .select("blob", inline("matches"))
            .withColumn("rank", rank)
            .filter("rank > 0")
        )
        kind = element_at(lit([rule.kind for rule in rules]), col("rank"))
        finding = struct(kind.alias("kind"), "start", "end", "value_start").alias(
            "finding"
        )
        sorted_findings = sort_array(collect_set(struct("start", "rank", finding)))
        return matches.groupBy("blob").agg(sorted_findings["finding"].alias("findings"))


def _scan_batch(batch: pa.RecordBatch, rules: Sequence[SecretRule]) -> Columns:
    row_indices = pc.list_parent_indices(batch["rules"])
    pending_versions = batch["rules"].flatten()
    matches = [[] for _ in range(batch.num_rows)]
    for rule in rules:
        version = rule.version
        rows = row_indices.filter(pc.equal(pending_versions, version))
        rows = rows.filter(
            pc.match_substring_regex(batch["text"].take(rows), rule.hint)
        )
        for row in np.asarray(rows):
            text = batch["text"][row].as_buffer().to_pybytes().decode(errors="replace")
            matches[row] += [(version, *span) for span in rule.spans(text)]
    return {"blob": batch["blob"], "rules": batch["rules"], "matches": matches}


def redact_documents(
    docs: DataFrame, scanned: DataFrame, placeholder: str = "<SECRET>"
) -> DataFrame:
    """Replace each detected secret value in ``docs`` with ``placeholder``. Overlapping values share one placeholder."""
    value_spans = scanned.select("doc_id", inline("findings")).withColumn(
        "start", col("value_start")
    )
    return rewrite_documents(docs, value_spans, placeholder)
