"""Detect and redact credentials in text, including multi-part credentials.

A strong candidate, such as a long token, is always reported. A weak one, such as a short password,
a username or an endpoint, is reported only if a complementary candidate occurs nearby.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.llm.steps import materialise, use_small_batches

MASK = "<REDACTED>"


class SecretKind(NamedTuple):
    """A detection rule for one kind of secret.

    The candidate is the pattern's capture group, or the full match if there is no group. It must be
    at least `min_length` characters long.
    """

    name: str
    role: str
    pattern: str
    min_length: int = 0
    is_weak: bool = False


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_NON_PLACEHOLDER_VALUE = r"""[^\s"',;<{\[$*][^\s"',;]{3,}"""
_USER = r"user(?:_?name)?|login|client_?id|account(?:_?name|_?id)?|access_?key_?id"
_URL = r"(?:https?|s?ftp|ssh|postgres(?:ql)?|mysql|mongodb(?:\+srv)?|rediss?|amqps?|ldaps?|s3)://"
_HOST = r"[A-Za-z0-9](?:[A-Za-z0-9.-]*[A-Za-z0-9])?(?::[0-9]+)?"

# Spans with the same start offset are listed in this order.
SECRET_KINDS = (
    SecretKind(
        "assign",
        "password",
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT}([A-Za-z0-9+/_.=-]+)",
        min_length=12,
    ),
    SecretKind("access", "identifier", r"AKIA[A-Z0-9]+", min_length=18),
    SecretKind("hex", "key", r"[0-9a-f]{16,}"),
    SecretKind(
        "short_password",
        "password",
        rf"(?i:password|passwd|pwd|secret|token|api_?key){_ASSIGNMENT}({_NON_PLACEHOLDER_VALUE})",
        is_weak=True,
    ),
    SecretKind(
        "url_password", "password", r"//[^\s/:@]{1,128}:([^\s/@]{1,256})@", is_weak=True
    ),
    SecretKind("opaque", "key", r"[A-Za-z0-9+/]{40,}={0,2}", is_weak=True),
    SecretKind(
        "login",
        "identifier",
        rf"(?i:{_USER}){_ASSIGNMENT}([A-Za-z0-9_.@-]{{2,}})",
        is_weak=True,
    ),
    SecretKind(
        "endpoint",
        "endpoint",
        rf"(?i:{_URL}(?:[^\s/@]{{1,400}}@)?|(?:host(?:name)?|server){_ASSIGNMENT})({_HOST})",
        is_weak=True,
    ),
)

# The roles each role can link to. A bare key near an endpoint is usually just a checksum.
COMPLEMENTARY_ROLES = {
    "password": ["identifier", "endpoint"],
    "key": ["identifier"],
    "identifier": ["password", "key"],
    "endpoint": ["password"],
}

# A scope ends at a blank line or at a config file's [section] header.
_SCOPE_BREAK = re.compile(r"\n[ \t\r]*\n|\n\[[^\]\n]*\][ \t\r]*(?=\n)")
_PATTERNS = [re.compile(kind.pattern, re.ASCII) for kind in SECRET_KINDS]
_ANY_SECRET = "|".join(
    k.pattern for k in SECRET_KINDS if k.role in ("password", "key") or not k.is_weak
)
_PART_FIELDS = ("start", "kind_no", "end", "scope", "match_start")
_PART = pa.struct(dict.fromkeys(_PART_FIELDS, pa.int32()))


def find_secrets(documents: DataFrame, reach: int = 200) -> DataFrame:
    """Return one row per detected span: `doc_id`, `text_hash`, `kind`, `start`, `end` and links.

    A span covers only the value; the full match, including any name it is assigned to, begins at
    `match_start`. Offsets are in code points, and `end` is exclusive. Two candidates are linked if
    they have complementary roles, share a scope and are at most `reach` characters apart.
    `linked_kinds` lists the kinds a span is linked to; `is_weak` spans without a link are dropped.

    Null and empty texts have no spans, and long texts are scanned in full. Duplicate rows are
    reported once. `text_hash` distinguishes texts with duplicate or null ids. Other columns are
    ignored. Empty input produces an empty result.
    """
    use_small_batches(documents.sparkSession)
    fields_ddl = ", ".join(f"{name}: int" for name in _PART_FIELDS)
    candidates_udf = F.arrow_udf(_find_candidates, f"array<struct<{fields_ddl}>>")
    matches = documents.select(
        F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("document"),
        F.inline_outer(candidates_udf(F.make_valid_utf8("text"))),
    )
    candidates = materialise(
        matches.where(F.col("start").isNotNull()).distinct()
    ).withColumns(
        {
            "kind": _kind_attribute("name"),
            "role": _kind_attribute("role"),
            "is_weak": _kind_attribute("is_weak"),
        }
    )
    return (
        _interval_join(candidates, reach)
        .groupBy("document", "kind", "start", "end", "is_weak", "match_start")
        .agg(F.sort_array(F.collect_set("linked_kind")).alias("linked_kinds"))
        .where("NOT is_weak OR size(linked_kinds) > 0")
        .select(
            "document.*",
            "kind",
            "start",
            "end",
            "is_weak",
            "linked_kinds",
            "match_start",
        )
    )


def redact_secrets(
    documents: DataFrame, mask: str = MASK, reach: int = 200
) -> DataFrame:
    """Replace each span of `text` reported by `find_secrets` with `mask`.

    All rows and columns are preserved, and overlapping spans are merged into one mask. Only texts
    containing a candidate are shuffled; the rest, including nulls, pass through unchanged.
    """
    use_small_batches(documents.sparkSession)
    has_candidate = F.arrow_udf(_may_contain_secret, "boolean")(
        F.make_valid_utf8("text")
    )
    candidate_docs = materialise(
        documents.where(has_candidate).select(F.struct("*").alias("row"))
    )
    spans = (
        find_secrets(candidate_docs.select("row.doc_id", "row.text"), reach)
        .groupBy(F.struct("doc_id", "text_hash").alias("document"))
        .agg(F.sort_array(F.collect_list(F.array("start", "end"))).alias("spans"))
    )

    @F.arrow_udf("string")
    def mask_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array(
            [
                mask.join(_text_outside_spans(text, doc_spans or []))
                for text, doc_spans in pairs
            ],
            pa.string(),
        )

    document_key = F.struct("row.doc_id", F.xxhash64("row.text").alias("text_hash"))
    redacted_text = mask_spans(F.make_valid_utf8("row.text"), "spans")
    redacted = (
        candidate_docs.withColumn("document", document_key)
        .join(spans.hint("merge"), "document", "left")
        .select(F.col("row").withField("text", redacted_text).alias("row"))
    )
    return documents.where(~has_candidate).union(redacted.select("row.*"))


def _kind_attribute(field: str) -> Column:
    return F.lit([getattr(kind, field) for kind in SECRET_KINDS])[F.col("kind_no")]


def _interval_join(candidates: DataFrame, reach: int) -> DataFrame:
    """Left join each candidate to complementary candidates within `reach`, adding `linked_kind`.

    The join key includes an offset bin about `reach` wide, so even a text with many secrets
    produces only a few pairs per candidate.
    """

    def explode_bins(margin: int) -> Column:
        lower = F.col("start") - margin
        upper = F.col("end") + margin
        return F.explode(
            F.sequence(F.floor(lower / (reach + 1)), F.floor(upper / (reach + 1)))
        )

    left = candidates.withColumn("bin", explode_bins(reach)).alias("one")
    right = candidates.withColumn("bin", explode_bins(0)).alias("other")
    complements = F.create_map(
        *(F.lit(item) for pair in COMPLEMENTARY_ROLES.items() for item in pair)
    )
    conditions = [
        *(
            F.col(f"one.{key}") == F.col(f"other.{key}")
            for key in ("document", "scope", "bin")
        ),
        F.array_contains(complements[F.col("one.role")], F.col("other.role")),
        F.col("other.start") <= F.col("one.end") + reach,
        F.col("one.start") <= F.col("other.end") + reach,
    ]
    joined = left.join(right.hint("merge"), conditions, "left")
    return joined.select("one.*", F.col("other.kind").alias("linked_kind"))


def _may_contain_secret(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, _ANY_SECRET).fill_null(False)


def _find_candidates(texts: pa.Array) -> pa.Array:
    """Rule out most texts with a fast prefilter, then scan the rest with each kind's pattern."""
    candidates = [None] * len(texts)
    for index in pc.indices_nonzero(_may_contain_secret(texts)).to_pylist():
        candidates[index] = _extract_parts(texts[index].as_py())
    return pa.array(candidates, pa.list_(_PART))


def _extract_parts(text: str) -> list[tuple[int, ...]]:
    scope_ends = [match.start() for match in _SCOPE_BREAK.finditer(text)]
    candidates, seen = [], set()
    for kind_no, (kind, pattern) in enumerate(zip(SECRET_KINDS, _PATTERNS)):
        for match in pattern.finditer(text):
            start, end = span = match.span(pattern.groups)
            if end - start < kind.min_length:
                continue
            if kind.is_weak and (span in seen or _is_plain_word(kind, text[start:end])):
                continue
            seen.add(span)
            candidates.append(
                (start, kind_no, end, bisect_right(scope_ends, start), match.start())
            )
    return candidates


def _is_plain_word(kind: SecretKind, value: str) -> bool:
    """Detect false-positive keys: a random key has mixed case after its first character."""
    return kind.role == "key" and value[1:] in (value[1:].lower(), value[1:].upper())


def _text_outside_spans(text: str, spans: list[list[int]]) -> list[str]:
    """Return the substrings before, between and after the sorted, possibly overlapping spans."""
    substrings, position = [], 0
    for start, end in spans:
        if start > position or not substrings:
            substrings.append(text[position:start])
        position = max(position, end)
    return [*substrings, text[position:]]
