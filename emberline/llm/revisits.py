"""Resolve "304 Not Modified" revisit records in a web archive to their original content."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.shapes import let
from emberline.llm.steps import materialise
from emberline.llm.urls import canonical_url
from emberline.llm.warc import header_value, parse_records
from emberline.operators.joins import skew_join
from emberline.operators.ranking import with_running_totals

# The headers that a 304 response may update (RFC 9110, 15.4.5, and RFC 9111, 4.3.4). Headers that
# describe the stored bytes, such as Content-Length and Content-Encoding, are excluded.
UPDATABLE_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in raw WARC `record`s, with `headers` and `payload`.

    The original is the latest full response (status 200, not truncated) captured before the
    revisit under the same canonical URL. Timestamp ties are broken by the greatest record id.
    The `outcome` is one of:

    - `resolved`: the ETags match, falling back to the Last-Modified dates;
    - `unverified`: the records have no validator in common and no conflicting metadata;
    - `mismatch`: a validator, the payload digest or the referenced record id differs;
    - `no_original`: there is no earlier full response;
    - `malformed`: the revisit's URL or date is missing or unparseable.

    The first two outcomes get the original's payload, which may be empty, and its header lines
    updated from the revisit. Records are deduplicated. Null records, other record types and extra
    columns are ignored. Empty input produces an empty result.
    """
    parsed = parse_records(records)
    is_full_response = F.expr(
        "record_type = 'response' AND status = 200 AND NOT is_truncated"
    )
    is_revisit = (F.col("record_type") == "revisit") & F.coalesce(
        F.col("profile").contains("server-not-modified"), F.col("status") == 304
    )
    captures = materialise(
        parsed.select(
            F.when(is_full_response, 1).when(is_revisit, 0).alias("n_full"),
            canonical_url(F.col("target_uri")).alias("url"),
            *(
                "captured_at",
                "record_id",
                "capture",
                "refers_to",
                "payload_digest",
                "http_head",
            ),
        )
    ).where("n_full IS NOT NULL")

    use_original = F.col("outcome").isin("resolved", "unverified")
    payload_key = F.when(use_original, F.col("original.capture")).otherwise(
        F.col("capture")
    )
    revisits = materialise(
        _with_latest_original(captures.distinct())
        .withColumn("outcome", _outcome())
        .select(
            *("record_id", "url", "captured_at", "outcome"),
            F.col("original.record_id").alias("original_id"),
            F.col("original.captured_at").alias("original_captured_at"),
            F.when(use_original, _merged_headers()).alias("headers"),
            payload_key.alias("source"),
        )
    )
    # Join payloads last so they are shuffled only once. Unresolved revisits use their own digest as
    # the join key, which matches nothing and avoids the skew that null keys would cause.
    payloads = parsed.where("record_type = 'response'").selectExpr(
        "capture AS source", "payload"
    )
    return skew_join(revisits, payloads, ["source"], "left", one_partner=True).drop(
        "source"
    )


def _with_latest_original(captures: DataFrame) -> DataFrame:
    """As-of join each revisit to the latest earlier full response, if any, as `original`.

    A running count of each URL's full responses gives a response and its subsequent revisits the
    same version number. The count is computed in slices, so a hot URL is spread across tasks.
    """
    has_url_and_time = F.col("url").isNotNull() & F.col("captured_at").isNotNull()
    order_by = ["captured_at", "n_full", "record_id", "capture"]
    versioned = materialise(
        with_running_totals(
            captures.where(has_url_and_time), ["url"], order_by, ["n_full"]
        )
    )
    original = F.struct(
        "record_id", "captured_at", "capture", "payload_digest", "http_head"
    )
    join_keys = ["url", "n_full_so_far"]
    originals = versioned.where("n_full = 1").select(
        *join_keys, original.alias("original")
    )
    joined = skew_join(versioned.where("n_full = 0"), originals, join_keys, "left")
    malformed = captures.where(~has_url_and_time).where("n_full = 0")
    return joined.unionByName(malformed, allowMissingColumns=True)


def _outcome() -> Column:
    def extract_validators(head_col: str) -> tuple[Column, Column]:
        """Return ETag and Last-Modified. ETags use weak comparison, as for If-None-Match."""
        etag = F.regexp_replace(header_value(head_col, "ETag"), r"\AW/", "")
        return etag, header_value(head_col, "Last-Modified")

    validator_pairs = zip(
        extract_validators("http_head"), extract_validators("original.http_head")
    )
    checks = [
        F.coalesce(*(revisit == original for revisit, original in validator_pairs)),
        F.col("payload_digest") == F.col("original.payload_digest"),
        F.col("refers_to") == F.col("original.record_id"),
    ]
    all_match = F.least(*checks)
    return (
        F.when(F.col("url").isNull() | F.col("captured_at").isNull(), "malformed")
        .when(F.col("original").isNull(), "no_original")
        .when(all_match, "resolved")
        .when(~all_match, "mismatch")
        .otherwise("unverified")
    )


def _merged_headers() -> Column:
    def extract_headers(head_col: str) -> Column:
        return F.regexp_extract_all(head_col, F.lit(r"\n([^\r\n]+)"), 1)

    def get_header_name(line: Column) -> Column:
        return F.lower(F.substring_index(line, ":", 1))

    updatable_pattern = F.lit(rf"\n((?i:{'|'.join(UPDATABLE_HEADERS)}):[^\r\n]*)")

    def apply_updates(updates: Column) -> Column:
        def has_no_update(line: Column) -> Column:
            return ~F.array_contains(
                F.transform(updates, get_header_name), get_header_name(line)
            )

        return F.concat(
            F.filter(extract_headers("original.http_head"), has_no_update), updates
        )

    return let(F.regexp_extract_all("http_head", updatable_pattern, 1), apply_updates)
