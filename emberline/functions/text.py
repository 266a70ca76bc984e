"""CSV parsing, strict JSON parsing and identifier formatting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from emberline.functions.shapes import let

SHORT_ID_LENGTH = 8

CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def quoted(name: str) -> str:
    """Escape and backtick-quote a column or table name for use in SQL or `col`."""
    return f"`{name.replace('`', '``')}`"


def short_id(identifier: Column) -> Column:
    """Return an id prefix for display. Prefixes can collide, so never group or join on them."""
    return F.substring(identifier, 1, SHORT_ID_LENGTH)


def parse_csv_fields(line: Column) -> Column:
    """Split a CSV line into a variable-length array of unquoted, untrimmed fields."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.like('"%"'), unescaped).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(CSV_FIELD_PATTERN)
    )
    return F.when(line.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(line, ",")
    )


def parse_json_object(text: Column, field_names: Sequence[str]) -> Column:
    """Parse the given top-level fields as strings; null unless `text` is one strict JSON object.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is
    wrapped in an array and followed by a sentinel object containing the text's hash. The sentinel
    is the second element only if nothing follows the original object.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(f',{{"{field_names[0]}":"'), sentinel, F.lit('"}]')
    )
    fields_ddl = ", ".join(f"`{name}`: string" for name in field_names)
    parsed = F.from_json(
        wrapped_json, f"array<struct<{fields_ddl}>>", _STRICT_JSON_OPTIONS
    )

    def extract_single_object(items: Column) -> Column:
        return F.when(
            (F.size(items) == 2) & (F.get(items, 1)[field_names[0]] == sentinel),
            F.get(items, 0),
        )

    return let(parsed, extract_single_object)
