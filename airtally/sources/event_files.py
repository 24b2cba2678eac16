"""Parser for the collectors' JSON event files: ``{"<any key>": [event, ...], ...}``.

Top-level keys are data, not columns, so each file is parsed as a map, without schema inference.
Every value is read as a string, so integers of any length keep their precision. A value or element
of the wrong type becomes null without affecting the others. Duplicate top-level keys are all kept,
so no event is lost; for duplicate fields within an event, the last value is used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from airtally.functions.expressions import with_pushdown_barrier
from airtally.schemas import EVENT_SCHEMA

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(("maxStringLen", "maxNumLen"), str(2**31 - 1)),
}
# Read as a string, an array or object is indistinguishable from a string containing its JSON. So
# strings starting with a bracket, brace or tilde are escaped with a tilde prefix, removed later.
_OPENING_QUOTE_PATTERN = r'"(?<!\\")'
_NEEDS_MARKER_PATTERN = _OPENING_QUOTE_PATTERN + r"(?=[\[{~]|\\u00(?i:5b|7b|7e))"


def parse_event_files(files: DataFrame, fields: StructType = EVENT_SCHEMA) -> DataFrame:
    """Add ``content``, an array of (``key``, ``events``); null unless the body is one JSON object.

    Parsing the event ``fields`` is expensive, so pass an empty schema to only count events.
    """

    def parse_entry(entry: Column) -> Column:
        events = F.when(
            entry["value"].startswith("["), _parse_array(entry["value"], fields)
        )
        return F.struct(
            F.regexp_replace(entry["key"], "^~", "").alias("key"),
            events.alias("events"),
        )

    # The parser stops after the first value and ignores trailing content. To detect that, wrap the
    # body in a two-element array whose second element is a sentinel keyed by the body's hash.
    sentinel = F.xxhash64("body").cast("string")
    escaped = F.regexp_replace("body", _NEEDS_MARKER_PATTERN, '"~')
    wrapped = F.concat(F.lit("["), escaped, F.lit(',{"'), sentinel, F.lit('":0}]'))
    values = F.from_json(wrapped, "array<map<string, string>>", _STRICT_JSON_OPTIONS)
    is_valid = (F.array_size("values") == 2) & F.map_contains_key(
        F.get("values", 1), sentinel
    )
    content = F.when(
        is_valid, F.transform(F.map_entries(F.get("values", 0)), parse_entry)
    )
    parsed = files.withColumn("values", with_pushdown_barrier(values))
    return parsed.withColumn("content", with_pushdown_barrier(content)).drop("values")


def _parse_array(escaped: Column, fields: StructType) -> Column:
    """Parse a JSON array. A non-object element fails the whole parse, so retry with those nulled."""

    def parse(json_array: Column) -> Column:
        stripped = F.regexp_replace(json_array, _OPENING_QUOTE_PATTERN + "~", '"')
        unescaped = F.when(json_array.contains('"~'), stripped).otherwise(json_array)
        return F.from_json(unescaped, ArrayType(fields), _STRICT_JSON_OPTIONS)

    elements = F.from_json(escaped, "array<string>", _STRICT_JSON_OPTIONS)
    objects = F.transform(
        elements, lambda x: F.when(x.startswith("{"), x).otherwise("null")
    )
    sanitized = F.concat(F.lit("["), F.array_join(objects, ","), F.lit("]"))
    return F.coalesce(parse(escaped), parse(sanitized))


def extract_file_elements() -> Column:
    """Return all elements of a parsed file's top-level arrays, with null for non-event elements."""
    return F.flatten(F.array_compact("content.events"))


def extract_file_events() -> Column:
    """Return the array of a parsed file's events, or null for an invalid file."""
    return F.array_compact(extract_file_elements())


def skipped_key_names() -> Column:
    """Return the top-level keys of a parsed file whose values are not arrays."""
    return F.filter("content", lambda entry: entry["events"].isNull())["key"]


def flatten_events(parsed: DataFrame) -> DataFrame:
    """Explode parsed files into one row per event, with its ten fields as strings."""
    return parsed.select(F.inline(extract_file_events()))


def with_file_stats(parsed: DataFrame) -> DataFrame:
    """Add each parsed file's ``status`` and counts of keys, events, and skipped keys and elements."""

    def size_or_zero(values: Column) -> Column:
        return F.coalesce(F.array_size(values), F.lit(0)).cast("long")

    event_count = size_or_zero(extract_file_events())
    status = F.when(F.col("content").isNull(), "invalid").when(event_count > 0, "ok")
    return parsed.withColumns(
        {
            "status": status.otherwise("no_events"),
            "key_count": size_or_zero(F.col("content")),
            "skipped_keys": size_or_zero(skipped_key_names()),
            "event_count": event_count,
            "skipped_elements": size_or_zero(extract_file_elements()) - event_count,
        }
    )
