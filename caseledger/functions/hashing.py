"""Content hashes of extracted records.

A record's hash is the lower-case hex MD5 of its canonical JSON text: keys
sorted at every level, ', ' between items, ': ' after keys, every character
outside printable ASCII as a lower-case \\u escape. The text is put together
from Spark functions, so that hashing stays in the query's generated code.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F

# The names that a record is hashed under: those of single texts and of lists.
TEXT_FIELDS = ("ad_damnum", "calendar", "case_number", "case_type", "court", "division", "filing_date")
LIST_FIELDS = ("attorneys", "defendants", "plaintiffs")
EVENT_FIELDS = ("comments", "date", "description")


def quoted(text: Column) -> Column:
    """``text`` as a JSON string, or null. Escapes have upper-case digits."""
    return F.btrim(F.to_json(F.array(text), {"writeNonAsciiCharacterAsCodePoint": "true"}), F.lit("[]"))


def json_list(items: Column, item: Callable[[Column], Column]) -> Column:
    return F.coalesce(F.concat(F.lit("["), F.array_join(F.transform(items, item), ", "), F.lit("]")), F.lit("null"))


def json_object(fields: dict[str, Column]) -> Column:
    """A JSON object from the JSON texts of its fields."""
    items = [F.concat(F.lit(f'"{name}": '), fields[name]) for name in sorted(fields)]
    return F.concat(F.lit("{"), F.concat_ws(", ", *items), F.lit("}"))


def canonical_md5(json_text: Column) -> Column:
    """MD5 of a JSON text after its escapes are put in their canonical form."""
    text = F.replace(json_text, F.lit("\x7f"), F.lit("\\u007f"))
    # An escape, another escaped character, or what stands between them.
    parts = F.regexp_extract_all(text, F.lit(r"(\\u[0-9A-F]{4}|\\.|[^\\]++)"), F.lit(1))
    lowered = F.array_join(F.transform(parts, lambda p: F.when(p.startswith("\\u"), F.lower(p)).otherwise(p)), "")
    return F.md5(F.when(F.contains(text, F.lit("\\u")), lowered).otherwise(text))


def record_hash(*, prefix: str = "") -> Column:
    """Hash of a case record from its columns (raw values, ``hash`` excluded)."""

    def event(e: Column) -> Column:
        return F.when(e.isNull(), F.lit("null")).otherwise(json_object({name: quoted(e[name]) for name in EVENT_FIELDS}))

    return canonical_md5(json_object(
        {name: quoted(F.col(prefix + name)) for name in TEXT_FIELDS}
        | {name: json_list(F.col(prefix + name), quoted) for name in LIST_FIELDS}
        | {"events": json_list(F.col(prefix + "events"), event)}))


def call_hash(fields: Column, calendar: Column) -> Column:
    """Hash of a hearing row: its header-to-cell map plus key 'Calendar'
    (the calendar column, replacing any 'Calendar' cell). Null without a map."""
    merged = F.map_concat(
        F.map_filter(fields, lambda k, v: k != F.lit("Calendar")),
        F.create_map(F.lit("Calendar"), calendar))
    items = F.transform(F.array_sort(F.map_entries(merged)),
                        lambda e: F.concat(quoted(e["key"]), F.lit(": "), quoted(e["value"])))
    return canonical_md5(F.concat(F.lit("{"), F.array_join(items, ", "), F.lit("}")))
