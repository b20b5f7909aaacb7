"""Content keys: the version hash of a payload, the cross-board fingerprint of a job, and the
MD5 keys one board derives for its items."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirescope.functions.dates import iso_date
from hirescope.functions.once import computed_once
from hirescope.functions.text import strip_ws

# Keys of the version hash, in the sorted order they are serialized.
VERSION_HASH_KEYS = ("company", "description", "external_id", "location", "posted_at", "source", "title", "url")

# Jackson writes control characters as \u00XX with upper-case hex, Python's json with lower
# case; these are the escapes whose hex digits differ.
_UPPER_HEX_ESCAPES = ("000B", "000E", "000F", "001A", "001B", "001C", "001D", "001E", "001F")


def _lower_control_escapes(json_text: Column) -> Column:
    def lowered(text: Column) -> Column:
        fixed = text
        for code in _UPPER_HEX_ESCAPES:
            # Only a backslash that is not itself escaped starts an escape sequence.
            fixed = F.regexp_replace(fixed, r"(?<!\\)((?:\\\\)*)\\u" + code, "$1\\\\u" + code.lower())
        return F.when(text.rlike(r"\\u00[01][0-9A-F]"), fixed).otherwise(text)

    return computed_once(json_text, lowered)


def compact_json(fields: dict[str, Column]) -> Column:
    """Compact JSON object text (',' and ':' separators, keys in the given order, nulls written,
    non-ASCII unescaped) as Python's ``json.dumps(..., separators=(',', ':'), ensure_ascii=False)``."""
    struct = F.struct(*[col.alias(name) for name, col in fields.items()])
    return _lower_control_escapes(F.to_json(struct, {"ignoreNullFields": "false"}))


def version_hash(source: Column, external_id: Column, url: Column, title: Column, company: Column,
                 location: Column, description: Column, posted_at: Column) -> Column:
    """Lower-case hex SHA-256 of the compact sorted-key JSON of the eight payload fields."""
    values = {
        "company": company, "description": description, "external_id": external_id, "location": location,
        "posted_at": posted_at, "source": source, "title": title, "url": url,
    }
    return F.sha2(compact_json({k: values[k].cast("string") for k in VERSION_HASH_KEYS}), 256)


def version_hash_of_object(values: Column) -> Column:
    """Version hash of a JSON object given as map<string,variant>: values keep their JSON types, so the
    number 12, the fraction 12.0 and the text "12" differ."""
    def written(value: Column) -> Column:
        text = F.coalesce(F.to_json(value), F.lit("null"))
        # A decimal without decimals that would fit a whole number was written as a fraction.
        fraction = F.schema_of_variant(value).rlike(r"^DECIMAL\(([1-9]|1[0-8]),0\)$")
        return F.when(fraction, F.concat(text, F.lit(".0"))).otherwise(text)

    def members(read: Column) -> Column:
        return F.concat_ws(",", *(F.concat(F.lit(f'"{key}":'), written(read.getItem(key))) for key in VERSION_HASH_KEYS))

    return F.sha2(_lower_control_escapes(F.concat(F.lit("{"), computed_once(values, members), F.lit("}"))), 256)


def version_hash_of(df_cols=None) -> Column:
    """Version hash over the canonical payload columns of a DataFrame."""
    return version_hash(*(F.col(c) for c in ("source", "external_id", "url", "title", "company", "location",
                                               "description", "posted_at")))


def _fingerprint_part(col: Column) -> Column:
    return F.lower(strip_ws(F.coalesce(col, F.lit(""))))


def fingerprint(title: Column, company: Column, location: Column, posted_date: Column) -> Column:
    """Cross-board identity of a posting: SHA-256 of stripped, lower-cased title, company and
    location plus the parsed posting date (yyyy-mm-dd or ''), joined by '|'."""
    day = F.coalesce(F.date_format(posted_date, "yyyy-MM-dd"), F.lit(""))
    return F.sha2(F.concat_ws("|", _fingerprint_part(title), _fingerprint_part(company),
                              _fingerprint_part(location), day), 256)


def fingerprint_of_text_date(title: Column, company: Column, location: Column, posted_at_text: Column) -> Column:
    return fingerprint(title, company, location, iso_date(posted_at_text))


def url_key16(url: Column) -> Column:
    """First 16 hex digits of the MD5 of a URL, the board's fallback item id."""
    return F.substring(F.md5(url), 1, 16)
