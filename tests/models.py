"""Plain-Python statements of what the jobs compute, row by row, used as brute-force checks."""

from __future__ import annotations

import datetime as dt
import re

TAG = re.compile(r"<[^>]+>")


def iso_date(text):
    if text is None:
        return None
    if (re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text) or re.fullmatch(r"[0-9]{8}", text)
            or re.fullmatch(r"[0-9]{4}-W[0-9]{2}-[1-7]", text)):
        try:
            return dt.date.fromisoformat(text)
        except ValueError:
            return None
    return None


def lenient_date(text):
    """iso_date, else the UTC day of an ISO datetime (Z or +hh:mm offset; none is UTC here), else
    of epoch seconds written with nine or ten digits."""
    strict = iso_date(text)
    if strict is not None or text is None:
        return strict
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?",
                    text):
        try:
            stamp = dt.datetime.fromisoformat(text)
        except ValueError:
            return None
        if stamp.tzinfo is not None:
            stamp = stamp.astimezone(dt.timezone.utc)
        return stamp.date()
    if re.fullmatch(r"[0-9]{9,10}", text):
        try:
            return dt.datetime.fromtimestamp(float(text), dt.timezone.utc).date()
        except (OverflowError, ValueError, OSError):
            return None
    return None


def display_text(text):
    if not text:
        return ""
    return re.sub(r"\s+", " ", TAG.sub("", text)).strip()


def skills_named(text, dictionary: dict[str, list[str]]) -> set[str]:
    if text is None:
        return set()
    lowered = text.lower()
    return {skill for skill, terms in dictionary.items()
            if any(re.search(r"(?<!\w)" + re.escape(t) + r"(?!\w)", lowered) for t in terms)}


def blank(v) -> bool:
    return v is None or v == ""


def insert_if_absent(rows, stored=()):
    """Sequential insert-if-absent: rows are (key, hash, url) in load order; returns kept keys."""
    kept_pairs = {(h, u) for h, u in stored}
    kept_hashes = {h for h, _ in stored}
    out = []
    for key, h, url in rows:
        if blank(url):
            if h in kept_hashes:
                continue
        elif (h, url) in kept_pairs:
            continue
        kept_pairs.add((h, url))
        kept_hashes.add(h)
        out.append(key)
    return out
