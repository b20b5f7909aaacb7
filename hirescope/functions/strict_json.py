"""Parse text that must be one JSON value and nothing else."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirescope.functions.once import computed_once

_END = "_read_to_the_end"


def one_json(text: Column, opening: str, ddl: str) -> Column:
    """The value of a text that is one JSON object (``opening`` is '{') or array ('['), else null.

    Spark's parser stops after the first value.  So the text is parsed as a member of an outer object, whose
    last member can only be read if nothing but white space or further members follow the value.  Where the text
    could hold further members, it must also be the only element of an array.
    """
    outer = F.from_json(F.concat(F.lit('{"value":'), text, F.lit(f',"{_END}":true}}')),
                        f"struct<value: {ddl}, {_END}: boolean>", {"allowSingleQuotes": "false"})
    members = text.rlike({"{": r"\}", "[": r"\]"}[opening] + r'\s*,\s*"')
    alone = F.size(F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>")) == 1
    whole = F.when(members, alone).otherwise(True)
    value = computed_once(outer, lambda read: F.when(read[_END] & whole, read["value"]))
    return F.when(text.rlike(r"^\s*" + "\\" + opening), value)
