"""Token counts of texts under a byte-level BPE tokenizer, without merging most of them.

Most words of a text are whole vocabulary entries.  Before the job starts, every vocabulary string is
encoded alone; those that give exactly one token form the shortcut table.  Counting then splits a text
into pre-tokens and adds one for each pre-token in the table.  Only the others are merged.
"""

from __future__ import annotations

import json
import unicodedata
from functools import lru_cache

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType
from tokenizers import Tokenizer

from hirescope.llm.arrow import map_rows

# The split rule of byte-level BPE. White space is spelled out, as `\s` differs between regex engines.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PRE_TOKEN = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")

#: Lengths remembered per process besides the shortcut table; the memory is emptied when full.
REMEMBERED = 250_000


@lru_cache(maxsize=1)
def later_characters() -> frozenset[str]:
    """Letters, numbers and marks that are not in Unicode 3.2.

    Python, its regex package and the tokenizers library each know another version of Unicode.  They agree on older
    characters, so only texts with one of these rare ones are cut and normalised by the library itself.
    """
    known = regex.findall(r"[\p{L}\p{N}\p{M}]", "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000)))))
    return frozenset(c for c in known if unicodedata.ucd_3_2_0.category(c) == "Cn")


def has_later_characters(text: str) -> bool:
    return not text.isascii() and not later_characters().isdisjoint(text)


def byte_characters() -> dict[int, int]:
    """How byte-level BPE writes bytes: printable ones as themselves, the others as characters from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return {byte: 256 + i for i, byte in enumerate(sorted({*range(256)} - shown))}


class TokenCounter(dict):
    """Tokens per pre-token: one for strings proven to be whole tokens, merged on demand for the rest."""

    def __init__(self, tokenizer_json: str):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model, self.cut, self.characters = tokenizer.model, tokenizer.pre_tokenizer, byte_characters()
        special = sorted((t["content"] for t in json.loads(tokenizer_json)["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special)) or "(?!)")
        strings = [tokenizer.decoder.decode([token]) for token in tokenizer.get_vocab(with_added_tokens=False)]
        alone = tokenizer.encode_batch(strings, add_special_tokens=False)
        self.whole = {s: 1 for s, e in zip(strings, alone) if len(e.ids) == 1 and PRE_TOKEN.fullmatch(s)}
        super().__init__(self.whole)

    def __missing__(self, piece: str) -> int:
        if len(self) >= len(self.whole) + REMEMBERED:
            self.clear()
            self.update(self.whole)
        merged = self.model.tokenize(piece.encode().decode("latin-1").translate(self.characters))
        self[piece] = length = len(merged)
        return length

    def pre_tokens(self, text: str) -> list[str]:
        if has_later_characters(text):
            return [text[start:end] for _, (start, end) in self.cut.pre_tokenize_str(text)]
        return PRE_TOKEN.findall(text)

    def count(self, text: str) -> int:
        """Tokens of a text; special strings count as one token each."""
        parts = self.special.split(text)
        return len(parts) - 1 + sum(sum(map(self.__getitem__, self.pre_tokens(part))) for part in parts)


@lru_cache(maxsize=2)
def token_counter(tokenizer_json: str) -> TokenCounter:
    return TokenCounter(tokenizer_json)


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every text, and whether the tokens exceed ``limit``.

    Returns doc_id, n_bytes, n_tokens, over_limit: one row per input row, repeated rows included.  A null
    text counts as empty.  ``tokenizer_json`` is the content of a tokenizer file; it travels with the job,
    so executors need no copy of the file.
    """
    schema = StructType([StructField("doc_id", LongType()), StructField("n_bytes", LongType()),
                         StructField("n_tokens", LongType()), StructField("over_limit", BooleanType())])
    shipped = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def start():
        count = token_counter(shipped.value).count

        def row(doc_id, text):
            text = text or ""
            n = count(text)
            yield doc_id, len(text.encode()), n, n > limit

        return row

    return map_rows(docs.withColumn("doc_id", F.col("doc_id").cast("long")), ["doc_id", "text"], schema, start)
