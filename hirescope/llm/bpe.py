"""BPE encoding by dynamic programming over prefixes, and decoding.

A sequence of tokens is what BPE merging gives exactly when every adjacent pair is: merging the
strings of the two tokens gives these two tokens back.  So each prefix of a word has one possible last
token: the vocabulary string that ends there and is compatible with the last token of the prefix before
it.  A suffix automaton over the vocabulary lists the strings ending at every position, an array keeps
the last token of every prefix, and following it back from the end gives the ids.  The time is linear
in the length of a word, however long it is.
"""

from __future__ import annotations

import json
import struct
import unicodedata
from functools import cached_property, lru_cache

import ahocorasick
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType
from tokenizers import Tokenizer

from hirescope.llm.arrow import map_rows
from hirescope.llm.token_counts import SPACE, byte_characters, has_later_characters

#: Encoded words and tested pairs remembered per task; a memory is emptied when full.
REMEMBERED = 250_000


class PrefixEncoder:
    """Encodes single words, given in the tokenizer's byte characters, under its vocabulary and merges."""

    def __init__(self, model: dict):
        self.ids: dict[str, int] = model["vocab"]
        self.end = model.get("end_of_word_suffix") or ""
        self.tokens = {number: token for token, number in self.ids.items()}
        self.rank = {tuple(pair): i for i, pair in enumerate(model["merges"])}
        self.compatible: dict[int, bool] = {}
        self.automaton = ahocorasick.Automaton()
        for plain in {token.removesuffix(self.end) for token in self.ids} - {""}:
            inner, final = (self.ids.get(t) if self._merged(t) == [t] else None for t in (plain, plain + self.end))
            if inner is not None or final is not None:
                self.automaton.add_word(plain, (len(plain), inner, final))
        self.automaton.make_automaton()

    def _merged(self, text: str) -> list[str]:
        """What merging gives for a short string, always joining the pair of lowest rank first."""
        closed = bool(self.end) and text.endswith(self.end)
        symbols = list(text.removesuffix(self.end) if closed else text)
        if closed:
            symbols[-1:] = [symbols[-1] + self.end] if symbols else [self.end]
        rank, none = self.rank.get, len(self.rank)
        while len(symbols) > 1:
            ranks = [rank(pair, none) for pair in zip(symbols, symbols[1:])]
            best = min(ranks)
            if best == none:
                break
            at = ranks.index(best)
            symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
        return symbols

    def _fits(self, left: int, right: int) -> bool:
        """Whether merging the joined strings of two tokens gives these two tokens."""
        if len(self.compatible) >= REMEMBERED:
            self.compatible.clear()
        pair = [self.tokens[left], self.tokens[right]]
        fits = self.compatible[left << 32 | right] = self._merged("".join(pair)) == pair
        return fits

    def encode(self, word: str) -> list[int]:
        size, known = len(word), self.compatible.get
        last, back = [-1] * (size + 1), [0] * (size + 1)
        for at, (length, inner, final) in self.automaton.iter(word):  # the longest string at a position comes first
            stop = at + 1
            token = final if stop == size else inner
            if last[stop] >= 0 or token is None:
                continue
            start = stop - length
            if start:
                before = last[start]
                if before < 0:
                    continue
                fits = known(before << 32 | token)
                if not (self._fits(before, token) if fits is None else fits):
                    continue
            last[stop], back[stop] = token, start
        ids, at = [], size
        while at:
            ids.append(last[at])
            at = back[at]
        return ids[::-1]


class WordCodes(dict):
    """Packed ids and decoded text of normalised words, encoded on demand."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        content = json.loads(tokenizer_json)
        steps = [step["type"] for step in content["normalizer"]["normalizers"]]
        split, byte_level = content["pre_tokenizer"]["pretokenizers"]
        if steps != ["NFC", "Replace", "Lowercase"] or split["behavior"] != "Removed" or byte_level["type"] != "ByteLevel":
            raise ValueError("a tokenizer with lower-case words and dropped white space is needed")
        self.tokenizer_json = tokenizer_json
        self.words = regex.compile(split["pattern"]["Regex"].replace(r"[^\s", f"[^{SPACE}"))
        self.encoder = PrefixEncoder(content["model"])
        self.characters = byte_characters()
        self.special = {t["content"]: (struct.pack("<I", t["id"]), t["content"]) for t in content["added_tokens"]}
        longest_first = sorted(map(regex.escape, self.special), key=len, reverse=True)
        self.special_split = regex.compile(f"({'|'.join(longest_first) or '(?!)'})")

    def __missing__(self, word: str) -> tuple[bytes, str]:
        ids = self.encoder.encode(word.encode().decode("latin-1").translate(self.characters))
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = codes = struct.pack(f"<{len(ids)}I", *ids), " ".join(map(self.encoder.tokens.__getitem__, ids))
        return codes

    @cached_property
    def library(self) -> Tokenizer:
        """The library's tokenizer, which few texts need."""
        return Tokenizer.from_str(self.tokenizer_json)

    def normal_words(self, text: str) -> list[str]:
        if has_later_characters(text):
            plain = self.library.normalizer.normalize_str(text)
            return [plain[start:end] for _, (start, end) in self.library.pre_tokenizer.pre_tokenize_str(plain)]
        # A capital sigma has one lower-case form here, also at the end of a word.
        return self.words.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def encode(self, text: str) -> tuple[bytes, str]:
        """Packed ids of a text, and the text they decode to."""
        found = []
        for part in self.special_split.split(text):
            if part in self.special:
                found.append(self.special[part])
            else:
                found += map(self.__getitem__, self.normal_words(part))
        return b"".join([ids for ids, _ in found]), " ".join([decoded for _, decoded in found])


@lru_cache(maxsize=2)
def word_codes(tokenizer_json: str) -> WordCodes:
    return WordCodes(tokenizer_json)


def encode_texts(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Token ids of every text and the text they decode to.

    Returns doc_id, n_tokens, ids (little-endian unsigned 32-bit integers, end to end) and decoded: one row
    per input row, repeated rows included.  A null or empty text has no ids and decodes to the empty text.
    The tokenizer must be one that lower-cases words and drops white space; special strings in a text are
    special tokens.  ``tokenizer_json`` is the content of a tokenizer file and travels with the job.
    """
    schema = StructType([StructField("doc_id", LongType()), StructField("n_tokens", LongType()),
                         StructField("ids", BinaryType()), StructField("decoded", StringType())])
    shipped = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def start():
        codes = word_codes(shipped.value)

        def row(doc_id, text):
            ids, decoded = codes.encode(text or "")
            yield doc_id, len(ids) // 4, ids, decoded

        return row

    return map_rows(docs.withColumn("doc_id", F.col("doc_id").cast("long")), ["doc_id", "text"], schema, start)
