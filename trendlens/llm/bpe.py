"""Byte-pair encoding by dynamic programming over prefixes, and decoding."""

from __future__ import annotations

import json
import os
import re
import struct
import unicodedata
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.tables import BYTE_CHARACTERS, KnownEntries, read_table

TOKENIZER_FILE = "word_bpe_49k.json"
WORD_END = "</w>"
#: Stands for the end of a word in one character; no byte's character equals it.
END = "\n"
CACHED_WORDS = 500_000
#: Beside other steps of a longer run, whose workers hold tables of their own.
SHARED_CACHED_WORDS = 100_000
#: White space as Unicode defines it; str.split() takes four control characters more.
SPACE_CODES = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
SPACE = re.compile(f"[{''.join(map(chr, SPACE_CODES))}]+")
SEPARATORS = ["\x1c", "\x1d", "\x1e", "\x1f"]
NEVER = float("inf")


class PrefixEncoder:
    """Token ids of white-space-separated words, as bytes, for one vocabulary of merges.

    Merging pairs by rank gives every prefix of a word exactly one encoding,
    and one token ends it. A vocabulary entry found to end at a place is that
    token if it may follow the last token of the prefix before it. Following
    the last tokens back from the word's end gives the word's ids.
    """

    def __init__(self, definition: str, cached_words: int = CACHED_WORDS):
        described = json.loads(definition)
        model = described["model"]
        vocab = {t.replace(WORD_END, END): i for t, i in model["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        self.tokens = {i: t.replace(END, WORD_END) for t, i in vocab.items()} | {i: t for t, i in self.special.items()}
        self.words = KnownEntries(self.encode_word, cached_words)
        self.parts_ids = KnownEntries(self.encode_part, cached_words)
        self.pattern = regex.compile(described["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.by_special = re.compile("|".join(f"({re.escape(t)})" for t in self.special) or r"(?!)")
        self.found = ahocorasick.Automaton()
        for token, i in vocab.items():
            self.found.add_word(token, (i, len(token)))
        self.found.make_automaton()
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for at, pair in enumerate(model["merges"]):
            left, right = (vocab[t.replace(WORD_END, END)] for t in (pair if isinstance(pair, list) else pair.split(" ")))
            merged = vocab["".join(t.replace(WORD_END, END) for t in (pair if isinstance(pair, list) else pair.split(" ")))]
            self.rank.setdefault((left, right), at)
            self.parts.setdefault(merged, (left, right, at))
        self.follows: dict[tuple[int, int], bool] = {}
        self.cached_words = cached_words

    def edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """Tokens that lie at one end of ``token`` while it is merged, each with the rank that uses it up."""
        edge, used = [(token, NEVER)], NEVER
        while token in self.parts:
            left, right, used = self.parts[token]
            token = (left, right)[side]
            edge.append((token, used))
        return edge

    def may_follow(self, left: int, right: int) -> bool:
        """Whether no merge by rank crosses the border between two neighbouring tokens.

        A merge crosses it if its pair lies at the border before either side
        is used up. Equal ranks merge from the left, so the left side wins.
        """
        for a, a_used in self.edge(left, 1):
            for b, b_used in self.edge(right, 0):
                rank = self.rank.get((a, b), NEVER)
                if rank < a_used and rank <= b_used and rank != NEVER:
                    return False
        return True

    def encode_part(self, part: str) -> bytes:
        text = part.encode().decode("latin-1").translate(BYTE_CHARACTERS) + END
        last: dict[int, tuple[int, int]] = {}
        follows = self.follows
        for end, (token, length) in self.found.iter(text):
            if end in last:
                continue
            start = end - length
            if start >= 0:
                if start not in last:
                    continue
                pair = (last[start][0], token)
                if pair not in follows:
                    if len(follows) >= self.cached_words:
                        follows.clear()
                    follows[pair] = self.may_follow(*pair)
                if not follows[pair]:
                    continue
            last[end] = (token, start)
        ids: list[int] = []
        at = len(text) - 1
        while at >= 0:
            token, at = last[at]
            ids.append(token)
        ids.reverse()
        return self.packed(ids)

    def packed(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}i", *ids)

    def encode_word(self, word: str) -> bytes:
        found = []
        for piece in self.by_special.split(word):
            if piece in self.special:
                found.append(self.packed([self.special[piece]]))
            elif piece:
                # One letter at a time: a final sigma is lower-cased like any other.
                plain = piece.lower() if piece.isascii() else "".join(map(str.lower, unicodedata.normalize("NFC", piece)))
                found += map(self.parts_ids.__getitem__, self.pattern.findall(plain))
        return b"".join(found)

    def encode(self, text: str) -> bytes:
        words = filter(None, SPACE.split(text)) if any(map(text.__contains__, SEPARATORS)) else text.split()
        return b"".join(map(self.words.__getitem__, words))


@cache
def encoder(definition: str, cached_words: int = CACHED_WORDS) -> PrefixEncoder:
    """The worker's encoder, kept from task to task."""
    return PrefixEncoder(definition, cached_words)


def definition_of(tokenizer_file: str) -> str:
    with open(tokenizer_file, encoding="utf-8") as f:
        return f.read()


def encode(text: Column, definition: str, cached_words: int = CACHED_WORDS) -> Column:
    """The text's token ids (array of int); a null, empty or blank text has none.

    ``definition`` is the JSON of a vocabulary that splits text into words
    and marks their ends. Ids equal those of merging pairs by rank. Each worker
    keeps the ids of up to ``cached_words`` words.
    """

    def ids(texts: pa.Array) -> pa.Array:
        known = encoder(definition, cached_words)
        found = [known.encode(t.as_py() or "") for t in texts]
        offsets = np.concatenate(([0], np.cumsum([len(x) // 4 for x in found]))).astype(np.int32)
        values = pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, pa.py_buffer(b"".join(found))])
        return pa.ListArray.from_arrays(pa.array(offsets), values)

    return F.arrow_udf(ids, "array<int>")(text)


def decode(ids: Column, definition: str) -> Column:
    """The tokens of an array of ids, special ones too, joined by spaces; unknown ids are left out."""

    def texts(lists: pa.Array) -> pa.Array:
        known = encoder(definition).tokens
        names = pa.array([known.get(i) for i in range(max(known) + 1)])
        tokens = names.take(lists.flatten())
        rows = pc.list_parent_indices(lists).filter(tokens.is_valid())
        ends = np.cumsum(np.bincount(rows.to_numpy(), minlength=len(lists)))
        offsets = pa.array(np.concatenate(([0], ends)), pa.int32())
        return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens.drop_null()), " ")

    return F.arrow_udf(texts, "string")(ids)


def encode_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The documents with their token ids in ``token_ids``; a column of that name is replaced."""
    return docs.withColumn("token_ids", encode(docs.text, definition_of(_file(tokenizer_dir)), SHARED_CACHED_WORDS))


def _file(tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def encoded_document_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of tokens and digests of the ids and of the decoded text of every document."""
    definition = definition_of(_file(tokenizer_dir))
    docs = read_table(spark, data_dir, "documents")
    encoded = docs.select("doc_id", encode(docs.text, definition).alias("ids"))
    decoded = encoded.select("doc_id", "ids", decode(F.col("ids"), definition).alias("decoded"))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
