"""Byte-pair encoding of whole texts by a depth-first walk over the words' prefix tree.

The last token in the encoding of a prefix is the only suffix token that stays apart
from the last token before it.  So a prefix needs just that one token as its state:
the rest of its encoding is that of a shorter prefix.  Distinct words are taken in
sorted order, which is the depth-first order of their prefix tree, and states of a
shared prefix are computed once for all words that begin with it.

The vocabulary is a ``tokenizers`` JSON file of the word-end kind: lower-cased text,
white space dropped, bytes as letters, ``</w>`` on the last letter of a word.
"""

from __future__ import annotations

import json
import os
import re
import sys
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.text import pieces, utf8

WORD_END = "</w>"
#: Unicode's White_Space characters, as a character class.
SPACES = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: Word encodings kept by a worker between pieces of its input.
CACHED_WORDS = 400_000


def _class_of(*initials: str) -> str:
    """All characters whose Unicode category starts with one of ``initials``, as ranges of a character class."""
    points = (c for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c))[0] in initials)
    ranges = []
    for _, run in groupby(enumerate(points), lambda x: x[1] - x[0]):
        run = [c for _, c in run]
        ranges.append(f"\\U{run[0]:08x}-\\U{run[-1]:08x}")
    return "".join(ranges)


def _letters_of_bytes() -> list[str]:
    """The printable letter that stands for each byte: itself if printable, else the next one from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class PrefixTreeEncoder:
    """Encodes and decodes texts exactly as the ``tokenizers`` library does with the same file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab = spec["model"]["vocab"]
        self.tokens = {i: t for t, i in vocab.items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self._inner = {t: i for t, i in vocab.items() if not t.endswith(WORD_END)}
        self._final = {t[: -len(WORD_END)]: i for t, i in vocab.items() if t.endswith(WORD_END)}
        self._longest = max(map(len, [*self._inner, *self._final]))
        self._rank: dict[tuple[int, int], int] = {}  # of the merge of two tokens
        self._made: dict[int, tuple[int, int, int]] = {}  # rank, left and right part of a merged token
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            a, b = vocab[left], vocab[right]
            self._rank[a, b] = rank
            self._made[vocab[left + right]] = (rank, a, b)
        self._apart: dict[tuple[int, int], bool] = {}
        self._letters = str.maketrans(dict(enumerate(_letters_of_bytes())))
        letter, number = _class_of("L"), _class_of("N")
        word = "[{0}]+|[{1}]|'(?:s|t|re|ve|m|ll|d)|[^{2}{0}{1}]+"
        self._words = re.compile(word.format(letter, number, SPACES))
        self._ascii_words = re.compile(word.format("a-z", "0-9", "\\t-\\r "))

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the letters of both tokens together gives just these two tokens again.

        Follows the part of each token that touches the other one, from single letters
        upwards in the order of the merges, and looks for an earlier merge across.
        """
        never = len(self._rank)
        ends, starts = [(never, left)], [(never, right)]
        while left in self._made:
            rank, _, left = self._made[left]
            ends.append((rank, left))
        while right in self._made:
            rank, right, _ = self._made[right]
            starts.append((rank, right))
        key = ends[0][1], starts[0][1]
        apart = True
        while True:
            (until_a, a), (until_b, b) = ends[-1], starts[-1]
            across = self._rank.get((a, b), never)
            # Of equal merges the leftmost goes first: inside the left token, then across, then inside the right one.
            if across < until_a and across <= until_b and across < never:
                apart = False
                break
            if until_a == until_b == never:
                break
            (ends if until_a <= until_b else starts).pop()
        self._apart[key] = apart
        return apart

    def encode_words(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Token ids of each distinct word (as the splitting pattern gives them)."""
        spelled = sorted((w.encode("utf-8", "surrogatepass").decode("latin-1").translate(self._letters), w) for w in words)
        found: dict[str, list[int]] = {}
        inner, longest, known, stay_apart = self._inner, self._longest, self._apart, self._stay_apart
        last = [-1]  # the state of each prefix of the current word: its last token
        sizes = [0]  # and that token's length
        before = ""

        def last_token(word: str, end: int, tokens: dict[str, int]) -> tuple[int, int]:
            # Just one token fits, so the order only matters for speed: most letters prolong the token before them.
            likely = sizes[end - 1] + 1
            for size in (likely, *range(1, min(end, longest) + 1)):
                token = tokens.get(word[end - size : end])
                if token is not None:
                    if size == end:
                        return token, size
                    pair = last[end - size], token
                    apart = known.get(pair)
                    if apart or (apart is None and stay_apart(*pair)):
                        return token, size
            raise ValueError(f"the vocabulary lacks a letter of {word!r}")

        for word, original in spelled:
            n = len(word)
            shared = 0
            for a, b in zip(word, before, strict=False):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :], sizes[shared + 1 :]
            for end in range(len(last), n):
                token, size = last_token(word, end, inner)
                last.append(token)
                sizes.append(size)
            token, size = last_token(word, n, self._final)
            ids, end = [token], n - size
            while end:
                ids.append(last[end])
                end -= sizes[end]
            found[original] = ids[::-1]
            before = word[: len(last) - 1]
        return found

    def split(self, text: str) -> list[str]:
        """Words of a text without special tokens, after its normalisation."""
        if text.isascii():
            return self._ascii_words.findall(text.lower())
        # Letter by letter, a final sigma is lower-cased like any other.
        return self._words.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def encode_texts(self, texts: list[str], cache: dict[str, list[int]] | None = None) -> list[list[int]]:
        """Token ids of each text; ``cache`` keeps words between calls."""
        cache = {} if cache is None else cache
        parts: list[list[int | list[str]]] = []
        new: set[str] = set()
        for text in texts:
            marked = self._special.split(text) if self._special and "<" in text else [text]
            parts.append([self.special.get(p) if i % 2 else self.split(p) for i, p in enumerate(marked)])
            for part in parts[-1]:
                if isinstance(part, list):
                    new.update(part)
        cache.update(self.encode_words(new.difference(cache)))
        encoded = []
        for text in parts:
            ids: list[int] = []
            for part in text:
                if isinstance(part, int):
                    ids.append(part)
                else:
                    for word in part:
                        ids += cache[word]
            encoded.append(ids)
        return encoded

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens' spellings, parted by spaces: the file names no decoder that would join them."""
        return " ".join(map(self.tokens.__getitem__, ids))


def encode_and_decode(docs: DataFrame, key: str, text: str, tokenizer: str) -> DataFrame:
    """Columns ``key``, ``ids`` (token ids of the whole text) and ``decoded`` (the text those ids decode to).

    A null or empty text has no ids and decodes to an empty text.  ``tokenizer`` is the
    path of the vocabulary file, readable on every executor.
    """
    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, ids array<int>, decoded string"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PrefixTreeEncoder(tokenizer)
        cache: dict[str, list[int]] = {}
        for batch in batches:
            for i, j in pieces(utf8(batch.column(1))[1], 4 << 20):
                part = batch.slice(i, j - i)
                ids = encoder.encode_texts([t or "" for t in part.column(1).to_pylist()], cache)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array(map(encoder.decode, ids), pa.string())],
                    names=[key, "ids", "decoded"],
                )
                if len(cache) > CACHED_WORDS:
                    cache.clear()

    return docs.select(key, text).mapInArrow(encode, schema)


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Number of tokens and SHA-256 digests of the ids and of the decoded text, for every document."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return encode_and_decode(docs, "doc_id", "text", path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
