"""Byte-pair encoding of whole texts, and decoding back to token text.

A word's encoding is found by dynamic programming over its prefixes instead
of by replaying merges.  Every prefix of a word has exactly one encoding, so
it is enough to store that encoding's *last* token.  An automaton over the
vocabulary lists the tokens that end at each position; a token is the last
one of the prefix if it fits the last token of the shorter prefix before it,
meaning that byte-pair merging would keep the boundary between the two.
Following the stored tokens backwards gives the ids.

The vocabulary is a ``tokenizers`` JSON file of a BPE model whose tokens may
carry an end-of-word suffix (lower-cased text, white space dropped).
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.automaton import WORD_END, Trie
from campusflow.llm.tables import read_corpus_table, text_digest

VOCABULARY_FILE = "word_bpe_49k.json"
#: Words whose encoding a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000

WHITE_SPACE = re.compile("[\t-\r \x85\xa0  -     　]+")
WORD_PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{L}\p{N}]+")
NEVER = float("inf")


def byte_characters() -> list[str]:
    """The printable character that byte-level vocabularies use for each byte:
    visible Latin-1 characters stand for themselves, the others follow from
    U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(others)) for b in range(256)]


class WordEncoder:
    """Encodes single words with one vocabulary."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model = spec["model"]
        ids, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        self.tokens = {i: t for t, i in ids.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens |= {i: t for t, i in self.special.items()}
        self.special_parts = re.compile("(" + "|".join(map(re.escape, self.special)) + ")"
                                        if self.special else r"(?!)")

        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merge_rank: dict[tuple[int, int], int] = {}
        self.made_at: dict[int, int] = {}
        # The symbols that stand at a token's left and right edge while merging builds it.
        self.left_edge = {i: (i,) for i in ids.values()}
        self.right_edge = {i: (i,) for i in ids.values()}
        for rank, (left, right) in enumerate(merges):
            a, b, token = ids[left], ids[right], ids[left + right]
            self.merge_rank[a, b] = self.made_at[token] = rank
            self.left_edge[token] = (*self.left_edge[a], token)
            self.right_edge[token] = (*self.right_edge[b], token)

        byte_of = {letter: b for b, letter in enumerate(byte_characters())}
        self.length: dict[int, int] = {}
        entries = []
        for token, i in ids.items():
            whole = suffix and token.endswith(suffix)
            symbols = [byte_of[x] for x in (token[: -len(suffix)] if whole else token)]
            entries.append((symbols + [WORD_END] * bool(whole), i))
            self.length[i] = len(entries[-1][0])
        self.trie = Trie(entries)
        # The tokens that end where the trie is in a state, longest first.
        self.endings: list[tuple[int, ...]] = []
        for item, failure in zip(self.trie.item, self.trie.failure):
            shorter = self.endings[failure] if failure >= 0 else ()
            self.endings.append((item, *shorter) if item >= 0 else shorter)
        self.fitting: dict[tuple[int, int], bool] = {}
        self.words: dict[str, bytes] = {}

    def fits(self, left: int, right: int) -> bool:
        """Whether merging the text of both tokens ends in these two tokens.

        Both are built in the order of merge ranks; the boundary is lost if
        the symbols beside it merge before either of them grows.  Of equal
        ranks, the leftmost merge comes first.
        """
        a, b, i, j = self.right_edge[left], self.left_edge[right], 0, 0
        while True:
            across = self.merge_rank.get((a[i], b[j]), NEVER)
            grows_left = self.made_at[a[i + 1]] if i + 1 < len(a) else NEVER
            grows_right = self.made_at[b[j + 1]] if j + 1 < len(b) else NEVER
            if across < grows_left and across <= grows_right and across != NEVER:
                fit = False
                break
            if grows_left == grows_right == NEVER:
                fit = True
                break
            if grows_left <= grows_right:
                i += 1
            else:
                j += 1
        self.fitting[left, right] = fit
        return fit

    def encode_part(self, part: bytes) -> list[int]:
        """Ids of one part of a word."""
        length, fitting, endings, after = self.length, self.fitting, self.endings, self.trie.next
        last = [-1] * (len(part) + 1)
        state = 0
        for at, symbol in enumerate((*part, WORD_END)):
            state = after(state, symbol)
            for token in endings[state]:
                start = at - length[token]
                if start < 0:
                    last[at] = token
                    break
                if (before := last[start]) >= 0:
                    fit = fitting.get((before, token))
                    if self.fits(before, token) if fit is None else fit:
                        last[at] = token
                        break
        ids, end = [], len(part)
        while end >= 0:
            ids.append(last[end])
            end -= length[last[end]]
        return ids[::-1]

    def encode_word(self, word: str) -> bytes:
        """Ids, as 32-bit integers, of a normalised run without white space."""
        ids: list[int] = []
        for part in WORD_PARTS.findall(word):
            ids += self.encode_part(part.encode())
        return np.array(ids, np.int32).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a text, as 32-bit integers."""
        if "<" in text and self.special:
            parts = self.special_parts.split(text)
            if len(parts) > 1:
                return b"".join(np.int32(self.special[p]).tobytes() if i % 2 else self.encode_plain(p)
                                for i, p in enumerate(parts))
        return self.encode_plain(text)

    def encode_plain(self, text: str) -> bytes:
        # Each capital is lowered by itself, so a final sigma has no form of its own.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        words, known = WHITE_SPACE.split(text), self.words
        if len(known) > REMEMBERED_WORDS:
            known.clear()
            self.fitting.clear()
        try:
            return b"".join([known[w] for w in words])
        except KeyError:
            for w in words:
                if w not in known:
                    known[w] = self.encode_word(w)
            return b"".join([known[w] for w in words])


@lru_cache(maxsize=2)
def word_encoder(vocabulary: str) -> WordEncoder:
    """One encoder per Python worker, kept between batches."""
    return WordEncoder(vocabulary)


def read_vocabulary(path: str | None = None) -> str:
    """The JSON text of a vocabulary file, by default the one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return file.read()


def encode_texts(texts: pa.Array, encoder: WordEncoder) -> pa.ListArray:
    ids = [encoder.encode(t.as_py() or "") for t in texts]
    ends = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32)))


def decode_ids(lists: pa.ListArray, encoder: WordEncoder) -> pa.Array:
    token = encoder.tokens.__getitem__
    return pa.array([" ".join(map(token, ids.as_py() or ())) for ids in lists], pa.string())


def encode(text: Column | str, vocabulary: str) -> Column:
    """Token ids (``array<int>``) of a text column; NULL counts as empty text.

    ``vocabulary`` is the text of the vocabulary file, so that only the
    submitting machine needs the file.
    """
    return F.arrow_udf(lambda texts: encode_texts(texts, word_encoder(vocabulary)), "array<int>")(text)


def decode(ids: Column | str, vocabulary: str) -> Column:
    """The text of token ids: the tokens joined by single spaces."""
    return F.arrow_udf(lambda lists: decode_ids(lists, word_encoder(vocabulary)), "string")(ids)


def tokenize(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "token_ids",
             decoded: str = "decoded", keep_words: bool = True) -> DataFrame:
    """Add the token ids and the text decoded from them to every row.

    Every row is kept, repeated ones too.  NULL and empty texts have no ids
    and decode to empty text.  A column that already has one of the new names
    is replaced.

    Python workers keep the vocabulary and the words they have seen, which
    saves time but holds memory as long as the session lasts.  Without
    ``keep_words`` they give it back after each task.
    """
    @F.arrow_udf("ids array<int>, decoded string")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            encoder = word_encoder(vocabulary)
            lists = encode_texts(texts, encoder)
            yield pa.StructArray.from_arrays([lists, decode_ids(lists, encoder)], ["ids", "decoded"])
        if not keep_words:
            encoder = texts = lists = None
            word_encoder.cache_clear()
            pa.default_memory_pool().release_unused()

    found = both(F.col(text))
    return docs.withColumns({ids: found["ids"], decoded: found["decoded"]})


def encode_documents(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Encode and decode every document; return token counts and digests.

    Columns: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids
    joined by one space) and ``decoded_sha256``.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return tokenize(docs, read_vocabulary(vocabulary_path)).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        text_digest(F.array_join(F.col("token_ids").cast("array<string>"), " ")).alias("ids_sha256"),
        text_digest(F.col("decoded")).alias("decoded_sha256"))
