"""Token counts by greedy longest match, without building the tokens.

Words are read once from left to right through a trie of the vocabulary.
Where the trie has no way on, a failure link leads to the state of what is
left after the longest match, and the number of tokens that this completes is
stored with the link, so that a count costs a step per byte.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.automaton import SYMBOL_BITS, Trie
from campusflow.llm.bpe import byte_characters
from campusflow.llm.tables import read_corpus_table

VOCABULARY_FILE = "byte_bpe_50k.json"
REMEMBERED_WORDS = 1_000_000
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


class TokenCounter(dict):
    """The number of tokens of each word; ``vocabulary`` holds byte strings.

    A byte that no token starts with counts as one token.
    """

    def __init__(self, vocabulary: set[bytes]):
        super().__init__()
        tokens = vocabulary | {bytes([b]) for b in range(256)}
        trie = Trie((token, i) for i, token in enumerate(sorted(tokens)))
        self.step = trie.step
        # For each state, where reading goes on after the longest match, and the tokens completed.
        self.link, self.popped = [-1] * len(trie.depth), [0] * len(trie.depth)
        for key, state in self.step.items():  # parents first
            if trie.item[state] >= 0:
                self.link[state], self.popped[state] = 0, 1
                continue
            parent, symbol = key >> SYMBOL_BITS, key & (1 << SYMBOL_BITS) - 1
            at, count = self.link[parent], self.popped[parent]
            while (found := self.step.get(at << SYMBOL_BITS | symbol)) is None:
                count += self.popped[at]
                at = self.link[at]
            self.link[state], self.popped[state] = found, count

    def __missing__(self, word: str) -> int:
        state = count = 0
        for symbol in word.encode():
            while (found := self.step.get(state << SYMBOL_BITS | symbol)) is None:
                count += self.popped[state]
                state = self.link[state]
            state = found
        while state:
            count += self.popped[state]
            state = self.link[state]
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        self[word] = count
        return count

    def count(self, text: str | None) -> int:
        return sum(map(self.__getitem__, WORDS.findall(text or "")))


@lru_cache(maxsize=2)
def token_counter(vocabulary: str) -> TokenCounter:
    """One counter per Python worker, from the text of a byte-level vocabulary file."""
    spec = json.loads(vocabulary)
    special = {t["content"] for t in spec["added_tokens"]}
    byte_of = {letter: b for b, letter in enumerate(byte_characters())}
    return TokenCounter({bytes(byte_of[x] for x in token) for token in spec["model"]["vocab"] if token not in special})


def count_tokens(text: Column | str, vocabulary: str) -> Column:
    """The number of tokens of a text column; 0 for NULL and empty texts."""
    return F.arrow_udf(lambda texts: pa.array([token_counter(vocabulary).count(t.as_py()) for t in texts], pa.int64()),
                       "long")(text)


def count_document_tokens(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """The number of tokens of every document: ``doc_id``, ``n_tokens``."""
    with open(vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        vocabulary = file.read()
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", count_tokens("text", vocabulary).alias("n_tokens"))
