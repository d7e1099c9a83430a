"""Encoding texts into byte-pair tokens and back with a deterministic automaton.

The merge list is compiled one merge at a time. At first one state loops on
every byte. The merge of ``u`` and ``v`` adds its gadget: from where an arc
``u`` leads, the arc ``v`` is taken away, and a new arc ``uv`` goes straight
to where the two led. What remains at the end are exactly the token sequences
that merging produces, so a word has a single path, and finding it needs table
lookups only, no merging. Arc labels spell the text again.

A gadget changes one state: all arcs of a token lead to the same state, so a
state is named by the token just read. What it lacks is stored as differences
from the state that it copied, which keeps the tables as small as the merge
list.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm.text import read_corpus, slices

#: Characters whose class is the same in every Unicode version: Latin, Greek, Cyrillic, punctuation, Chinese, Korean.
SETTLED = ((0, 0x52F), (0x1E00, 0x1EFF), (0x2000, 0x2063), (0x3001, 0x3029), (0x4E00, 0x9FA5), (0xAC00, 0xD7A3))
#: The state before the first token.
START = -1
#: Words whose tokens a task remembers, and the longest of them in characters.
REMEMBERED, REMEMBERED_LENGTH = 800_000, 64


def byte_characters() -> dict[str, int]:
    """The characters that stand for bytes in vocabulary files: printable ones for themselves, then the others from U+0100."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _ranges(category: str) -> str:
    """The settled characters of a Unicode category (its first letters), as ranges for a character class."""
    found = [c for low, high in SETTLED for c in range(low, high + 1) if unicodedata.category(chr(c)).startswith(category)]
    starts = [c for i, c in enumerate(found) if not i or found[i - 1] != c - 1]
    ends = [c for i, c in enumerate(found) if i + 1 == len(found) or found[i + 1] != c + 1]
    return "".join(f"\\U{low:08x}-\\U{high:08x}" for low, high in zip(starts, ends))


@lru_cache(1)
def split_pattern() -> re.Pattern:
    """How byte-level vocabularies split settled characters into words before merging."""
    letter, number, space = _ranges("L"), _ranges("N"), r"\t-\r\x85" + _ranges("Z")
    return re.compile(
        rf"'(?:[stmd]|re|ve|ll)| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+|[{space}]+(?![^{space}])|[{space}]+"
    )


class TokenAutomaton:
    """Accepts the token sequences that byte-pair merging produces, and no others.

    ``labels`` are the bytes of each token id; ``merges`` are pairs of ids with
    the id that they form, in the order in which merging applies them.
    """

    def __init__(self, labels: dict[int, bytes], merges: Iterable[tuple[int, int, int]]):
        self.labels = labels
        self._cut: dict[tuple[int, int], int] = {}
        self._built: dict[int, tuple[int, int, int]] = {i: (-1, START, START) for i, b in labels.items() if len(b) == 1}
        self._arcs: dict[tuple[int, int], bool] = {}
        for moment, (left, right, token) in enumerate(merges):
            if token in self._built:
                raise ValueError(f"two merges form token {token}")
            # A pair that never stands side by side leaves its token without an arc.
            if left in self._built and right in self._built and self._has_arc(left, right):
                self._cut[left, right] = moment
                self._built[token] = (moment, left, right)
        self._longest: dict[bytes, int | None] = {}
        for token in sorted(self._built, key=lambda t: len(labels[t])):
            label = labels[token]
            for end in range(1, len(label)):
                self._longest.setdefault(label[:end], self._longest.get(label[: end - 1]))
            self._longest[label] = token
        self._shorter = {t: self._longest.get(labels[t][:-1]) for t in self._built}

    def _has_arc(self, state: int, token: int) -> bool:
        """Whether ``token`` may follow the token that led to ``state``.

        A new token's arcs lead to a copy of its right part's state as it was
        then, so later cuts there don't count. A new token starts in every
        state that had an arc for its left part.
        """
        until = len(self._cut) + len(self.labels)
        while state != START:
            arc, before = token, until
            while arc != START:
                moment = self._cut.get((state, arc))
                if moment is not None and moment < until and moment <= before:
                    return False
                before, arc, _ = self._built[arc]
            until, _, state = self._built[state]
        return True

    def _leads_on(self, state: int, token: int) -> bool:
        known = self._arcs.get((state, token))
        if known is None:
            known = self._arcs[state, token] = self._has_arc(state, token)
        return known

    def _longest_arc(self, word: bytes, at: int) -> int:
        """The longest token that starts at ``at``."""
        end, token = at + 1, None
        while end <= len(word) and (found := self._longest.get(word[at:end])) is not None:
            token, end = found, end + 1
        return token

    def encode(self, word: bytes) -> list[int]:
        """The only path whose labels spell ``word``.

        Long arcs are tried first. A prefix of the word has one path too, so a
        place from which no arc leads on is never entered twice.
        """
        tokens, at, dead = [], 0, set()
        token = self._longest_arc(word, 0) if word else None
        while at < len(word):
            end = at + len(self.labels[token])
            if end not in dead and self._leads_on(tokens[-1] if tokens else START, token):
                tokens.append(token)
                at, token = end, self._longest_arc(word, end)
                continue
            token = self._shorter[token]
            while token is None:
                dead.add(at)
                last = tokens.pop()
                at -= len(self.labels[last])
                token = self._shorter[last]
        return tokens

class Vocabulary(dict):
    """A vocabulary file's automaton; as a dictionary, the packed ids of words met so far."""

    def __init__(self, content: bytes):
        from tokenizers import Tokenizer

        super().__init__()
        file = json.loads(content)
        value = byte_characters()
        ids = file["model"]["vocab"]
        self.labels = {i: bytes(map(value.__getitem__, token)) for token, i in ids.items()}
        pairs = (pair if isinstance(pair, list) else pair.split(" ") for pair in file["model"]["merges"])
        self._merges = [(ids[a], ids[b], ids[a + b]) for a, b in pairs]
        self.added = {}
        for token in file["added_tokens"]:
            if token["single_word"] or token["lstrip"] or token["rstrip"]:
                raise ValueError(f"added token {token['content']!r} depends on the text around it")
            self.added[token["content"]] = token["id"]
            self.labels[token["id"]] = token["content"].encode()
        longest_first = sorted(self.added, key=len, reverse=True)
        self._added = re.compile("|".join(map(re.escape, longest_first)) or r"(?!)")
        self._words = split_pattern()
        self._unsettled = re.compile("[^" + "".join(f"\\U{low:08x}-\\U{high:08x}" for low, high in SETTLED) + "]")
        self._splitter = Tokenizer.from_str(content.decode()).pre_tokenizer

    @cached_property
    def automaton(self) -> TokenAutomaton:
        """Compiled when the first text is encoded; decoding needs the labels only."""
        return TokenAutomaton(self.labels, self._merges)

    def __missing__(self, word: str) -> bytes:
        packed = np.array(self.automaton.encode(word.encode()), "<u4").tobytes()
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = packed
        return packed

    def _plain(self, text: str) -> bytes:
        if text.isascii() or not self._unsettled.search(text):
            words = self._words.findall(text)
        else:
            words = (text[a:b] for _, (a, b) in self._splitter.pre_tokenize_str(text))
        return b"".join(map(self.__getitem__, words))

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers; added tokens keep their own id."""
        out, at = [], 0
        for found in self._added.finditer(text):
            out += self._plain(text[at : found.start()]), np.uint32(self.added[found.group()]).astype("<u4").tobytes()
            at = found.end()
        return b"".join((*out, self._plain(text[at:] if at else text)))

    def decode(self, ids: bytes) -> str:
        """The text that packed ids spell; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.labels.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")


@lru_cache(1)
def _compiled(content: bytes) -> Vocabulary:
    return Vocabulary(content)


def _translate(df: DataFrame, vocabulary: str, source: str, target: str) -> DataFrame:
    """Add column ``target``, made from ``source`` with the vocabulary's automaton."""
    with open(vocabulary, "rb") as file:
        shared = df.sparkSession.sparkContext.broadcast(file.read())
    encoding = target == "ids"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _compiled(shared.value)
        change, empty = (own.encode, "") if encoding else (own.decode, b"")
        for batch in batches:
            for part in slices(batch, source):
                found = [change(value.as_py() or empty) for value in part.column(source)]
                yield part.append_column(target, pa.array(found, pa.binary() if encoding else pa.string()))

    schema = ", ".join(f"{name} {kind}" for name, kind in df.dtypes)
    return df.mapInArrow(run, f"{schema}, {target} {'BINARY' if encoding else 'STRING'}")


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``(doc_id, ids)``: the tokens of each text as packed little-endian unsigned 32-bit ids.

    ``vocabulary`` is the path of a byte-level vocabulary's JSON file. Every
    row gives a row, repeated ones too; null and empty texts have no tokens.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    return _translate(docs.select("doc_id", "text"), vocabulary, "text", "ids").drop("text")


def decode_texts(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``(doc_id, ids, text)``: the text that the packed ids of each row spell.

    Null and empty ids give an empty text; an id that the vocabulary lacks is
    an error. Columns other than ``doc_id`` and ``ids`` are ignored.
    """
    return _translate(encoded.select("doc_id", "ids"), vocabulary, "ids", "text")


def run_encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many tokens each document has, with digests of its ids and of the text decoded from them."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    decoded = decode_texts(encode_texts(read_corpus(spark, tables_dir), vocabulary), vocabulary)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
