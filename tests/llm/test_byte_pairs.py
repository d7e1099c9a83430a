"""Byte-pair tokens from the automaton against plain merging and against the tokenizer library."""

import json
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from matchlens.llm.byte_pairs import SETTLED, TokenAutomaton, Vocabulary, decode_texts, encode_texts, split_pattern

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def vocabulary():
    with open(FILE, "rb") as file:
        return Vocabulary(file.read())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


def merged(word: bytes, merges: list[tuple[int, int, int]]) -> list[int]:
    """Apply each merge to the whole word, from left to right, in order."""
    tokens = list(word)
    for left, right, token in merges:
        at = 0
        while at + 1 < len(tokens):
            if tokens[at] == left and tokens[at + 1] == right:
                tokens[at : at + 2] = [token]
            at += 1
    return tokens


@settings(max_examples=300, deadline=None)
@given(st.data())
def test_any_merge_list_gives_the_tokens_of_plain_merging(data):
    letters, labels, merges = b"abc", {b: bytes([b]) for b in b"abc"}, []
    for _ in range(data.draw(st.integers(0, 12))):
        left, right = (data.draw(st.sampled_from(sorted(labels))) for _ in "12")
        if labels[left] + labels[right] not in labels.values():
            token = 1000 + len(merges)
            labels[token] = labels[left] + labels[right]
            merges.append((left, right, token))
    automaton = TokenAutomaton(labels, merges)
    word = bytes(data.draw(st.lists(st.sampled_from(letters), max_size=14)))
    assert automaton.encode(word) == merged(word, merges)
    assert b"".join(labels[t] for t in automaton.encode(word)) == word


@settings(max_examples=500, deadline=None)
@given(st.text(max_size=40) | st.text("ab \n't1é²", max_size=40))
def test_equals_the_library(vocabulary, library, text):
    ids = np.frombuffer(vocabulary.encode(text), "<u4").tolist()
    assert ids == library.encode(text, add_special_tokens=False).ids
    assert vocabulary.decode(vocabulary.encode(text)) == library.decode(ids, skip_special_tokens=False) == text


def test_words_split_like_the_library_for_every_settled_character(library):
    pattern = split_pattern()
    for low, high in SETTLED:
        text = "".join(f"a{chr(c)}b1{chr(c)}2 {chr(c)}{chr(c)}  ." for c in range(low, high + 1))
        assert [m.span() for m in pattern.finditer(text)] == [span for _, span in library.pre_tokenizer.pre_tokenize_str(text)]


def test_documents_round_trip(spark, library):
    texts = [None, "", "a <|endoftext|> b", " " * 1_000_000 + "x", "ab" * 100_000, "naïve  café\r\n\t🙂", "x", "x"]
    docs = spark.createDataFrame([(i if i else None, t, "own") for i, t in enumerate(texts)], "doc_id LONG, text STRING, ids STRING")
    rows = decode_texts(encode_texts(docs, FILE), FILE).collect()
    assert sorted(r.text for r in rows) == sorted(t or "" for t in texts)
    for row in rows:
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode(row.text, add_special_tokens=False).ids
    assert encode_texts(docs.limit(0), FILE).count() == 0


def test_added_tokens_that_take_in_spaces_are_refused():
    with open(FILE, "rb") as file:
        content = json.load(file)
    content["added_tokens"][0]["lstrip"] = True
    with pytest.raises(ValueError, match="depends on the text around it"):
        Vocabulary(json.dumps(content).encode())
