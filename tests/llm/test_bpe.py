from __future__ import annotations

import hashlib
import os

import numpy as np
from tokenizers import Tokenizer

from ledgerline.llm.bpe import MergeAutomaton, encode_documents, token_digests

SPECIAL = ["x<|endoftext|>y <|startoftext|>", "ΑΣ ΣΑΣ don't I'LL", "aaaaaaaaaaaaaaa aaa", "İstanbul ﬁ é \x1c \x85 ​ 123 ½ ²", "tab\there"]


def _library() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_ids_and_decoded_text_match_the_library(spark, odd_docs, documents):
    library = _library()
    special = spark.createDataFrame([(10**6 + i, t) for i, t in enumerate(SPECIAL)], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").unionAll(special).unionAll(documents.selectExpr("doc_id + 1000", "text"))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    found = token_digests(docs).collect()
    assert len(found) == len(texts)
    for r in found:
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_token_lists_match_the_library(odd_docs, no_docs):
    library = _library()
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    assert {r.doc_id: r.input_ids for r in encode_documents(odd_docs).collect()} == {i: library.encode(t, add_special_tokens=False).ids for i, t in texts.items()}
    assert encode_documents(no_docs).count() == 0


def test_automaton_accepts_what_merging_makes():
    vocabulary = {s: i for i, s in enumerate(["a", "b", "a</w>", "b</w>", "aa", "ab", "aab</w>", "ab</w>"])}
    automaton = MergeAutomaton(vocabulary, [("a", "a"), ("a", "b</w>"), ("a", "b"), ("a", "ab</w>")])
    spell = lambda word: [automaton.labels[t] for t in automaton.encode(word)]
    assert spell(b"aaaa") == ["aa", "a", "a</w>"]
    assert spell(b"aaab") == ["aa", "ab</w>"]
    assert spell(b"aba") == ["ab", "a</w>"]
    assert spell(b"") == []
