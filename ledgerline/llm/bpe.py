"""Byte-pair encoding by a deterministic automaton, and decoding by its arc labels.

The automaton reads tokens and accepts exactly the token sequences that byte-pair merging
produces.  It starts as one state with a loop for each single byte.  Each merge ``u v -> x``
adds a gadget: the arcs of ``u`` lead to a copy of their target that lacks the arc of ``v``,
and wherever ``u`` could be read, ``x`` can be read too and leads where ``v`` led.  All arcs of
a token lead to one state, so a table of states by token and the list of copies hold the whole
automaton.

A word has one accepted path that spells it.  The encoder follows arcs from the left, longest
label first, and steps back where no arc goes on; a position that failed once is never tried
again.  Decoding writes out the label of each arc.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm.common import read

WORD_END = "</w>"
START = 0
MOST_CACHED_RUNS = 600_000
#: ``str.split`` takes these for white space, the vocabulary's pattern does not.
SEPARATORS = re.compile("[\x1c-\x1f]")


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class MergeAutomaton:
    """Automaton over the tokens of ``vocabulary`` compiled from ``merges`` in their order."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        symbols = byte_symbols()
        size = max(vocabulary.values()) + 1
        self.labels = [""] * size
        self.step: dict[int, int] = {}
        self.inner, self.final = [-1], [-1]
        for label, token in vocabulary.items():
            self.labels[token] = label
            ends = label.endswith(WORD_END)
            node = 0
            for symbol in label[: -len(WORD_END)] if ends else label:
                key = node << 8 | symbols[symbol]
                node = self.step.get(key, 0)
                if not node:
                    node = self.step[key] = len(self.inner)
                    self.inner.append(-1)
                    self.final.append(-1)
            (self.final if ends else self.inner)[node] = token

        self.target = [START] * size
        self.made = [0] * size
        self.left = [-1] * size
        self.parent, self.lacks = [START], [-1]
        for step, (u, v) in enumerate(merges, 1):
            first, second, whole = vocabulary[u], vocabulary[v], vocabulary[u + v]
            beyond = self.target[second]
            self.parent.append(self.target[first])
            self.lacks.append(second)
            self.target[first], self.target[whole] = step, beyond
            self.made[whole], self.left[whole] = step, first
        self.known: dict[tuple[int, int], bool] = {}

    def reads(self, state: int, token: int) -> bool:
        """Whether ``state`` has an arc for ``token``.

        A state is numbered by the merge that made it.  Tokens older than the state have the
        arcs of the state it was copied from, but for the one it lacks; a newer token has an arc
        where the left part of its merge has one.
        """
        key = (state, token)
        found = self.known.get(key)
        if found is None:
            while state and not (self.made[token] < state and self.lacks[state] == token):
                if self.made[token] < state:
                    state = self.parent[state]
                else:
                    token = self.left[token]
            if len(self.known) > 4 * MOST_CACHED_RUNS:
                self.known.clear()
            found = self.known[key] = not state
        return found

    def arcs(self, word: bytes, at: int) -> list[tuple[int, int]]:
        """Tokens that spell ``word`` from ``at`` on, each with its end, the longest last."""
        found, node, size, step = [], 0, len(word), self.step
        for end in range(at + 1, size + 1):
            node = step.get(node << 8 | word[end - 1])
            if node is None:
                break
            token = self.final[node] if end == size else self.inner[node]
            if token >= 0:
                found.append((token, end))
        return found

    def encode(self, word: bytes) -> list[int]:
        """Tokens of one word."""
        size, path, ends, failed = len(word), [], [0], set()
        while ends[-1] < size:
            state = self.target[path[-1]] if path else START
            for token, end in reversed(self.arcs(word, ends[-1])):
                if end not in failed and self.reads(state, token):
                    path.append(token)
                    ends.append(end)
                    break
            else:
                failed.add(ends.pop())
                path.pop()
        return path

    def decode(self, tokens: list[int]) -> str:
        return " ".join(map(self.labels.__getitem__, tokens))


class WordTokenizer:
    """Encoder for a vocabulary file of words with an end mark, lower-cased, white space dropped."""

    def __init__(self, file: str):
        """``file`` is the text of the vocabulary file."""
        known = json.loads(file)
        split = [p for p in known["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"][0]["pattern"]["Regex"]
        self.words = regex.compile(split.replace(r"[^\s", r"[^\p{White_Space}")).findall
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in known["model"]["merges"]]
        self.automaton = MergeAutomaton(known["model"]["vocab"], merges)
        self.special = {t["content"]: t["id"] for t in known["added_tokens"]}
        for label, token in self.special.items():
            self.automaton.labels.extend([""] * (token + 1 - len(self.automaton.labels)))
            self.automaton.labels[token] = label
        self.parts = re.compile("(" + "|".join(map(re.escape, self.special)) + ")").split if self.special else lambda text: [text]
        self.seen: dict[str, bytes] = {}

    def _run(self, run: str) -> bytes:
        """Ids of a run of text without white space: its words are encoded one by one."""
        if len(self.seen) > MOST_CACHED_RUNS:
            self.seen.clear()
        ids = [token for word in self.words(run) for token in self.automaton.encode(word.encode())]
        found = np.array(ids, dtype="<u4").tobytes()
        if len(run) < 64:
            self.seen[run] = found
        return found

    def encode(self, text: str) -> bytes:
        """Token ids of ``text``, each as four bytes, the lowest first."""
        out, seen = [], self.seen
        for part in self.parts(text):
            if part in self.special:
                out.append(self.special[part].to_bytes(4, "little"))
                continue
            if not part.isascii():
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
            runs = [part.lower()] if SEPARATORS.search(part) else part.lower().split()
            out += [seen.get(run) or self._run(run) for run in runs]
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        return self.automaton.decode(np.frombuffer(ids, dtype="<u4").tolist())


_LOADED: dict[str, WordTokenizer] = {}


def _tokenizer(file: str) -> WordTokenizer:
    """One tokenizer for each Python worker; it outlives the task."""
    key = hashlib.sha256(file.encode()).hexdigest()
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = WordTokenizer(file)
    return _LOADED[key]


def _vocabulary(spark: SparkSession, folder: str | None, name: str):
    """The vocabulary file's text, sent to each executor once; it has a fixed size of a few MB."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def encode_documents(docs: DataFrame, folder: str | None = None, name: str = "word_bpe_49k.json") -> DataFrame:
    """doc_id, source and token ids of each document of ``docs`` (doc_id, text, source).

    NULL and empty texts have no tokens.  One row for each input row.
    """
    file = _vocabulary(docs.sparkSession, folder, name)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(file.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                ids = [np.frombuffer(tokenizer.encode(t or ""), dtype="<u4") for t in part["text"].to_pylist()]
                ends = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype("int32")
                flat = np.concatenate([*ids, np.empty(0, "<u4")]).astype("int32")
                tokens = pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["source"], tokens], ["doc_id", "source", "input_ids"])

    kinds = dict(docs.dtypes)
    return docs.select("doc_id", "source", "text").mapInArrow(encoded, f"doc_id {kinds['doc_id']}, source {kinds['source']}, input_ids array<int>")


def token_digests(docs: DataFrame, folder: str | None = None, name: str = "word_bpe_49k.json") -> DataFrame:
    """Number of tokens, digest of the ids and digest of the decoded text of each document."""
    file = _vocabulary(docs.sparkSession, folder, name)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(file.value)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                ids = tokenizer.encode(text.as_py() or "")
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(tokenizer.decode(ids).encode()).hexdigest()))
            counts, coded, decoded = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(coded, pa.string()), pa.array(decoded, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(digests, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encode_all_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document and decode it again; digests of both for comparison."""
    return token_digests(read(spark, root, "documents"))
