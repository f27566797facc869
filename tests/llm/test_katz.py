from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from zlib import crc32

import pytest

from ledgerline.llm import katz


def kept(counts: Counter) -> dict:
    """Good-Turing discounted count of each gram, written out from Katz's formula."""
    seen = Counter(counts.values())
    beyond = 6 * seen[6] / seen[1] if seen[1] else 1.0

    def discounted(r: int) -> float:
        if r > 5:
            return r * 0.999
        turing = (r + 1) * seen[r + 1] / (r * seen[r])
        factor = (turing - beyond) / (1 - beyond) if beyond < 1 else 0.0
        return r * factor if 0 < factor < 1 else r - 0.5

    return {gram: discounted(r) for gram, r in counts.items()}


def expected_scores(tokens: dict[int, list], held: dict[int, bool]) -> dict[int, float]:
    """Log10 probabilities from plain dictionaries; checks that each history sums to one."""
    pairs = Counter(p for i, words in tokens.items() if not held[i] for p in zip([None, *words], words))
    words = Counter(w for i, found in tokens.items() if not held[i] for w in found)
    total = sum(words.values())
    single = {w: n / total for w, n in kept(words).items()}
    unknown = 1 - sum(single.values())
    longer, followers = kept(pairs), defaultdict(list)
    for history, word in pairs:
        followers[history].append(word)
    weight = {}
    for history, after in followers.items():
        shares = sum(longer[history, w] for w in after) / words[history]
        others = 1 - sum(single[w] for w in after)
        weight[history] = (1 - shares) / others
        assert shares + weight[history] * others == pytest.approx(1)

    def probability(history, word) -> float:
        if (history, word) in longer:
            return longer[history, word] / words[history]
        return weight.get(history, 1.0) * single.get(word, unknown)

    return {i: sum(math.log10(probability(*p)) for p in zip([None, *found], found)) for i, found in tokens.items()}


@pytest.mark.parametrize("characters", [katz.BLOCK_CHARACTERS, 40_000])
def test_scores_and_counts(odd_docs, documents, monkeypatch, characters):
    monkeypatch.setattr(katz, "BLOCK_CHARACTERS", characters)
    for docs in (odd_docs, documents):
        tokens = {r.doc_id: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), r.text or "")) + [None] for r in docs.collect()}
        held = {i: crc32(str(i).encode()) % 7 == 2 for i in tokens}
        counts = Counter(w for i, words in tokens.items() if not held[i] for w in words)
        total, expected = sum(counts.values()), expected_scores(tokens, held)
        found = katz.score(docs).collect()
        assert len(found) == len(tokens)
        for r in found:
            words = tokens[r.doc_id]
            assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(words), sum(counts[w] > 0 for w in words), total)
            assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words))
            assert r.score == pytest.approx(expected[r.doc_id])
    assert sum(r.score for r in found if r.held_out) > sum(r.base_score for r in found if r.held_out)


def test_no_documents_and_repeated_rows(odd_docs, no_docs):
    assert katz.score(no_docs).count() == 0
    assert katz.score(odd_docs.union(odd_docs)).count() == 2 * odd_docs.count()
