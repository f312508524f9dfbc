"""Naive reference implementations of the text operators."""

from __future__ import annotations

import bisect
import os
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

from tokenizers import Tokenizer

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def compute_basic_counts(text: str | None) -> tuple[int, ...]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated 8-grams."""
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


@cache
def tokenizer() -> Tokenizer:
    bpe = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    bpe.encode_special_tokens = True
    return bpe


def token_ids(text: str | None) -> list[int]:
    return tokenizer().encode(text or "", add_special_tokens=False).ids


def shingle_set(text: str | None) -> frozenset:
    words = WORD.findall((text or "").encode().lower().decode())
    starts = range(max(len(words) - 4, 1) if words else 0)
    return frozenset(" ".join(words[i : i + 5]) for i in starts)


def near_duplicate_groups(texts: dict[int, str | None]) -> list[tuple]:
    """Group near duplicates by exact Jaccard similarity over all pairs that share a shingle.

    Return (``doc_id``, shingle count, component ID, keep flag) for each document.
    """
    sets = {doc_id: shingle_set(text) for doc_id, text in sorted(texts.items())}
    inverted_index = defaultdict(list)
    for doc_id, shingles in sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    parent = {doc_id: doc_id for doc_id in sets}

    def find(doc_id: int) -> int:
        while parent[doc_id] != doc_id:
            doc_id = parent[doc_id]
        return doc_id

    candidate_groups = set(map(tuple, inverted_index.values()))
    for a, b in {pair for ids in candidate_groups for pair in combinations(ids, 2)}:
        if find(a) != find(b):
            n_shared = len(sets[a] & sets[b])
            if 100 * n_shared >= 75 * (len(sets[a]) + len(sets[b]) - n_shared):
                min_root, max_root = sorted([find(a), find(b)])
                parent[max_root] = min_root
    return [
        (doc_id, len(sets[doc_id]), find(doc_id), find(doc_id) == doc_id)
        for doc_id in sets
    ]


def find_pattern_spans(text: str | None) -> list[tuple[str, int, int]]:
    assign_regex = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = (
        ("assign", re.compile(assign_regex, re.IGNORECASE | re.ASCII), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    )
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def best_overlap(text: str | None, item: str | None) -> int | None:
    """Return the maximum number of matching words in a 13-word window over all alignments.

    Return ``None`` if ``item`` is too short or the count is below the match threshold.
    """
    doc_words, item_words = (
        re.findall(r"[^\W_]+", (s or "").lower()) for s in (text, item)
    )
    item_positions = defaultdict(list)
    matches_by_offset = defaultdict(list)
    for pos, word in enumerate(item_words):
        item_positions[word].append(pos)
    for pos, word in enumerate(doc_words):
        for item_pos in item_positions.get(word, ()):
            matches_by_offset[pos - item_pos].append(pos)
    counts = (
        sum(a <= b < a + 13 for b in hits)
        for hits in matches_by_offset.values()
        for a in hits
    )
    max_matches = max(counts, default=0)
    return (
        max_matches
        if len(item_words) >= 6 and max_matches >= min(len(item_words), 10)
        else None
    )


def dedup_lines(
    texts: dict[int, str | None], min_lines: int = 1, min_chars: int = 50
) -> list:
    """Deduplicate lines by looking up every run of consecutive lines in a trie.

    Return (``doc_id``, remaining text, removed line count) for each document.
    """
    trie, result = {}, []
    for doc_id, text in sorted(texts.items()):
        blocks = []
        for line in (text or "").split("\n"):
            if blocks and not WORD.search(line):
                blocks[-1].append(line)
            else:
                blocks.append([line])
        removed = set()
        for start in range(0 if WORD.search(blocks[0][0]) else 1, len(blocks)):
            node, n_chars, duplicate_end = trie, 0, start
            for end in range(start, len(blocks)):
                n_chars += len(line := blocks[end][0])
                if line in node and (
                    end + 1 - start >= min_lines or n_chars >= min_chars
                ):
                    duplicate_end = end + 1
                node = node.setdefault(line, {})
            removed.update(range(start, duplicate_end))
        kept_lines = [
            line for i, block in enumerate(blocks) if i not in removed for line in block
        ]
        result.append((doc_id, text and "\n".join(kept_lines), len(removed)))
    return result


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    free_space, n_bins = [], 0
    for length in sorted(lengths, reverse=True):
        i = bisect.bisect_left(free_space, length)
        n_bins += i == len(free_space)
        bisect.insort(
            free_space,
            (free_space.pop(i) if i < len(free_space) else capacity) - length,
        )
    return n_bins
