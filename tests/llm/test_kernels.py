"""Test the kernels that run inside tasks against reference implementations, without Spark."""

import random
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import by_hand
from wardledger.llm import encoding
from wardledger.llm.automata import infer_automaton, infer_from_counts, count_prefixes
from wardledger.llm.segments import NullDistribution, find_maximal_segments
from wardledger.llm.shingle_sets import ShingleSets, find_component_roots
from wardledger.llm.words import WordSpans

TEXT_FRAGMENTS = [
    *"ab A1'.\t\n\r\x0b\x1c\x00é😀  　\x85",
    " ",
    "'s",
    "x" * 31,
    "<|endoftext|>",
]
edge_case_texts = st.none() | st.lists(
    st.sampled_from(TEXT_FRAGMENTS), max_size=40
).map("".join)
batches = st.lists(edge_case_texts, min_size=1)


@settings(max_examples=200)
@given(batches)
def test_word_hashes_match_iff_words_match(texts):
    words = WordSpans.between_spaces(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [
        by_hand.WORD.findall((text or "").encode().lower().decode()) for text in texts
    ]
    assert words.counts.tolist() == list(map(len, expected))
    all_words = [word for text in expected for word in text]
    pairs = set(zip(all_words, words.hashes, strict=True))
    assert len(pairs) == len(set(all_words)) == len(set(words.hashes))


def test_alphanumeric_words_ignore_case_and_punctuation_and_preserve_offsets():
    text = "İ “Ärger”, l’été x2"
    words = WordSpans.alphanumeric(pa.array(["i ärger l été X2", text]))
    assert words.hashes[:5].tolist() == words.hashes[5:].tolist()
    assert text[slice(*words.span(1, 1, 4))] == "Ärger”, l’été"


@pytest.fixture(scope="module")
def encoder():
    return encoding.ChunkEncoder(by_hand.tokenizer().to_str())


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string())).ids()
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@settings(max_examples=300)
@given(batches)
def test_chunked_encoding_matches_full_text_encoding(encoder, texts):
    assert encode_texts(encoder, texts) == list(map(by_hand.token_ids, texts))


def test_encoding_matches_reference_for_unicode_and_long_words(encoder, monkeypatch):
    monkeypatch.setattr(encoding, "CACHED_IDS", 1_000)
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 13),
        *range(0xE000, 0x32000, 7),
    ]
    texts = [
        " ".join(f"a{chr(cp)}'s {chr(cp)}1" for cp in code_points),
        "a" * 1_200_000,
        " " * 999,
    ]
    for _ in range(2):
        assert encode_texts(encoder, texts) == list(map(by_hand.token_ids, texts))


def reference_maximal_segments(scores, start, end):
    """Find the top-scoring segment with no zero-sum prefix or suffix, then recurse on each side."""
    spans = [(a, b) for a in range(start, end) for b in range(a + 1, end + 1)]
    a, b = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=(0, 0)
    )
    if sum(scores[a:b]) <= 0:
        return []
    best = (a, b, sum(scores[a:b]))
    return [
        *reference_maximal_segments(scores, start, a),
        best,
        *reference_maximal_segments(scores, b, end),
    ]


@settings(max_examples=300)
@given(st.lists(st.sampled_from([-2, -2, -2, 1, 2, 5]), max_size=30))
def test_linear_scan_finds_all_maximal_segments(scores):
    hits = [(pos, score) for pos, score in enumerate(scores) if score > 0]
    assert find_maximal_segments(hits, -2) == reference_maximal_segments(
        scores, 0, len(scores)
    )


def test_null_distribution_p_values_are_calibrated_on_random_texts():
    rng, length = np.random.default_rng(0), 2_000
    scores_by_text = []
    for _ in range(3_000):
        positions = np.flatnonzero(rng.random(length) < 0.002)
        hits = zip(positions, rng.exponential(2, len(positions)), strict=True)
        scores_by_text.append(
            [segment.score for segment in find_maximal_segments(hits, -0.5)]
        )
    excesses = [
        score - 2 for scores in scores_by_text for score in scores if score >= 2
    ]
    dist = NullDistribution.fit(
        2, length * len(scores_by_text), len(excesses), sum(excesses)
    )
    significant = [
        dist.p_value(max(scores, default=0), length) <= 0.05
        for scores in scores_by_text
    ]
    assert 0.035 < np.mean(significant) < 0.065
    assert (
        dist.evidence([15, 15], length)
        > dist.evidence([15], length)
        > dist.evidence([], length)
    )


def test_automaton_learns_prefix_and_alphabet():
    rng = random.Random(0)
    # These keys are synthetic test data.
    keys = ["zq_" + "".join(rng.choices("0123456789ABCDEF", k=30)) for _ in range(201)]
    automaton = infer_automaton(keys[1:])
    held_out = keys[0]
    assert len(automaton.moves) < 10
    for transitions in automaton.moves:
        assert sum(
            np.exp(log_prob) for log_prob, _ in transitions.values()
        ) == pytest.approx(1)
    for mutated in (
        "qz_" + held_out[3:],
        held_out.lower(),
        re.sub("[A-F]", "X", held_out),
    ):
        assert (
            automaton.log_likelihood(held_out) > automaton.log_likelihood(mutated) + 10
        )


def test_partitioned_prefix_counts_yield_same_automaton():
    examples = [f"{stem}-{n}" for stem in ("page", "ITEM", "a/b") for n in range(300)]
    counts = [
        count
        for partition in range(7)
        for count in count_prefixes(examples[partition::7])
    ]
    assert infer_from_counts(sorted(counts)) == infer_automaton(examples)


@settings(max_examples=100)
@given(
    st.lists(
        st.lists(st.sampled_from("ab"), min_size=1, max_size=14).map(" ".join),
        min_size=1,
    )
)
def test_exact_comparison_finds_connected_components(texts):
    sets = ShingleSets.of(pa.array(texts), 5)
    full_mask = np.ones(len(texts), bool)
    roots = find_component_roots(sets.links(full_mask, 75), full_mask)
    expected = by_hand.near_duplicate_groups(dict(enumerate(texts)))
    assert list(zip(sets.sizes, roots, strict=True)) == [row[1:3] for row in expected]


def test_minhash_agreement_is_consistent_with_independent_hashes():
    words = [[f"{pair}-{i}" for i in range(84)] for pair in range(400)]
    texts = [" ".join(part) for pair in words for part in (pair, pair[:64])]
    signatures, _ = ShingleSets.of(pa.array(texts), 5).minwise()
    agreement = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.75, abs=0.005)
    assert agreement.std() == pytest.approx((0.75 * 0.25 / 256) ** 0.5, rel=0.15)
