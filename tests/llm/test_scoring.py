"""Tests for per-document scoring: toxicity, quality, language identification and secret detection."""

import hashlib
import random
import re
import string

import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm import by_hand
from tests.llm.texts import EDGE_CASE_ROWS, VERY_LONG_TEXT, documents, make_text
from tests.support import index_by_key, make_df, physical_plan, rows
from wardledger.llm import language, quality, queries, secrets, toxicity
from wardledger.llm.automata import infer_automaton


def test_locates_toxic_passages_in_very_long_text(spark):
    # "grobnak" and its suffixed forms are made-up insults.
    def make_toxic_text(seed):
        return " ".join(
            f"{make_text(seed + k, 15)} Grobnak{make_text(seed - k, 1)}"
            for k in range(4)
        )

    examples = [
        (n, make_toxic_text(100 * n) if n % 4 == 0 else make_text(100 * n, 80))
        for n in range(120)
    ]
    labelled = [(n, int(n % 4 == 0)) for n in range(120)]
    labels = make_df(
        spark, "doc_id long, toxic int", [*labelled, (0, 0), (None, 1), (9001, None)]
    )
    model = toxicity.fit_toxicity(documents(spark, examples + EDGE_CASE_ROWS), labels)

    passage = "GROBNAKS, é grobnak! grobnaking"
    text = f"{VERY_LONG_TEXT} {passage} {VERY_LONG_TEXT} {passage}."
    scored = toxicity.score_toxicity(
        documents(spark, [(1, text), *EDGE_CASE_ROWS]), model
    ).collect()
    assert [row.score >= 0.5 for row in scored] == [True] + [False] * len(
        EDGE_CASE_ROWS
    )
    assert [text[span.start : span.end] for span in scored[0].passages] == [passage] * 2
    assert all(0 <= row.score <= 1 for row in scored)


@pytest.mark.parametrize(
    "labelled", [[], [(9007, 1), (9004, 1)]], ids=["none", "one class"]
)
def test_toxicity_is_zero_unless_trained_on_both_classes(spark, labelled):
    docs = documents(spark, EDGE_CASE_ROWS)
    model = toxicity.fit_toxicity(
        docs, make_df(spark, "doc_id long, toxic int", labelled)
    )
    assert rows(toxicity.score_toxicity(docs, model), "score") == [(0,)] * len(
        EDGE_CASE_ROWS
    )
    assert rows(toxicity.score_toxicity(documents(spark, []), model)) == []


def test_toxicity_accuracy_and_recall_on_held_out_documents(spark, medium_dir):
    scored = queries.toxicity_scores(spark, medium_dir).toPandas()
    held_out = scored[scored["held_out"]].merge(
        pd.read_parquet(f"{medium_dir}/labels.parquet")
    )
    assert (held_out["predicted"] == held_out["toxic"]).mean() >= 0.95
    assert held_out.loc[held_out["toxic"] == 1, "predicted"].mean() >= 0.8


def test_quality_counts_match_reference_without_shuffle_or_python_udfs(spark):
    rng = random.Random(0)
    alphabets = (["a ", "b "], ["a", "#", "<é", " ", "\n", "\r\n", "\x0b", " ", "😀"])
    texts = [
        "".join(rng.choices(alphabet, k=n)) for alphabet in alphabets for n in range(90)
    ]
    data = [*enumerate(texts), (500, "spam " * 50_000), *EDGE_CASE_ROWS]
    verdicts = quality.apply_rules(documents(spark, data))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert rows(verdicts, "doc_id", *count_cols) == [
        (n, *by_hand.compute_basic_counts(t)) for n, t in data
    ]
    assert not re.search("Exchange|Python|Arrow", physical_plan(verdicts))
    assert rows(quality.apply_rules(documents(spark, []))) == []


def test_each_quality_rule_fails_only_beyond_its_threshold(spark):
    valid_text = f"The {make_text(1, 19)}"
    cases = {
        valid_text: [],
        f"The {make_text(1, 18)}": ["too_short"],
        valid_text + "##": [],
        valid_text + "###": ["symbols"],
        make_text(1, 20): ["few_stop_words"],
        f"the {make_text(1, 19).upper()}": ["shouting"],
        valid_text + "".join(f" {n}000" for n in range(9)): ["few_letters"],
        valid_text + "x" * 200: ["word_length"],
        f"{valid_text} {valid_text}": ["repeated_passages"],
        valid_text + "\nyes" * 5: ["repeated_lines"],
        f"- {valid_text}": ["bullet_lines"],
        f"{valid_text}…": ["ellipsis_lines"],
        None: ["too_short"],
    }
    verdicts = quality.apply_rules(documents(spark, enumerate(cases)))
    assert [(row.failed_rules, row.kept) for row in verdicts.collect()] == [
        (failed_rules, not failed_rules) for failed_rules in cases.values()
    ]


def test_quality_verdicts_match_labels(spark, medium_dir):
    verdicts = queries.quality_verdicts(spark, medium_dir).toPandas()
    base_failed = (verdicts["n_words"] < 20) | (
        100 * verdicts["n_repeat_words"] > 30 * verdicts["n_words"]
    )
    assert (
        verdicts["base_failed"].equals(base_failed)
        and not verdicts["kept"][base_failed].any()
    )
    labelled = verdicts[~base_failed].merge(
        pd.read_parquet(f"{medium_dir}/labels.parquet")
    )
    assert (labelled["kept"] == labelled["quality"]).mean() > 0.99


def test_identifies_language_of_held_out_documents(spark, medium_dir):
    predictions = queries.language_predictions(spark, medium_dir).toPandas()
    held_out = predictions[predictions["held_out"]].merge(
        pd.read_parquet(f"{medium_dir}/documents.parquet")
    )
    assert (held_out["lang_pred"] == held_out["lang"]).mean() >= 0.99
    assert held_out["rejected"].mean() < 0.02


def test_rejects_unknown_scripts_and_marks_non_alphabetic_text_undetermined(spark):
    alphabets = {"aa": "abcde", "kk": "klmno", "ss": "stuvw"}
    lang_codes = [*alphabets, None]
    data = [
        (n, make_text(n, 30, alphabets.get(lang_codes[n % 4], "xyz")))
        for n in range(80)
    ]
    lang = when(col("doc_id") < 9004, lit(lang_codes)[col("doc_id") % 4])
    model = language.fit_language_model(
        documents(spark, data + EDGE_CASE_ROWS).withColumn("lang", lang)
    )
    assert model.languages == list(alphabets)

    ends_in_ss = make_text(1, 5_000, "abcde") + " " + make_text(2, 50_000, "stuvw")
    texts = ["Klom, nolk!", ends_in_ss, "Привет, как дела", "123 ?!", "", None]
    docs = documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS])
    predictions = language.identify_language(docs, model).collect()
    assert [row.lang_pred for row in predictions[:2] + predictions[3:6]] == [
        "kk",
        "ss",
        "und",
        "und",
        "und",
    ]
    assert [row.rejected for row in predictions[:6]] == [
        False,
        False,
        True,
        True,
        True,
        True,
    ]
    assert len(predictions) == len(texts + EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in predictions
    )


def test_language_is_undetermined_without_training_data(spark):
    model = language.fit_language_model(
        documents(spark, []).withColumn("lang", lit("en"))
    )
    predictions = language.identify_language(documents(spark, [(1, "text")]), model)
    assert rows(predictions) == [(1, "und", 0, True)]


def test_secret_pattern_spans_match_reference(spark, tmp_path):
    # All credentials in this test are fake.
    parts = [
        "Token",
        "API_KEY",
        "apikey",
        "paſſword",
        "secret",
        " = ",
        *":'\" \n",
        "é😀",
    ]
    parts += [
        "AKIA",
        "ZZZZ0000ZZZZ0000",
        "abc",
        "0123456789ab",
        "0123456789ab" * 2,
        "x.y-z=",
    ]
    rng = random.Random(0)
    data = [
        *enumerate("".join(rng.choices(parts, k=60)) for _ in range(300)),
        *EDGE_CASE_ROWS,
    ]
    documents(spark, data).write.parquet(str(tmp_path / "documents.parquet"))
    actual = rows(queries.secret_spans(spark, str(tmp_path)))
    for (_, text), (_, *counts, digest, spans) in zip(data, actual, strict=True):
        expected = [
            ":".join(map(str, span)) for span in by_hand.find_pattern_spans(text)
        ]
        assert [
            span for span in spans.split(",") if span and "format" not in span
        ] == expected
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()
        kinds = ("assign", "access", "hex")
        assert counts == [sum(kind in span for span in expected) for kind in kinds]
    assert all(any(row[col_idx] for row in actual) for col_idx in (1, 2, 3))


def test_detects_standalone_keys_using_format_learned_from_assignments(spark):
    # All keys in this test are fake.
    rng = random.Random(0)
    alphabet = string.ascii_letters + string.digits
    keys = ["zq_" + "".join(rng.choices(alphabet, k=32)) for _ in range(130)]
    benign_text = f"internationalisation 4785380592391139 some/long/path/to-a/file.txt {'ba' * 20}"
    data = [
        (n, f"{make_text(n, 50)} token: {key} {benign_text}")
        for n, key in enumerate(keys[:100])
    ]
    data += [
        (100 + n, f"é {benign_text} use {key}.") for n, key in enumerate(keys[100:])
    ]
    docs = documents(spark, data)
    model = secrets.fit_secret_model(secrets.extract_credentials(docs), docs)
    detections = index_by_key(secrets.find_secrets(docs, model), "doc_id")
    format_matches = [
        text[secret["start"] : secret["end"]]
        for doc_id, text in data
        for secret in detections[doc_id]["secrets"]
        if secret["kind"] == "format"
    ]
    assert format_matches == keys[100:]


def test_learns_non_secret_tokens_from_all_documents(spark):
    # All keys in this test are fake.
    rng = random.Random(0)
    alphabet = string.ascii_letters + string.digits
    keys = ["zq_" + "".join(rng.choices(alphabet, k=32)) for _ in range(100)]
    words = ["".join(rng.choices(string.ascii_lowercase, k=12)) for _ in range(6_000)]
    common_token = "internationalisation"
    rare_token = "some/long/path/to-a/file.txt"
    texts = [f"{word} {common_token}" for word in words] + [
        f"token: {key}" for key in keys
    ]
    docs = documents(spark, [*enumerate(texts), (None, rare_token)])
    model = secrets.fit_secret_model(secrets.extract_credentials(docs), docs)
    assert model.ordinary == infer_automaton([*words, common_token, rare_token])


def test_empty_corpus_has_no_secrets(spark):
    docs = documents(spark, [])
    model = secrets.fit_secret_model(secrets.extract_credentials(docs), docs)
    assert rows(secrets.find_secrets(docs, model)) == []
