import re
from collections import Counter

import pytest

from sparrowmill.llm.language_id import fit_profiles, identify_languages
from sparrowmill.llm.queries import document_languages
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_dicts,
    documents,
    make_random_words,
    add_colliding_columns,
)
from tests.support import assert_rows_equal, read_table_rows

ALPHABETS = {"aa": "abcdefg", "bb": "efghijé", "cc": "абвгд"}


def reference_profile(texts, profile_size):
    counts = Counter()
    for word in re.findall(r"[^\W\d_]+", " ".join(texts).lower()):
        padded = f" {word} ".encode()
        counts.update(
            padded[i : i + length]
            for length in range(1, 5)
            for i in range(len(padded) - length + 1)
        )
    del counts[b" "]
    return {
        ngram: rank
        for rank, ngram in enumerate(
            sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:profile_size]
        )
    }


def reference_prediction(text, profiles, profile_size):
    doc_profile = reference_profile([text or ""], profile_size)
    if not doc_profile:
        return "und", 0.0
    distance, lang = min(
        (
            sum(
                abs(rank - ranks[ngram]) if ngram in ranks else profile_size
                for ngram, rank in doc_profile.items()
            ),
            lang,
        )
        for lang, ranks in profiles.items()
    )
    return lang, 1 - distance / (len(doc_profile) * profile_size)


def test_predictions_match_reference_out_of_place_distances(spark):
    rows = [
        (
            doc_id,
            " ".join(make_random_words(1 + doc_id, doc_id, alphabet)).title() + " 12!",
            lang,
            "web",
            0,
        )
        for doc_id, (lang, alphabet) in enumerate([*ALPHABETS.items()] * 12)
    ]
    relabelled_rows = [
        (doc_id, text, "ab", *rest)
        for doc_id, text, lang, *rest in rows[9:]
        if lang == "aa"
    ]
    train_rows = [
        *rows[9:],
        *relabelled_rows,
        (50, None, "aa", None, 0),
        (51, "zzz", None, None, 0),
        (52, "42", "digits", None, 0),
    ]
    langs = [*ALPHABETS, "ab"]
    expected_profiles = {
        lang: reference_profile(
            [row[1] or "" for row in train_rows if row[2] == lang], 80
        )
        for lang in langs
    }
    test_rows = [*rows, *EDGE_CASE_ROWS, (60, "12 😀 …", "aa", "web", 0)]
    profiles = fit_profiles(documents(spark, train_rows), 80)
    predictions = identify_languages(
        add_colliding_columns(documents(spark, test_rows)), profiles
    )
    expected = [
        (doc_id, *reference_prediction(text, expected_profiles, 80))
        for doc_id, text, *_ in test_rows
    ]
    assert_rows_equal(predictions.select("doc_id", "lang_pred", "score"), expected)
    assert [lang for _, lang, _ in expected[3:36]] == [row[2] for row in rows[3:]]


def test_held_out_accuracy_on_sample_corpus(spark, medium_dir):
    lang_by_id = {
        doc_id: lang for doc_id, _, lang, *_ in read_table_rows(medium_dir, "documents")
    }
    predictions = collect_dicts(document_languages(spark, medium_dir))
    is_correct = [
        row["lang_pred"] == lang_by_id[row["doc_id"]]
        for row in predictions
        if row["held_out"]
    ]
    assert len(predictions) == len(lang_by_id) and len(is_correct) == pytest.approx(
        len(lang_by_id) / 4, rel=0.2
    )
    assert sum(is_correct) > 0.95 * len(is_correct)


def test_predicts_undetermined_without_language_profiles(spark):
    profiles = fit_profiles(documents(spark, []))
    assert {
        row["lang_pred"]
        for row in collect_dicts(
            identify_languages(documents(spark, EDGE_CASE_ROWS), profiles)
        )
    } == {"und"}
    assert identify_languages(documents(spark, []), profiles).count() == 0
