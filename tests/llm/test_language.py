from __future__ import annotations

from random import Random

import numpy as np
import pytest

from tests.llm.samples import edge_case_texts, create_texts_df
from tests.support import assert_rows_equal, create_df, to_tuples
from wordcast.llm.language import (
    build_codewords,
    decode,
    fit_languages,
    identify_languages,
)

LABELLED_SCHEMA = "text string, lang string"
LANGUAGES = [f"l{i}" for i in range(9)]


def generate_sentence(language: str, rng: Random, num_words: int) -> str:
    """Generate text in a synthetic language. All languages share an alphabet but differ in their syllables."""
    lang_rng = Random(language)
    syllables = [
        "".join(
            lang_rng.choice(letters) for letters in ("bdgklmnprst", "aeiou", "nrslt")
        )
        for _ in range(25)
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    rows = [
        (generate_sentence(language, rng, 40), language)
        for language in LANGUAGES
        for _ in range(30)
    ]
    rows += [rows[0]] * 20 + [(None, "l0"), ("123", "digits"), ("unlabelled", None)]
    return fit_languages(
        create_df(spark, rows, LABELLED_SCHEMA), examples_per_language=20
    )


def test_predicts_language_of_held_out_texts(spark, model):
    rng = Random(1)
    rows = [
        (generate_sentence(language, rng, 12).upper(), language)
        for language in LANGUAGES
        for _ in range(20)
    ]
    result = to_tuples(
        identify_languages(create_df(spark, rows, LABELLED_SCHEMA), model).select(
            "lang", "lang_pred", "rejected"
        )
    )
    assert model.languages == LANGUAGES
    assert sum(
        language == predicted and not rejected
        for language, predicted, rejected in result
    ) >= 0.98 * len(rows)


def test_even_mix_of_two_languages_is_ambiguous(spark):
    bilingual_model = fit_languages(
        create_df(spark, [("aba baab", "x"), ("cdc dccd", "y")], LABELLED_SCHEMA)
    )
    result_df = identify_languages(
        create_texts_df(spark, [(1, "aba baab " * 9), (2, "aba cdc " * 9)]),
        bilingual_model,
    )
    assert_rows_equal(
        result_df.select("doc_id", "ambiguous", "rejected"),
        [(1, False, False), (2, True, True)],
    )


def test_fits_languages_with_mostly_duplicate_or_empty_rows(spark):
    rows = [("aba baab", "x")] * 5000 + [
        ("cdc dccd", "y"),
        *[(None, "y"), ("1", "y")] * 2500,
    ]
    assert fit_languages(
        create_df(spark, rows, LABELLED_SCHEMA), examples_per_language=5
    ).languages == ["x", "y"]


def test_prediction_uses_full_text(spark, model):
    text = f"{generate_sentence('l1', Random(2), 12_000)} {generate_sentence('l2', Random(2), 50_000)}"
    assert (
        identify_languages(create_texts_df(spark, [(1, text)]), model).first().lang_pred
        == "l2"
    )


def test_edge_case_rows(spark, model):
    rows = [*edge_case_texts(), (1, "12 + 3 = 😀 \u0301")]
    result = to_tuples(
        identify_languages(create_texts_df(spark, rows), model).select(
            "text", "lang_pred", "score", "found"
        )
    )
    assert len(result) == len(rows)
    for text, predicted, score, passthrough in result:
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            (predicted in LANGUAGES and 0 < score <= 1)
            if has_letter
            else (predicted, score) == ("und", 0)
        )
        assert passthrough == "extra"


@pytest.mark.parametrize(
    ("labelled", "expected"),
    [([], ("und", 0.0)), ([("some words", "en")], ("en", 1.0))],
)
def test_model_with_fewer_than_two_languages(spark, labelled, expected):
    trivial_model = fit_languages(create_df(spark, labelled, LABELLED_SCHEMA))
    result_df = identify_languages(create_texts_df(spark, [(1, "text")]), trivial_model)
    assert_rows_equal(
        result_df.select("lang_pred", "score", "rejected"), [(*expected, False)]
    )
    assert_rows_equal(identify_languages(create_texts_df(spark, []), trivial_model), [])


@pytest.mark.parametrize(("languages", "wrong_bits"), [(4, 1), (6, 7), (40, 6)])
def test_decoding_corrects_bit_errors(languages, wrong_bits):
    codewords = build_codewords(languages)
    margins = codewords * np.where(
        np.arange(codewords.shape[1]) < wrong_bits, -1.0, 1.0
    )
    assert decode(margins, codewords, np.ones(codewords.shape)).argmax(
        axis=1
    ).tolist() == list(range(languages))


def test_decoding_downweights_unreliable_bits():
    codewords = np.array([[1, 1], [-1, -1]])
    margins = np.array([[1.0, -2.0]])
    assert decode(margins, codewords, np.full((2, 2), 0.5)).argmax() == 1
    assert decode(margins, codewords, np.array([[0.95, 0.05]] * 2)).argmax() == 0
