"""Unit tests for the column functions. The malformed inputs are synthetic."""

import pytest
from pyspark.sql import functions as F

from filmweld.functions import display, genres, text, titles, values
from tests.support import evaluate

RULES = {
    titles.title_key: {
        "WALL·E": "walle",
        "Amélie": "amlie",
        "  A\tB": "ab",
        "Spider - Man ": "spider  man",
        **dict.fromkeys(["千と千尋", "", " ! ", None]),
    },
    titles.folded_key: {
        "Amélie": "amelie",
        "Amélie": "amelie",
        "ΟΔΟΣ": "οδοσ",
        "ﬁn ２": "fin2",
        "千と千尋": "千と千尋",
        **dict.fromkeys(["🎬", None]),
    },
    titles.search_key: {
        " The Café & Bar": "cafeandbar",
        '"The Cafe and Bar"': "cafeandbar",
        "CAFE and Bar, the": "cafeandbar",
        "Theory, A Sequel": "theoryasequel",
        "The ": "the",
        "Ночь!": "ночь",
        **dict.fromkeys(["?", None]),
    },
    titles.export_title: {
        r"a\b": r"a\b",
        r"a\\b": "ab",
        r"a\\\b": r"a\b",
        'Say "Hi"': "Say 'Hi'",
        None: None,
    },
    values.parse_amount: {
        "1000": 1000,
        "1234.99": 1234,
        "007": 7,
        **dict.fromkeys(
            [
                "-5",
                "1e7",
                " 12",
                "12\n",
                ".5",
                "5.",
                "1,200",
                "１２",
                "",
                None,
                "9" * 20,
                str(2**63),
            ]
        ),
    },
    values.parse_rating: {
        "0": 0.0,
        "5": 5.0,
        "3,5": 3.5,
        "1,234": 1.234,
        " 4.5 ": 4.5,
        **dict.fromkeys(["5.0001", "-1", ".5", "4.", "4e0", "\t3", "NaN", "", None]),
    },
    values.rating_status: {
        "4": "ok",
        " ": "missing",
        None: "missing",
        "-1": "malformed",
        "8,2": "out_of_range",
    },
    values.parse_number: {
        "2.370E8": 2.37e8,
        " +5 ": 5.0,
        "-.5": -0.5,
        "3.": 3.0,
        **dict.fromkeys(["NaN", "Infinity", "1e999", "3,5", "3d", "$900", "", None]),
    },
    values.parse_year: {
        "2001": 2001,
        "2023.0": 2023,
        "12/31/1999": 1999,
        "31121999": 3112,
        **dict.fromkeys(["99", "１９９９", "", None]),
    },
    values.likely_year: {
        "20121999": 1999,
        "19991228": 1999,
        "c. 1890": 1890,
        "0000-00-00": None,
        None: None,
    },
    values.parse_minutes: {
        "97": 97,
        "97.0": 97,
        "97 min": 97,
        **dict.fromkeys(["0", " 97", "9" * 12, None]),
    },
    values.value_shape: {"12/28/1999": "9/9/9", "c. 1990": "a. 9", "": "", "é1": "é9"},
    genres.export_genres: {"A|B|": "A, B, ", "A-B": "A-B", None: None},
    genres.split_genres: {
        "\tDrama , Science Fiction,,Drama": ["Drama", "Science Fiction"],
        " , ": [],
        None: [],
    },
    genres.has_genre: {"Drama": True, " , ": False, None: False},
    text.word_set: {"The sea, the SEA 2": ["the", "sea", "2"], "霧": []},
    text.trigram_set: {"aaaa b": ["aaa", "aa ", "a b"], "ab": []},
}


@pytest.mark.parametrize("rule", RULES, ids=lambda rule: rule.__name__)
def test_rule_returns_expected_values(spark, rule):
    cases = RULES[rule]
    assert dict(zip(cases, evaluate(spark, rule, cases))) == cases


@pytest.mark.parametrize(
    ("term", "found_in", "not_found_in"),
    [
        (
            "Fiction",
            ["Fiction", "Science Fiction, War"],
            ["fiction", "Fictional", "Fiction_"],
        ),
        ("War", ["Post-War", "War|Drama"], ["Warden", "éWar"]),
        ("Kids (6+)", ["Kids (6+)x"], ["Kids (6+)", "Kids (6+), War", "Kids 66"]),
    ],
)
def test_marked_terms_match_on_word_boundaries(spark, term, found_in, not_found_in):
    def contains_term(column):
        return text.mark_boundaries(column).contains(text.mark_term(F.lit(term)))

    assert evaluate(spark, contains_term, found_in + not_found_in) == [True] * len(
        found_in
    ) + [False] * len(not_found_in)


def test_numbers_are_formatted_for_dashboard(spark):
    assert evaluate(spark, display.two_decimals, [3.0, 3.456, None], "double") == [
        "3.00",
        "3.46",
        "N/A",
    ]
    numbers = [1234567.9, -1000.5, 0.2, 1.5e20, 1e37]
    formatted = evaluate(
        spark, display.whole_with_commas, [*numbers, 1e40, None], "double"
    )
    assert formatted == [
        *(f"{int(number):,}" for number in numbers),
        f"{10**40:,}",
        "N/A",
    ]
