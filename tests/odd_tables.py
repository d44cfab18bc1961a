"""Small input tables of edge-case rows. All data is synthetic, and the malformed lines are intentional.

Words use a three-letter alphabet, so similar spellings, shared prefixes, ties and cycles are common. The data is
skewed: one word, one context, one user and one request each account for about a third of their table.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from itertools import product

from tests.support import hebrew, yearly

HOT_WORD = hebrew("ab")
WORDS = [
    hebrew("".join(letters))
    for length in (1, 2, 3, 4)
    for letters in product("abc", repeat=length)
][::3]
LONG_WORDS = [
    hebrew("d" * 70 + suffix)
    for suffix in ("", "a", "b", "c", "aa", "ab", "ac", "ba", "abc")
]
NON_INITIAL_WORDS = [hebrew("zz"), hebrew("zy")]
NON_WORD_TOKENS = [
    ",",
    '"',
    "\\",
    "#",
    "$",
    "7",
    "null",
    "NaN",
    "*C0*",
    "<unk>",
    "-1",
    "\U0001d51e",
    "\uffee",
    "\u05b8",
    hebrew("a\u05b8b"),
    hebrew("\u200fab"),
    hebrew("a\u05beb"),
    hebrew("a\u05f4b"),
    hebrew("ab\u2028"),
    hebrew("a\u00a0b"),
    hebrew("\ufeffab"),
]
INVALID_NUMBERS = [
    "",
    "x",
    "-2",
    "5.0",
    " 5",
    "5 ",
    "1e3",
    "9223372036854775808",
    "+",
    "\u0665",
    "5\u0085",
]
EDGE_CASE_NUMBERS = ["+5", "007", "0", "3000000000", "0" * 30 + "1"]


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    return {
        "yearly_ngrams": _generate_yearly_ngrams(rng),
        "corpus_lines": [
            ("clean.txt", hebrew("a b c\t1")),
            *_assign_file_names(rng, _generate_corpus_lines(rng, 1)),
        ],
        "sequence_records": [
            (rng.choice([3, -1, 2**40]), line)
            for line in _generate_corpus_lines(rng, 4)
        ],
        "join_input": _assign_file_names(
            rng, _add_corrupt_lines(rng, _generate_count_lines(rng))
        ),
        "calculate_input": [
            *(
                ("C0", line)
                for line in (
                    "90000",
                    "900",
                    "90000",
                    "x",
                    None,
                    "99999999999999999999",
                    "+99999",
                )
            ),
            *_assign_file_names(
                rng, _add_corrupt_lines(rng, _generate_partial_lines(rng))
            ),
        ],
        "sort_input": _assign_file_names(
            rng, _add_corrupt_lines(rng, _generate_model_lines(rng))
        ),
        "documents": _generate_documents(rng),
        "passages": _generate_passages(rng),
        "suggest_requests": _generate_requests(rng),
        "scan_candidates": _generate_scans(rng),
        "word_pairs": [(_random_cell(rng), _random_cell(rng)) for _ in range(30)]
        + [(HOT_WORD, HOT_WORD), (None, None)] * 2,
        "deliveries": [
            (1, None),
            (2, datetime(2024, 3, 1, tzinfo=timezone.utc)),
            (4, None),
        ],
    }


def _random_word(rng: random.Random) -> str:
    return (
        HOT_WORD if rng.random() < 0.3 else WORDS[int(len(WORDS) * rng.random() ** 3)]
    )


def _random_token(rng: random.Random) -> str:
    return rng.choice(NON_WORD_TOKENS) if rng.random() < 0.08 else _random_word(rng)


def _random_cell(rng: random.Random) -> str | None:
    edge_cases = [
        None,
        "",
        f" {HOT_WORD}",
        f"{HOT_WORD} ",
        f"{HOT_WORD}\n",
        f"{HOT_WORD} {HOT_WORD}",
    ]
    return rng.choice(edge_cases) if rng.random() < 0.06 else _random_token(rng)


def _words(rng: random.Random, count: int) -> str:
    return " ".join(_random_word(rng) for _ in range(count))


def _generate_yearly_ngrams(rng: random.Random) -> list[tuple]:
    ngrams = [
        (_random_cell(rng), _random_cell(rng), _random_cell(rng)) for _ in range(500)
    ]
    ngrams += [(HOT_WORD, HOT_WORD, rng.choice(WORDS + LONG_WORDS)) for _ in range(250)]
    ngrams += [
        (
            _random_word(rng),
            *rng.sample([rng.choice(NON_INITIAL_WORDS), _random_word(rng)], 2),
        )
        for _ in range(20)
    ]
    ngrams += [
        (word, _random_word(rng), None) for word in LONG_WORDS[:6] + LONG_WORDS[1:2] * 9
    ]
    years = [None, 0, 9999, -5, 1938, 1949, 1950, 1951, 1953, 1957, 1962, 1999, 2000]
    weights = [None, 0, -3, 1, 1, 1, 1, 1, 2, 3, 5, 11, 40]
    rows = [
        (*ngram, rng.choice(years), rng.choice(weights), rng.randint(1, 4))
        for ngram in ngrams
    ]
    cyclic_phrase_rows = yearly(
        ("k l m", 9),
        ("l m n", 4),
        ("m n o", 7),
        ("n o m", 3),
        ("o m n", 8),
        ("j l m", 5),
    )
    return (
        rows
        + rows[:30]
        + cyclic_phrase_rows
        + yearly(("q q q", 3_000_000_000), ("p q q", 3), delivery=3)
    )


def _generate_corpus_lines(rng: random.Random, num_fields: int) -> list[str | None]:
    def random_number() -> str:
        draw = rng.random()
        return rng.choice(
            INVALID_NUMBERS
            if draw < 0.04
            else EDGE_CASE_NUMBERS if draw < 0.1 else ["1", "1", "2", "1999"]
        )

    def random_line() -> str:
        ngram = " ".join(
            _random_token(rng) for _ in range(rng.choice([1, 2, 3, 3, 3, 3, 4]))
        )
        ngram = rng.choice(
            [f" {ngram}", f"{ngram}  ", ngram.replace(" ", "  "), *[ngram] * 25]
        )
        return "\t".join(
            [
                ngram,
                *(
                    random_number()
                    for _ in range(num_fields + rng.choice([-1, 1, *[0] * 15]))
                ),
            ]
        )

    ones = "\t1" * num_fields
    edge_cases = [
        None,
        "",
        ones,
        f"   {ones}",
        _words(rng, 40) + ones,
        hebrew("x y x") + "\t0" * num_fields,
    ]
    return (
        [random_line() for _ in range(400)]
        + edge_cases
        + [f"{HOT_WORD} {NON_INITIAL_WORDS[0]} {w}{ones}" for w in WORDS[:3]]
    )


def _generate_count_lines(rng: random.Random) -> list[str]:
    counts = ["0", "1", "4", "19", "250", "3000000000", "+4", "9223372036854775808"]
    return [
        f"{_words(rng, rng.choice([1, 2, 3, 3, 4]))}\t{rng.choice(counts)}"
        for _ in range(300)
    ]


def _generate_partial_lines(rng: random.Random) -> list[str]:
    field_values = (
        ["-1"] * 30
        + ["0", "3", "12", "250", "007", "3000000000"] * 6
        + ["-2", "9223372036854775808"]
    )
    return [
        f"{_words(rng, 3)}\t{' '.join(rng.choices(field_values, k=5))}"
        for _ in range(300)
    ]


def _generate_model_lines(rng: random.Random) -> list[str]:
    values = [
        "0.25",
        "2.5E-1",
        "2.5E-4",
        "NaN",
        "0.0",
        "1.0E-999",
        "12.0E1",
        "0.1234567890123456789",
        "1",
        "1.0e-3",
    ]
    hot_trigrams = [f"{HOT_WORD} {HOT_WORD} {word}" for word in WORDS]
    return [
        f"{trigram}\t{rng.choice(values)}"
        for trigram in hot_trigrams + [_words(rng, 3) for _ in range(250)]
    ]


def _add_corrupt_lines(rng: random.Random, lines: list[str]) -> list[str | None]:
    truncated = [line[: rng.randrange(len(line))] for line in rng.sample(lines, 40)]
    concatenated = [a + b for a, b in zip(rng.sample(lines, 5), lines)]
    return [
        *lines,
        *lines[:20],
        *truncated,
        *concatenated,
        None,
        "",
        f"\ufeff{hebrew('y')}{lines[0]}",
        f"{lines[1]}\u2028",
    ]


def _assign_file_names(rng: random.Random, lines: list[str | None]) -> list[tuple]:
    return [(rng.choice(["r-0", "r-1", "_odd name/\u05d0"]), line) for line in lines]


def _generate_documents(rng: random.Random) -> list[tuple]:
    tokens = [
        "The",
        "the",
        "cat",
        "CAT",
        "Été",
        "été",
        "straße",
        "x1",
        "42",
        ",",
        "?!",
        "\n",
        "\r\n",
        "\xa0",
        HOT_WORD,
    ]
    texts = [" ".join(rng.choices(tokens, k=rng.randrange(60))) for _ in range(25)] + [
        None,
        "",
        "two words",
    ]
    return [
        (text, rng.choice(["en", "en", "EN", None, "und", "", "a/b=\u05d0"]))
        for text in texts + texts[:3]
    ]


def _generate_passages(rng: random.Random) -> list[tuple]:
    def random_passage_token() -> str:
        misspelled = _random_word(rng) + hebrew(rng.choice("abcx"))
        edge_cases = [
            misspelled,
            _words(rng, 3).replace(" ", ""),
            rng.choice(LONG_WORDS),
            rng.choice(NON_INITIAL_WORDS),
        ]
        return rng.choice(edge_cases) if rng.random() < 0.15 else _random_token(rng)

    def random_body() -> str:
        return "".join(
            random_passage_token() + rng.choice([" "] * 9 + ["  ", "\t", "\r\n"])
            for _ in range(rng.randrange(40))
        )

    long_words = " ".join(f"{HOT_WORD} {HOT_WORD} {word}" for word in LONG_WORDS)
    bodies = [random_body() for _ in range(40)] + [None, "", " \t ", long_words]
    genres = ["press", "law", "", "unknown", None]
    years = [None, 0, 1850, 1990]
    return [
        (i - 3, text, rng.choice(genres), rng.choice(years), rng.random() < 0.3)
        for i, text in enumerate(bodies + bodies[:4])
    ]


def _generate_requests(rng: random.Random) -> list[tuple]:
    def random_request(request_id: int) -> tuple:
        event_time = datetime(
            rng.choice([1969, 2025]), 3, 1, tzinfo=timezone.utc
        ) + timedelta(minutes=rng.randrange(200))
        delay = rng.choice(
            [
                timedelta(0),
                timedelta(minutes=10),
                timedelta(minutes=10, microseconds=1),
                timedelta(2),
            ]
        )
        chosen = _random_cell(rng)
        typed = rng.choice(
            [
                None,
                "",
                "",
                "%",
                "_",
                ".",
                " ",
                LONG_WORDS[1],
                *[_random_word(rng)[: rng.randint(1, 3)]] * 6,
            ]
        )
        user_id = rng.choice([None, 1, 1, 2, 3, 4])
        return (
            request_id,
            user_id,
            rng.choice([None, *[event_time] * 15]),
            event_time + delay,
            _random_cell(rng),
            _random_cell(rng),
            typed,
            chosen,
        )

    requests = [random_request(request_id) for request_id in range(250)]
    requests += rng.sample(requests, 40) + requests[:1] * 120
    rng.shuffle(requests)
    return requests


def _generate_scans(rng: random.Random) -> list[tuple]:
    confidences = [
        None,
        0.0,
        -0.5,
        1.5,
        float("nan"),
        1.0,
        *[0.5] * 10,
        0.25,
        0.25,
        0.125,
        0.9,
        0.3,
    ]
    labels = [True, False, None]
    return [
        (
            scan_id,
            slot_no,
            _random_cell(rng),
            rng.choice(confidences),
            rng.choice(labels) if scan_id % 2 else None,
        )
        for scan_id in range(40)
        for slot_no in rng.sample(range(-1, 12), rng.randint(1, 7))
        for _ in range(rng.randint(1, 4))
    ] + [(99, 1, None, 0.5, True)]
