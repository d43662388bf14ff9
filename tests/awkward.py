"""Generate small input tables with a high rate of dirty data, ties and hot keys.

All companies, questions and corrupted lines are synthetic test data.
"""

import csv
import io
import json
import math
import random
from datetime import timedelta

from tests.helpers import parse_utc
from trefoil.rules import MEASURES, SCORE_BOUNDS
from trefoil.schemas import RATING, RAW_RATINGS

TICKERS = [
    None,
    "",
    " \t",
    "NA",
    "na ",
    "É1",
    "\U0001d538",
    "\uff21",
    *(f"T{number}" for number in range(70)),
]
NAMES = [
    None,
    "",
    "Plain",
    ' "Quoted", Inc.\xa0',
    "Two\nLines",
    "Para\n\ngraph",
    "back\\slash",
    "株式会社",
]
NAMES += ["NaN", "long " * 150]
INDUSTRIES = [
    None,
    "",
    " ",
    "All",
    "Tech",
    "Tech",
    "Tech",
    " Tech\u3000",
    "tech",
    "Oil, Gas",
    "Cafés",
]
EXCHANGES = [None, "", "MAIN", ' " MAIN " ', '"MAIN"']
GRADES = [None, "", "All", "AAA", "AA", " a ", "BBB", "bbb", "BB", "B", "CCC", "NR"]
DATES = [
    None,
    "",
    "19-04-2022",
    "1-6-2025",
    "31-5-2025",
    "01-06-2026",
    "2-6-2026",
    "31-02-2022",
    "2022-04-19",
]
DATES += [
    "1-1-0000",
    "1-1-26",
    " 1-1-2026",
    "1-1-2026\n",
    "01-04-2026 00:00",
    "5-10-1582",
]
EDGE_CASE_SCORES = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -1.0]
QUESTIONS = [
    None,
    "",
    " \u2003",
    "???",
    "How is t1 rated?",
    "T2, t2 or $HOT?",
    "na",
    "t1é t3\nT4",
    "best in Tech",
]


def generate_edge_case_tables(seed=0):
    rng = random.Random(seed)
    ratings = [_random_rating(rng) for _ in range(260)]
    ratings += [{}, {}, {"industry": "Unscored"}, *[ratings[0]] * 40]
    embeddings = [_random_embedding(rng) for _ in range(40)]
    return {
        "ratings": ratings,
        "rating_updates": _generate_updates(rng),
        "rating_csv_lines": _add_line_numbers(_generate_csv_lines(rng)),
        "extract_lines": _add_line_numbers(_generate_json_lines(rng)),
        "filter_selections": [
            {
                "selection_id": selection_id,
                "industry": rng.choice(["All", "Unscored", "Nowhere", *INDUSTRIES]),
                "risk": rng.choice(
                    [None, "All", "All", "Low Risk", "Unknown", "low risk"]
                ),
                "grade": rng.choice([None, "All", "All", "All", "", "bbb", " a "]),
            }
            for selection_id in range(60)
        ],
        "stored_chunks": [
            _random_chunk(rng, chunk_id, embeddings)
            for chunk_id in rng.sample(range(-50, 500), 150)
        ],
        "standing_questions": [
            {
                "question_id": question_id,
                "industry": rng.choice([None, None, "Tech", "", "Nowhere"]),
            }
            | _random_question(rng, embeddings)
            for question_id in range(40)
        ],
        "chat_questions": [
            {
                "question_id": question_id,
                "asked_at": _random_timestamp(rng),
                "theme": rng.choice([None, "other", "best_overall"]),
            }
            | _random_question(rng, embeddings)
            for question_id in range(-10, 50)
        ],
        "documents": [
            {"doc_id": doc_id, "text": text}
            for doc_id, text in enumerate([*NAMES, " \n ", "x" * 1200])
        ],
        "snapshot_lines": _add_line_numbers(_generate_snapshot_lines(rng)),
    }


def _score(rng, measure):
    low, high = SCORE_BOUNDS[measure]
    boundary = low + rng.randrange(5) * (high - low) / 4
    typical_score = float(rng.randrange(low, high, 23))
    boundary_scores = [
        boundary,
        boundary - 1,
        boundary - 1 / 32,
        boundary + 1 / 64,
        boundary + 0.5,
    ]
    return rng.choice(
        [typical_score] * 6
        + [*boundary_scores, typical_score * 10, rng.choice(EDGE_CASE_SCORES)]
    )


def _random_rating(rng):
    rating = {
        "ticker": rng.choice(
            [rng.choice(["HOT", " hot\n"]), rng.choice(TICKERS), rng.choice(TICKERS)]
        ),
        "name": rng.choice(NAMES),
        "industry": rng.choice(INDUSTRIES),
        "exchange": rng.choice(EXCHANGES),
        "currency": rng.choice([None, "USD", " eur"]),
        "last_processing_date": rng.choice(DATES),
        "logo": None,
    }
    for identifier in ("cik", "weburl"):
        rating[identifier] = rng.choice(
            [None, " ", f"{rng.randrange(500)}", f" {rng.randrange(500)}\t"]
        )
    for measure in MEASURES:
        rating[f"{measure}_score"] = _score(rng, measure)
        rating[f"{measure}_grade"] = rng.choice(GRADES)
        rating[f"{measure}_level"] = rng.choice([None, "High", " low "])
    return rating


def _random_timestamp(rng):
    """Return a random timestamp, usually within minutes of a month boundary and never in August."""
    return parse_utc(f"2026-{rng.choice(['07', '07', '10', '11'])}-01") + timedelta(
        days=rng.choice([0, 0, 0, rng.randrange(-28, 28)]),
        minutes=rng.randrange(-20, 20),
        microseconds=rng.choice([0, -1]),
    )


def _generate_updates(rng):
    updates = []
    for update_id in rng.sample(range(10_000), 700):
        published_at = _random_timestamp(rng)
        rating = {
            name: value
            for name, value in _random_rating(rng).items()
            if name in RATING.names
        }
        if rng.random() < 0.7:
            rating |= {
                "industry": "Tech",
                "total_score": rng.choice([1100.0, 1100.0, 1100.0, 1200.0, 900.0]),
            }
        if rng.random() < 0.05:
            rating["ticker"] = f"new{rng.randrange(9)}"
        delay = timedelta(
            hours=rng.choice([0, -1, 24, 300]), microseconds=rng.randrange(2)
        )
        timestamps = {
            "published_at": published_at if rng.random() < 0.97 else None,
            "received_at": published_at + delay,
        }
        updates.append({"update_id": update_id} | timestamps | rating)
    updates += rng.choices(updates, k=60) + [updates[3]] * 50
    rng.shuffle(updates)
    return updates


def _format_csv_line(fields, quoting=csv.QUOTE_MINIMAL):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def _generate_csv_lines(rng):
    yield from [
        ("header only.csv", "ticker,name"),
        ("blank.csv", ""),
        ("007", ""),
        ("007", "TICKER"),
        ("007", "NA"),
    ]
    for file_name in ("plain.csv", "_hidden [1]+%20*.csv", "../größe/ü=1.csv", ""):
        columns = rng.sample([*RAW_RATINGS.names, "notes"], rng.randrange(19, 23))
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        header = _format_csv_line(
            [rng.choice([name, name.upper(), f" {name}\t"]) for name in columns],
            quoting,
        )
        yield file_name, rng.choice(["", "\ufeff"]) + header
        for _ in range(50):
            rating = _random_rating(rng)
            dirty_values = ["N/A", "None", " NA", " 700 ", "7,5", "9d"]
            fields = [
                rng.choice([rating.get(name)] * 30 + dirty_values) for name in columns
            ]
            fields = rng.choice(
                [fields] * 8 + [fields[:7], [*fields, ""], ["extra", *fields]]
            )
            yield from [(file_name, _format_csv_line(fields, quoting))] * rng.choice(
                [1, 1, 1, 2]
            )
            if rng.random() < 0.1:
                yield file_name, rng.choice(["", "  "])


def _generate_json_lines(rng):
    malformed_lines = [
        "",
        " ",
        "null",
        "[",
        "12",
        '[{"ticker": "A"}]',
        '{"ticker": "A"} x',
        '{"ticker": "A"}{}',
    ]
    malformed_lines += ["{'ticker': 'A'}", "{}"]
    yield from (("broken.json", line) for line in malformed_lines)
    for _ in range(120):
        rating = {
            name: value
            for name, value in _random_rating(rng).items()
            if value not in (math.inf, -math.inf)
        } | {
            "name": rng.choice([*NAMES, math.nan, 'a": NaN, "b']),
            "social_score": rng.choice(
                [
                    300,
                    300.5,
                    "412",
                    "1e2",
                    "withheld",
                    "NaN",
                    "12d",
                    math.nan,
                    None,
                    True,
                ]
            ),
            "last_processing_date": rng.choice(
                ["2026-05-01", "NaT", "2026-5-1", "2026-02-30", None, math.nan]
            ),
            "ingested_at": "2026-05-27T"
            + rng.choice(["06:00:27.274817", "06:00:27", "25:00:00", "06:00:27+02:00"]),
            "as_of_date": "2026-05-27",
            "Ticker": rng.choice([True, False, None]),
            "revision": rng.choice([1, -7, math.nan]),
            "whole": 2.0,
            "origin": rng.choice([{"ticker": "inner", "depth": math.nan}, [1, "two"]]),
            "mixed key": rng.choice([1, "1"]),
        }
        line = json.dumps(
            dict(rng.sample(sorted(rating.items()), len(rating) - 2)),
            ensure_ascii=rng.random() < 0.5,
        )
        yield f"part {rng.randrange(3)}.json", line[
            : rng.choice([None] * 9 + [rng.randrange(1, len(line))])
        ]


def _generate_snapshot_lines(rng):
    choices = {
        "ticker": [None, math.nan, "NaN", " a", "HOT"],
        "name": [*NAMES, '"true" -Infinity }]'],
        "industry": INDUSTRIES,
        "total_score_normalized": [
            None,
            math.nan,
            math.inf,
            -math.inf,
            50,
            7.25,
            1e-7,
            True,
            [1],
        ],
        "industry_rank": [3, 3.0, 3.5, 1e30, 2**63 - 1, 2**63, "<NA>", False],
        "total_grade_numeric": [7, -1.0, 2**31, 1e-30],
        "above_industry_avg": [True, False, "true", "False", 1, None],
        "last_processing_date": ["2026-05-01", "2026-02-30", "NaT", 20260501],
        "ingested_at": [
            "2026-05-01T06:00:00",
            "2026-05-01T06:00:00.25",
            "2026-05-01T06:00:00Z",
            "2026-05-01",
        ],
        "Ticker": [{"ticker": "inner", "depth": [math.nan]}],
    }
    file_specs = (
        (18, 1, 9, None),
        (19, 1, 60, None),
        (19, 2, 40, None),
        (20, 1, 5, -9),
        (21, 1, 0, None),
    )
    for day, part, row_count, truncate_at in file_specs:
        rows = [
            {key: rng.choice(choices[key]) for key in rng.sample(list(choices), 9)}
            for _ in range(row_count)
        ]
        text = json.dumps(rows, indent=part, ensure_ascii=part == 1)[:truncate_at]
        yield from (
            (f"snapshot_2026-05-{day} +{part}%.json", line) for line in text.split("\n")
        )


def _add_line_numbers(lines):
    numbered = [
        {"line_id": 7 * i - 100, "file_name": name, "line": line}
        for i, (name, line) in enumerate(lines)
    ]
    return numbered[::-1]


def _random_embedding(rng):
    vector = [rng.randrange(-2, 3) / 4 for _ in range(5)] + [0.0] * 379
    invalid_vectors = [None, vector[:128], [*vector, 0.0]]
    invalid_vectors += [
        [invalid_value, *vector[1:]]
        for invalid_value in (math.nan, math.inf, -math.inf, None)
    ]
    return rng.choice([vector] * 25 + invalid_vectors)


def _random_chunk(rng, chunk_id, embeddings):
    metadata = {
        "ticker": rng.choice(
            [None, "", "HOT", "HOT", "hot", "GONE", "NA", "T1", "T2", "T3", "T4", "T5"]
        ),
        "name": rng.choice(NAMES),
        "industry": rng.choice([None, "", "Tech", "Tech"]),
        "grade": rng.choice([None, "", "BBB"]),
        "risk": rng.choice([None, "Low Risk", "High Risk"]),
    }
    return {
        "chunk_id": chunk_id,
        "text": rng.choice(
            [None, "", f"note {chunk_id}\nsecond line", f"\nnote {chunk_id}"]
        ),
        "metadata": rng.choice([metadata] * 9 + [None]),
        "embedding": rng.choice(embeddings + embeddings[:1] * 20),
    }


def _random_question(rng, embeddings):
    return {
        "question": rng.choice(QUESTIONS),
        "embedding": rng.choice([*embeddings, _random_embedding(rng)]),
    }
