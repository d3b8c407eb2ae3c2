"""Fuzz the raw file parsers against a plain Python reference. All input lines are synthetic."""

import json
import random
from collections import Counter

from pagetrail.operators.quality import profile_json_fields
from pagetrail.sources.raw_files import read_article_files, read_click_files
from tests.support import as_rows, frame, write_lines

TEXT_FRAGMENTS = [
    "a",
    "1",
    " ",
    '"',
    "\\",
    ",",
    ";",
    "#",
    "'",
    "é",
    "𠮷",
    "\xa0",
    "\u2028",
    "\x0b",
    "null",
    "{",
    "]",
    ":",
]
JSON_TYPES = {
    str: "string",
    int: "integer",
    float: "decimal",
    bool: "boolean",
    list: "array",
    dict: "object",
}


def random_text(rng: random.Random, fragments: list[str] = TEXT_FRAGMENTS) -> str:
    return "".join(rng.choices(fragments, k=rng.randrange(5)))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    assert (
        Counter(actual) - Counter(expected),
        Counter(expected) - Counter(actual),
    ) == ({}, {})


def test_parses_random_delimited_lines(spark, tmp_path):
    rng = random.Random(1)
    lines = ["header"]
    expected = []

    def generate_field() -> tuple[str, str]:
        if rng.random() < 0.3:
            value = random_text(rng, [*TEXT_FRAGMENTS, "\t"]).replace('"', "")
            return f'"{value}"', value
        value = random_text(rng).lstrip('"')
        return value, value

    for _ in range(20_000):
        raw_fields, values = zip(*(generate_field() for _ in range(rng.randint(1, 8))))
        lines.append("\t".join(raw_fields))
        if lines[-1].strip(" \t"):
            expected.append(tuple(value or None for value in (*values, *[""] * 6)[:6]))
    write_lines(tmp_path / "a.tsv", lines)
    assert_same_rows(as_rows(read_click_files(spark.read, str(tmp_path))), expected)


def random_json_lines() -> list[tuple[str, dict | None]]:
    """Return (line, parsed object or None) pairs, with about half of the lines randomly corrupted."""
    rng, cases = random.Random(2), []
    for _ in range(10_000):
        extra = rng.choice(
            [
                -0.0,
                1e30,
                10**30,
                True,
                None,
                [random_text(rng)],
                {"id": random_text(rng)},
            ]
        )
        article = {
            "id": rng.choice([-5, 10**25, random_text(rng), None]),
            "text": random_text(rng),
            "title": "T",
        }
        line = json.dumps(
            article | {random_text(rng): extra}, ensure_ascii=rng.random() < 0.5
        )
        if rng.random() < 0.5:
            pos = rng.randrange(1, len(line) + 1)
            line = (
                line[:pos]
                + rng.choice([*TEXT_FRAGMENTS, "", "\t", "}"])
                + rng.choice(["", line[pos:], line[pos + 1 :]])
            )
        try:
            parsed = json.loads(line)
            json.dumps(parsed, ensure_ascii=False).encode()
        except json.JSONDecodeError:
            parsed = None
        except UnicodeEncodeError:
            # An unpaired surrogate is valid JSON but cannot be encoded as UTF-8.
            continue
        cases.append((line, parsed))
    return cases


def test_parses_random_json_lines(spark, tmp_path):
    def build_expected_row(line: str, parsed: dict | None) -> tuple:
        values = [(parsed or {}).get(name) for name in ("id", "text", "title")]
        return *(None if value is None else str(value) for value in values), (
            line if parsed is None else None
        )

    cases = [
        (line, parsed)
        for line, parsed in random_json_lines()
        if not isinstance((parsed or {}).get("id"), float)
    ]
    write_lines(tmp_path / "a.jsonl", [line for line, _ in cases])
    assert_same_rows(
        as_rows(read_article_files(spark.read, str(tmp_path))),
        [build_expected_row(*case) for case in cases],
    )


def test_profiles_json_field_types(spark):
    cases = random_json_lines()
    objects = [parsed for _, parsed in cases if parsed]
    fields = [
        (name, JSON_TYPES.get(type(value), "null"))
        for parsed in objects
        for name, value in parsed.items()
    ]
    profile = profile_json_fields(
        frame(spark, [(line,) for line, _ in cases], "line string")
    )
    assert_same_rows(
        as_rows(profile.drop("share")),
        [(*field, count) for field, count in Counter(fields).items()],
    )
