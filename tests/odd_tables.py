"""Small test tables with many edge-case values. All data, including the corrupt lines, is synthetic."""

import json
import random
from datetime import datetime, timedelta

from pagetrail.operators.labels import STANDARD_TOPICS
from pagetrail.sources.schemas import CLICK_COLUMNS

FRONT_PAGE = "4171"
VALID_IDS = [
    *map(str, range(1, 31)),
    "007",
    "0",
    "00",
    "100",
    "2147483647",
    "0" * 30 + "12",
]
DIRTY_IDS = [
    None,
    "",
    " ",
    "unknown",
    " 5 ",
    "id:6",
    "-7",
    "1.0",
    "1,2",
    "٣9",
    "٣",
    "2147483648",
    "9" * 40,
    "7x",
]
VALID_COUNTS = [
    "10",
    "10",
    "11",
    "12",
    "40",
    "250",
    "1",
    "012",
    " 12 ",
    "+13",
    "\t14\n",
    "2147483647",
]
INVALID_COUNTS = [
    None,
    "",
    " ",
    "0",
    "-1",
    "-2147483648",
    "12.5",
    "1e3",
    "12,000",
    "n/a",
    "2147483648",
    "\x0112",
    "٣",
]
TITLES = [
    None,
    "",
    "  ",
    " Padded ",
    "\tTabbed",
    "\xa0Fixed",
    "Ünï",
    "～",
    "𠮷",
    "apple",
    "Apple",
    'A,"B"',
]
WORDS = [
    "art",
    "Art",
    "music",
    "MUSIC.",
    "science",
    "ÄB",
    "äb",
    "𠮷",
    "～",
    "a\xa0b",
    "",
    "x\ty",
    "z\x0b",
]
TEXTS = [None, "", "   ", "\t\n", " \tlead", "trail\n\n ", "one", "🔭" * 4]
TOPICS = ["art", "music", "science", "miscellany", "unknown"]
TYPES = ["link"] * 6 + ["link ", "LINK", "", None]
START_TIME = datetime(2025, 3, 3)

CLICK_LINES = [
    "",
    " \t ",
    "\t".join(CLICK_COLUMNS),
    "1\t2",
    "1\t2\t3\tA\tB\tlink\tsurplus\tfields",
    "1;2;3;A;B;link",
    '"1"\t"2"\t"30"\t"Tab\tinside"\t""\t"link"',
    '1\t2\t30\tSaid_"so"\t"Tab\t"\tlink',
    '1\t2\t30\t"Back\\slash\\"\tC:\\\\dir\tlink',
    "#1\t2\t30\tNot_a_comment\tNULL\tlink",
]
ARTICLE_LINES = [
    "",
    " \t",
    "{}",
    "not json",
    '{"id": "1", "text": "cut of',
    '{"id": "1", "text": "art", "title": "T"',
    '{"id": "1", "text": "art", "title": "T"} junk',
    '{"id": "1", "text": "art", "title": "T"}]',
    '{"id": "1", "text": "art", "title": "T"},{"id": "2"}',
    '{"id": "1", "text": "art", "title": "T"}{"id": "2"}',
    "{'id': '1', 'text': 'art', 'title': 'T'}",
    ' \t{"title": "T", "text": "caf\\u00e9 \\"x\\" \\\\", "id": 2} ',
    '{"\\u0069d": "\\u0033", "text": "music", "title": "T", "ID": "4", "": 0}',
    '{"id": 5, "text": "12", "title": "true", "a": [1, "x"], "b": {"id": 1}, "c": 1.0, "d": 1e3, "e": false}',
    '{"id": 99999999999999999999999, "text": "", "title": " "}',
    '{"id": -6, "text": "[", "title": "{", "c": 7, "d": null}',
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate the standard tables with nulls, duplicates, ties, dirty values and skew (one page has a third of the rows)."""
    rng = random.Random(seed)

    def generate_page_id() -> str | None:
        return rng.choice(
            rng.choices([[FRONT_PAGE], VALID_IDS, DIRTY_IDS], [3, 6, 1])[0]
        )

    def generate_title(page_id: str | None) -> str | None:
        return rng.choice(TITLES) if rng.random() < 0.3 else f"Page_{page_id}"

    def generate_text() -> str | None:
        return (
            rng.choice(TEXTS)
            if rng.random() < 0.25
            else " ".join(rng.choices(WORDS, k=rng.randint(1, 30)))
        )

    def generate_edge() -> tuple:
        source = None if rng.random() < 0.1 else generate_page_id()
        target = generate_page_id()
        count = rng.choice(INVALID_COUNTS if rng.random() < 0.15 else VALID_COUNTS)
        return (
            source,
            target,
            count,
            generate_title(source),
            generate_title(target),
            rng.choice(TYPES),
        )

    def generate_feed_record(record_id: int) -> tuple:
        event_time = START_TIME + timedelta(
            hours=rng.randrange(0, 20 * 24, 6), microseconds=rng.choice([0, -1])
        )
        delay = timedelta(
            hours=rng.choice([0, 1, 24, -3, 100]), microseconds=rng.choice([0, 1])
        )
        return (
            record_id,
            None if rng.random() < 0.1 else event_time,
            event_time + delay,
            *generate_edge(),
        )

    def generate_revision(revision_id: int) -> tuple:
        edited_at = START_TIME + timedelta(days=rng.randrange(6))
        page_id = generate_page_id()
        received_at = edited_at + timedelta(days=rng.randrange(9))
        return (
            revision_id,
            edited_at,
            received_at,
            page_id,
            generate_text(),
            generate_title(page_id),
            rng.random() < 0.2,
        )

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rng.choices(rows, k=len(rows) // 5)

    def split_into_files(lines: list[str], header_lines: list[str]) -> list[tuple]:
        files = {
            f"delivery {part}.txt": header_lines + lines[part::3] for part in range(3)
        } | {"_only.txt": header_lines}
        return [
            (name, line_no, line)
            for name, file_lines in files.items()
            for line_no, line in enumerate(file_lines, 1)
        ]

    articles = [
        (page_id, generate_text(), generate_title(page_id))
        for page_id in [*VALID_IDS[4:], *DIRTY_IDS, FRONT_PAGE, "55"]
    ]
    tsv_lines = [
        "\t".join(value or "" for value in generate_edge()).replace("\n", "")
        for _ in range(150)
    ]
    json_lines = [
        json.dumps(dict(zip(("id", "text", "title"), article))) for article in articles
    ]
    ones = [1.0] * 63
    vectors = [
        None,
        [],
        ones,
        [*ones, None],
        [*ones, float("nan")],
        [*ones, float("inf")],
        [0.0] * 64,
    ]
    vectors += [[rng.gauss(0, 1) for _ in range(64)] for _ in range(40)]
    embeddings = [
        (vec_id, vector, rng.choice([None, -1, 2, 3]))
        for vec_id, vector in enumerate(vectors)
    ]
    return {
        "clickstream": add_duplicates([generate_edge() for _ in range(900)])
        + [("1", "2", "5", "A", "B", "lone")] * 2,
        "articles": add_duplicates(articles),
        "clickstream_lines": split_into_files(
            CLICK_LINES + tsv_lines, ["\t".join(CLICK_COLUMNS)]
        ),
        "article_lines": split_into_files(ARTICLE_LINES + json_lines, []),
        "topics": [
            (topic, order)
            for order, topic in reversed(list(enumerate(STANDARD_TOPICS, 1)))
        ],
        "article_labels": [
            (page_id, rng.choice(TOPICS), rng.random() < 0.3)
            for page_id in [*VALID_IDS[::2], "-7"]
        ],
        "click_feed": add_duplicates(
            [generate_feed_record(record_id) for record_id in range(400)]
        ),
        "article_revisions": add_duplicates(
            [generate_revision(revision_id) for revision_id in range(120)]
        ),
        "embeddings": embeddings + [(100, [*ones, 1.0], 10), (101, [*ones, 1.0], 9)],
    }
