"""Small input tables that cover edge cases. All of the data is synthetic.

Values are drawn from small pools, so ties, duplicates, cycles and hot keys are common. Documents
are deliberately corrupted.
"""

import random
from datetime import date, datetime, timedelta, timezone

from orgatlas.plans.addresses import ADDRESS_HEADERS

HOT_IDENTIFIER = 314159268
IDENTIFIERS = [
    HOT_IDENTIFIER,
    0,
    7,
    12345678,
    123456789012345678,
    *range(200000000, 200000045),
]
NAMES = [
    None,
    "",
    " ",
    "AB",
    "NA",
    "FJORD BYGG AS",
    "Fjord Bygg AS",
    "FJORD  BYGG AS ",
    "FJORD BYG AS",
    "FJORD BYGG A/S",
    "FJROD BYGG AS",
    "BLÅ RØR",
    "blå rør",
    'A "B"; C, D',
    "<A> & B",
    "100% A_B",
    "A\\B",
    "A\nB",
    "A\r\nB",
    "KAFE\N{COMBINING ACUTE ACCENT}",
    "KAFÉ",
    "\N{FISH} FISK \N{FISH}",
    "LANG " * 60 + "AS",
]
FLAGS = ["Nei"] * 6 + ["Ja"] * 3 + [None, "nei", "Nei ", ""]
STREETS = [
    "Kaia 1",
    "KAIA  1 ",
    "kaia\n1",
    "Torget 2",
    'Bygg "A"; Veien 3',
    "Åsen 4, 2. etasje",
    " ",
    "a\\",
]
POSTCODES = ["0250", "250", " 5003 ", "9999", "123456", "0250", "5003"]
TOWNS = ["OSLO", "Oslo ", "FØRDE", "førde"]
COUNTRY_CODES_AND_NAMES = [("NO", "Norge")] * 4 + [
    ("no", "Norge"),
    ("SE", "Sverige"),
    ("NA", "Namibia"),
]
CHANGE_TYPES = ["register", "update", "update", "remove", "REMOVE", None]
DATES = ["2024-02-29", "2023-02-29", "2024-2-9", "2024-02-09 ", "09.02.2024", None]
HTTP_STATUSES = [200] * 9 + [None, None, 204, 400, 404, 410, 429, 500, 503]
LIKE_PATTERNS = [
    "%",
    "_",
    "%%",
    "__%",
    "fjord bygg as",
    "fjord%",
    "% as",
    "%bygg%",
    "%rØr",
    "%rør",
    "a_b",
    "a\\b",
    "%\\",
    "f%b%g%s",
    '%"%',
    "kaia _",
    "%1",
    "o_lo",
    "n_",
    "no",
    "norge",
    "%\N{FISH}",
    "_ fisk _",
    "fjord byggg as",
    "blå ror",
    "[a-z]%",
    "name",
    "abc",
    "lang " * 60 + "sa",
]
START_TIME = datetime(2025, 3, 29, 22, tzinfo=timezone.utc)


class _TestDataGenerator(random.Random):
    def identifier(self) -> int:
        return HOT_IDENTIFIER if self.random() < 0.33 else self.choice(IDENTIFIERS)

    def maybe(self, value, fallback=None, probability=0.9):
        return value if self.random() < probability else fallback

    def instant(self) -> datetime:
        days = self.choice([0, 0, 0, 1, 1, 2, 30, 31])
        minutes = 30 * self.randrange(8)
        return START_TIME + timedelta(
            days, minutes=minutes, microseconds=self.randrange(2)
        )

    def address(self) -> list[str | None]:
        fields = [self.choice(STREETS), self.choice(POSTCODES), self.choice(TOWNS)]
        invalid = [None, "", "N/A", "SW1A", "-1", "1\n"]
        return [
            self.maybe(v, self.choice(invalid), 0.95)
            for v in (*fields, *self.choice(COUNTRY_CODES_AND_NAMES))
        ]

    def number_text(self, number: int) -> str | None:
        edge_cases = [None, f" 0{number} ", "NaN", "12x", "1.0"]
        return self.maybe(str(number), self.choice(edge_cases), 0.85)

    def field(self, value: str | None) -> str:
        value = value or ""
        must_quote = any(character in value for character in '";\r\n')
        return (
            '"' + value.replace('"', '""') + '"'
            if must_quote or self.random() < 0.5
            else value
        )

    def document(self, header: list[str], records: list[list]) -> str | None:
        columns = [index for index in range(len(header)) if self.random() < 0.98]
        self.shuffle(columns)
        lines = [[line[index] for index in columns] for line in (header, *records)]
        if self.random() < 0.1:
            lines = [lines[0] + header[:1], *(line + ["1"] for line in lines[1:])]
        lines[1:] = [
            self.maybe(line, self.choice([line[:-1], line + ["x"]]))
            for line in lines[1:]
        ]
        eol = self.choice(["\n", "\r\n", "\n\n"])
        text = eol.join(
            ";".join(map(self.field, line)) for line in lines
        ) + self.choice(["", eol])
        text = self.choice(["", "", "\N{ZERO WIDTH NO-BREAK SPACE}", "\n"]) + text
        truncated = text[: self.randrange(len(text) + 1)]
        malformed = [None, "", "\n", truncated, text + "\r", "<p>\nFeil\n</p>"]
        return self.maybe(text, self.choice(malformed), 0.88)

    def body(self, requested_id: int) -> str | None:
        records = [
            [
                self.number_text(
                    self.maybe(requested_id, self.choice(IDENTIFIERS), 0.7)
                ),
                *self.address(),
                name,
            ]
            for name in self.choices(NAMES, k=self.choice([0, 1, 1, 1, 1, 2, 3]))
        ]
        return self.document(
            [*ADDRESS_HEADERS, "navn"], records + self.maybe([], records)
        )

    def feed_file(self) -> str | None:
        records = [
            [
                self.number_text(self.identifier()),
                name,
                self.choice(FLAGS),
                self.choice(DATES),
            ]
            for name in self.choices(NAMES, k=self.randrange(12))
        ]
        return self.document(
            ["identifier", "name", "EHF_CREDITNOTE_2_0", "registered_on"], records
        )

    def arguments(self) -> list[str | None]:
        def sample_argument(values: list[str], probability: float) -> str | None:
            return self.maybe(self.choice(values), self.choice([None, ""]), probability)

        return [
            sample_argument(["0250", " 250", "00250", "5003", "abc", " ", "+250"], 0.2),
            sample_argument(LIKE_PATTERNS, 0.5),
            *(sample_argument(LIKE_PATTERNS, 0.1) for _ in range(4)),
            sample_argument(
                [*(str(self.identifier()) for _ in range(2)), " 12345678", "1 OR 1=1 "],
                0.3,
            ),
            sample_argument(["csv", "CSV", "Html", "json", "xml", "csv "], 0.8),
        ]

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.choices(rows, k=len(rows) // 8) + rows[:1] * (len(rows) // 4)
        self.shuffle(rows)
        return rows


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for all ten input tables, keyed by table name."""
    gen = _TestDataGenerator(seed)
    choice, maybe = gen.choice, gen.maybe
    contents = [gen.feed_file() for _ in range(24)]
    contents += [*contents[:4], None, None]
    requested_ids = [gen.identifier() for _ in range(300)]
    return {
        "participant_feed": [
            (
                line_no,
                maybe(gen.identifier()),
                choice(NAMES),
                choice(["P", "p", None]),
                maybe(date(2020, 1, 1)),
                choice(FLAGS),
                choice(FLAGS),
                choice(FLAGS),
            )
            for line_no in gen.sample(range(-5, 1000), 150)
        ],
        "feed_files": [
            (file_id, gen.instant(), content)
            for file_id, content in zip(gen.sample(range(-2, 120), 30), contents)
        ],
        "participant_changes": gen.with_copies(
            [
                (
                    change_id,
                    maybe(gen.identifier()),
                    gen.instant(),
                    gen.instant(),
                    choice(CHANGE_TYPES),
                    choice(NAMES),
                    choice(FLAGS),
                )
                for change_id in range(200)
            ]
        ),
        "register_responses": gen.with_copies(
            [
                (
                    response_id,
                    identifier,
                    gen.instant(),
                    choice(HTTP_STATUSES),
                    maybe(gen.randrange(900)),
                    gen.body(identifier),
                )
                for response_id, identifier in enumerate(requested_ids)
            ]
        ),
        "register_units": [
            (
                identifier,
                choice(NAMES),
                choice(["AS", "ENK", None]),
                choice(["43.110", "68.2", "4", "", None]),
                choice([None, 0, 5, 5, 2_000_000_000]),
                maybe(date(1999, 1, 1)),
                choice([True, False, None]),
                maybe(gen.identifier(), None, 0.85),
                maybe(tuple(gen.address()), None, 0.6),
                maybe(tuple(gen.address()), None, 0.3),
            )
            for identifier in gen.sample(IDENTIFIERS, 44)
        ],
        "stored_participants": [
            (
                identifier,
                choice(NAMES),
                choice(FLAGS),
                choice(["yes", "yes", "yes", "no", "YES"]),
            )
            for identifier in [None, *gen.sample(IDENTIFIERS, 44)]
        ],
        "stored_addresses": gen.with_copies(
            [
                (
                    gen.identifier(),
                    choice(STREETS),
                    int(choice(POSTCODES)),
                    choice(TOWNS),
                    *choice(COUNTRY_CODES_AND_NAMES),
                )
                for _ in range(70)
            ]
        ),
        "search_requests": gen.with_copies(
            [
                (
                    request_id,
                    choice([1, 1, 1, 2, 3, 4, None]),
                    gen.instant(),
                    *gen.arguments(),
                )
                for request_id in range(300)
            ]
        ),
        "saved_searches": [
            (search_id, *gen.arguments()) for search_id in range(-1, 30)
        ],
        "postcodes": [
            (250, "OSLO", "OSLO", "OSLO"),
            (5003, "FØRDE", "SUNNFJORD", "VESTLAND"),
        ],
    }
