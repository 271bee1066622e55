"""Generate a small data directory of synthetic test tables in which nearly every row is an edge case."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

from tests.support import build_archive_rows, write_tables

IDS = [1, 1, 1, 2, 3, -4, 5, 6, 2**62, None]
COUNTRIES = ["DE", "DE", "de", "DE ", "SE", "DK", "", None]
EVENT_TYPES = [
    "signup",
    "signup",
    "login",
    "purchase",
    "purchase",
    "logout",
    "Purchase",
    None,
]
NAMES = ["Zoë", "Zoe\u0308", " padded ", "NULL", "", "\U0001f600", "\uff21", None]
STATUSES = ["open", "paid", "paid", "Paid", None]
NUMBERS = [7, 2.5, -2.5, "3", "4.5", "1e2", " 5", "n/a", True, None, [1], 10**40]
TEXTS = ["phone", "Phone", " x ", 'say "hi", \\ bye', "", "é", 4, True, None]
EDGE_CASE_JSON = [
    None,
    "",
    "{}",
    " [ ] ",
    "0",
    "null",
    '"text"',
    '{"a": 1} x',
    '{"a": 1, "a": 2}',
    '{"a": ',
    "[1, null]",
]

# The first timestamp falls in a daylight saving time gap in the test session's time zone.
BASE_TIMES = [
    datetime(2026, 3, 8, 2, 30),
    datetime(2026, 2, 6, 2, 30),
    datetime(1969, 12, 31, 23, 45),
]
OFFSETS = [0, 0, 1, 1800, 3600, 3601, 5402, 86_400, 7 * 86_400, 30 * 86_400]
LOAD_TIMES = [
    datetime(2026, 3, 8, 2, 30),
    datetime(2026, 3, 15, 2, 30),
    datetime(2026, 4, 1),
    datetime(2026, 5, 31, 23, 59, 59, 999_999),
    datetime(2026, 6, 1),
    datetime(2026, 7, 1),
    datetime(2026, 8, 1, 6),
    datetime(2031, 1, 1),
]


class EdgeCaseRowGenerator(Random):
    """Generate random rows by sampling the edge-case values above."""

    def time(self) -> datetime | None:
        timestamp = self.choice(BASE_TIMES) + timedelta(seconds=self.choice(OFFSETS))
        return None if self.random() < 0.05 else timestamp

    def lineage(self, row_index: int) -> dict:
        file_index = self.randrange(12)
        return {
            "ingested_timestamp": self.choice(LOAD_TIMES),
            "file_name": f"user_activity/user_events/part {file_index}/e.csv",
            "file_row_number": row_index * self.choice([1, 1, 1009]) - 2,
            "file_checksum": f"sum-{file_index % 5}",
            "file_last_modified": datetime(2026, 1, 1 + file_index),
        }

    def some_of(self, **field_choices: list) -> dict:
        return {
            key: self.choice(choices)
            for key, choices in field_choices.items()
            if self.random() < 0.7
        }

    def json_text(self, value: object) -> str | None:
        return self.choice(EDGE_CASE_JSON) if self.random() < 0.2 else json.dumps(value)

    def payload(self) -> str | None:
        numeric_fields = dict.fromkeys(
            ["user_id", "session_duration", "amount", "items"], NUMBERS
        )
        string_fields = dict.fromkeys(
            ["device", "referrer", "payment_method", "campaign", "DEVICE", "a.b"], TEXTS
        )
        nested_fields = {
            "geo": [{"town": "Ulm", "device": 1}, "flat"],
            "experiments": [[{"arm": "1.5"}], {"arm": 2}, []],
        }
        return self.json_text(
            self.some_of(
                **numeric_fields,
                **string_fields,
                **nested_fields,
                currency=["EUR", "eur", None],
            )
        )

    def basket(self) -> str | None:
        bundles = [[{"bundle": [{"sku": "deep"}, []]}], None]
        line_items = [
            self.some_of(sku=TEXTS, qty=NUMBERS, price=NUMBERS, bundle=bundles)
            for _ in range(self.randrange(4))
        ]
        return self.json_text(
            self.choice(
                [
                    line_items,
                    line_items,
                    line_items,
                    {"first": {"sku": "k"}, "second": 2},
                ]
            )
        )

    def context(self) -> str | None:
        client = self.some_of(platform=TEXTS, build=NUMBERS)
        shipping = [{"address": {"country": "DE"}}, {"address": 3}]
        return self.json_text(
            self.some_of(
                client=[client, [client]],
                shipping=shipping,
                coupons=[["a", "b"], [], "c"],
            )
        )

    def event(self) -> dict:
        field_choices = {
            "id": IDS,
            "name": NAMES,
            "country": COUNTRIES,
            "event_type": EVENT_TYPES,
        }
        return {
            **{key: self.choice(choices) for key, choices in field_choices.items()},
            "event_date": self.time(),
        }

    def staged_values(self) -> dict:
        return self.some_of(
            user_id=[Decimal(self.randrange(3000)), None],
            session_duration=[
                Decimal(value) for value in (-3, 0, 29, 30, 31, 1000, 1001, 10**30)
            ],
            device=["phone", "laptop"],
            referrer=["search", "Search", ""],
            amount=[0.0, -0.0, -5.25, 12.5, float("nan"), float("inf")],
            currency=["EUR", "eur"],
            payment_method=["gift  card", "gift card"],
            review_note=["checked"],
        )

    def checkout(self) -> dict:
        return {
            "checkout_id": self.choice([*IDS, 10**7, 10**8]),
            "id": self.choice(IDS),
            "status": self.choice(STATUSES),
            "updated_at": self.time(),
            "basket": self.basket(),
            "context": self.context(),
        }

    def profile(self) -> dict:
        return self.some_of(
            id=IDS,
            email=["a@mail.example", 'odd"quote'],
            tier=["pro", "Pro", "Null"],
            postcode=["01234", "99999"],
            balance=["1.005", "-1.005", "7", "99999999999.96"],
            risk_score=["1e-3", "0.5"],
            newsletter=["TRUE", "false"],
            born_on=["2024-02-29"],
            updated_at=[self.time()],
            points=["12"],
            preferences=[self.payload()],
        )

    def field(self, value: object) -> str:
        if value is None:
            return self.choice(["", "NULL", " null ", '""'])
        text = str(value)
        if self.random() < 0.2 or set(text) & set('", '):
            text = '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'
        return self.choice([text, text, f"  {text} "])

    def csv_lines(self, rows: list[dict], bad_values: list[str]) -> list[str]:
        columns = sorted({name for row in rows for name in row})
        header = self.sample(columns, len(columns) - self.randrange(2))
        header += self.choice(
            [[], [], [header[0]], ["NULL"], ["file_name"], ["a.b `c`"]]
        )
        lines = [
            ",".join(self.field(self.choice([name, name.upper()])) for name in header)
        ]
        for row in rows:
            values = [
                (
                    self.choice(bad_values)
                    if bad_values and self.random() < 0.04
                    else row.get(name)
                )
                for name in header
            ]
            fields = [self.field(value) for value in values]
            lines.append(
                ",".join(
                    self.choice([fields] * 8 + [fields[:-2], [*fields, "extra", ""]])
                )
            )
            lines += self.choice(
                [[]] * 12
                + [[""], ["   "], [lines[-1]], lines[:1] if bad_values else []]
            )
        bom = self.choice(["", "", "\ufeff"])
        line_suffix = self.choice(["", "", "\r"])
        lines = self.choice([[], [], [" "]]) + lines
        return [
            bom + lines[0] + line_suffix,
            *(line + line_suffix for line in lines[1:]),
        ]


def _generate_bucket_files(rng: EdgeCaseRowGenerator) -> list[tuple]:
    row_factories = {
        "user_events": lambda: {
            **rng.event(),
            "event_metadata": rng.payload(),
            "source_platform": "web",
        },
        "checkouts": rng.checkout,
        "user_profiles": rng.profile,
    }
    bad_values = [
        "n/a",
        "12,50",
        "2026-02-30",
        "2026-02-30 10:00:00",
        "9" * 25,
        "+1",
        "yes",
    ]
    files = []
    for dataset, make_row in row_factories.items():
        for file_index in range(9):
            lines = rng.csv_lines(
                [make_row() for _ in range(25)], bad_values if file_index > 4 else []
            )
            file_name = f"part {file_index}/" + rng.choice(
                ["e.csv", "a+b%20[1]{x}.csv", "day=3/ä.csv"]
            )
            files.append(
                (
                    f"user_activity/{dataset}/{file_name}",
                    1 if file_index < 6 else 7,
                    lines,
                )
            )
        files.append((f"user_activity/{dataset}/resent/copy.csv", 7, files[-1][2]))
        files.append((f"user_activity/{dataset}/A/no lines.csv", 1, []))
        files.append((f"user_activity/{dataset}/A/blank.csv", 1, ["\ufeff", "  \r"]))
        files.append((f"user_activity/{dataset}/only header.csv", 7, ["id,app_build"]))
    event_lines = files[0][2]
    for file_name in (
        "user_events/z.csv.gz",
        "user_events/z.CSV",
        "user_events/z.csv.tmp",
        "user_events_old/z.csv",
    ):
        files.append((f"user_activity/{file_name}", 1, event_lines))
    feedback_lines = [
        "message,ID,feedback_id",
        '"one',
        "",
        ' two \\"", 1,1',
        "",
        'plain " quote,2,2',
        '"a",3,"x',
        'y"',
        '"open',
    ]
    files.append(("support/feedback/f.csv", 1, feedback_lines))
    return [(path, wave, rng.choice(LOAD_TIMES), lines) for path, wave, lines in files]


def _generate_uploads(rng: EdgeCaseRowGenerator) -> dict[str, list[dict]]:
    """Generate uploads that reuse a few paths and contents to cover duplicate, corrected, corrupt and restored files."""
    events = [{**rng.event(), "event_metadata": rng.payload()} for _ in range(20)]
    file_contents = [
        rng.csv_lines(rng.sample(events, count), ["n/a"]) for count in (3, 8, 15)
    ]
    file_contents += [[*file_contents[0], ""], [], ["id,app_build"]]
    file_names = [
        "e.csv",
        "a/e.csv",
        "a!.csv",
        "_late.csv",
        "_back/e.csv",
        ".sync/e.csv",
        "10:00.csv",
        "z.csv",
        "e.csv.tmp",
    ]
    folder = "user_activity/user_events/"
    uploads = [
        {
            "upload_id": upload_id,
            "file_path": folder + rng.choice(file_names),
            "wave": rng.choice([1, 2, 5]),
        }
        | {
            "modified_at": rng.choice(LOAD_TIMES[:2]),
            "stored_as": rng.choice(["plain", "other", "gzip", "gzip_cut"]),
        }
        for upload_id in range(36)
    ]
    uploads.append(
        uploads[0]
        | {"upload_id": 36, "file_path": f"{folder}x.csv", "stored_as": "gzip_cut"}
    )
    uploads.append(
        uploads[0] | {"upload_id": 37, "file_path": "elsewhere/e.csv", "wave": 0}
    )
    lines = [
        {"upload_id": upload_id, "line_no": line_index * 9000, "line_text": text}
        for upload_id in range(39)
        for line_index, text in enumerate(rng.choice(file_contents))
    ]
    return {"bucket_uploads": uploads, "upload_lines": lines}


def write_edge_case_tables(folder: Path) -> str:
    rng = EdgeCaseRowGenerator(7)
    raw_events = [
        {
            **rng.event(),
            "event_metadata": rng.payload(),
            "source_platform": rng.choice(["web", "app", "", None]),
        }
        | rng.lineage(row_index)
        for row_index in range(700)
    ]
    staged_by_key = {}
    for row_index in range(500):
        row = rng.event() | rng.lineage(row_index) | rng.staged_values()
        staged_by_key[row["id"], row["event_type"], row["event_date"]] = row
    checkouts = [rng.checkout() | rng.lineage(row_index) for row_index in range(300)]
    site_events = [
        {
            "event_id": rng.randrange(4),
            "ts": rng.time(),
            "user_id": rng.choice(IDS),
            "event_type": "purchase",
        }
        | {
            "value": rng.choice([1.0, float("nan"), None]),
            "props": rng.json_text({"k": rng.choice(NUMBERS)}),
        }
        for _ in range(400)
    ]
    attempts = [
        {
            "attempt_id": attempt_id,
            "file_id": rng.randrange(60),
            "started_at": LOAD_TIMES[0],
        }
        | {
            "finished_at": rng.choice([*LOAD_TIMES[:2], None]),
            "status": rng.choice(["loaded", "Loaded", "running"]),
        }
        for attempt_id in range(70)
    ]
    reexported_events = [
        row | {"file_name": "re-export.csv"}
        for row in raw_events
        if row["file_name"].endswith("part 3/e.csv")
    ]
    return write_tables(
        folder,
        raw_user_events=raw_events + raw_events[:40] + reexported_events[2:],
        staged_user_events=list(staged_by_key.values()),
        raw_checkouts=checkouts + checkouts[:20],
        events=site_events,
        load_attempts=attempts + attempts[:5],
        **build_archive_rows(_generate_bucket_files(rng)),
        **_generate_uploads(rng),
    )
