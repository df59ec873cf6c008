"""Synthetic input tables with deliberately corrupted values in every column."""

import random
from datetime import datetime, timedelta

from wardcast import codes
from wardcast.schemas import CLAIMS

SKEWED_MEMBER_ID = 10_000_000_000
_EDGE_CASE_STRINGS = [
    None,
    None,
    " ",
    "NULL",
    'say "hi", then',
    "back\\slash",
    "#1",
    "é",
    "ｚ",
    "\U0001f600",
]
_EDGE_CASE_NUMBERS = [
    *[
        None,
        "n/a",
        "1.0",
        "1,024",
        "1e2",
        "0x10",
        "1_0",
        "+",
        "- 1",
        "٣",
        "\x012",
        "2\xa0",
    ],
    *[
        " 7 ",
        "\t3",
        "+4",
        "-3",
        "007",
        "-0",
        "32767",
        "32768",
        "2147483647",
        "2147483648",
    ],
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    """Generate rows for every input table, skewed so one member has about a third of all events."""
    rng = random.Random(seed)

    def sample(values, edge_cases=_EDGE_CASE_STRINGS):
        return rng.choice(edge_cases if rng.random() < 0.15 else list(values))

    def sample_number(max_value, *top_codes):
        return sample([*map(str, range(max_value + 1)), *top_codes], _EDGE_CASE_NUMBERS)

    def sample_member_id(hot_key_fraction=0.33):
        member_ids = (
            [SKEWED_MEMBER_ID] if rng.random() < hot_key_fraction else range(-2, 90)
        )
        return sample(member_ids, [None, 0, 2**63 - 1, 777])

    def sample_year():
        return sample(codes.YEARS, [None, "y2", "Y4", "Y1 "])

    def generate_claim():
        provider_id = rng.randrange(40)
        return {
            "memberid": sample_member_id(),
            "providerid": sample([str(provider_id)], [*_EDGE_CASE_STRINGS, "01"]),
            "vendor": sample(
                [str(provider_id // 2), str(provider_id // 3 * 3 // 2)], [None]
            ),
            "pcp": sample("abcdef"),
            "claim_year": sample_year(),
            "paydelay": sample_number(170, *["162+"] * 20),
            "suplos": sample_number(1),
            **{column: sample(labels) for column, labels in codes.CLAIM_LABELS.items()},
            "lengthofstay": sample([*codes.STAY_DAYS, "8-12 weeks", *[None] * 20]),
        }

    def generate_feed_message(message_id):
        received_at = datetime(2024, 12, 30) + timedelta(hours=rng.randrange(900))
        delay = timedelta(
            hours=rng.choice([-5, 0, 168, 168, 400]), microseconds=rng.randrange(2)
        )
        return {
            "message_id": message_id,
            "claim_id": 0 if rng.random() < 0.33 else rng.randrange(70),
            "revision": rng.randint(1, 3),
            "voided": rng.random() < 0.2,
            "sent_at": sample([received_at - delay], [None]),
            "received_at": received_at,
            **generate_claim(),
        }

    def generate_with_duplicates(count, row_factory):
        rows = [row_factory() for _ in range(count)]
        return rows + rng.choices(rows, k=count // 8)

    def generate_outcome():
        return (
            sample_member_id(0.1),
            sample_number(1),
            sample(["0", "0", "0", sample_number(15, "15+")], _EDGE_CASE_NUMBERS),
        )

    def generate_monthly_count(cap):
        return (
            sample_member_id(),
            sample_year(),
            sample(codes.SERVICE_MONTHS),
            sample_number(12, f"{cap}+", "7+"),
        )

    ages = codes.AGE_INDICATORS.values()
    return {
        "claims": generate_with_duplicates(900, generate_claim),
        "members": generate_with_duplicates(
            90, lambda: (sample_member_id(0.02), sample(ages), sample("MF"))
        ),
        "drug_counts": generate_with_duplicates(300, lambda: generate_monthly_count(7)),
        "lab_counts": generate_with_duplicates(200, lambda: generate_monthly_count(10)),
        "hospital_days_y2": generate_with_duplicates(90, generate_outcome),
        "hospital_days_y3": generate_with_duplicates(90, generate_outcome),
        "target_members": generate_with_duplicates(60, generate_outcome),
        "condition_groups": [
            (c, f'{c}, "é"') for c in (*codes.CONDITIONS.labels[1:], "NULL", "X")
        ],
        "procedure_groups": [(c, f" {c}\\") for c in codes.PROCEDURES.labels[:-1]],
        "claim_feed": [
            generate_feed_message(message_id)
            for message_id in rng.sample(range(1000), 200)
        ],
        "claim_csv_lines": _generate_raw_csv_lines(rng, generate_claim),
    }


def _generate_raw_csv_lines(rng, generate_claim) -> list[tuple]:
    default_header = [
        {"claim_year": "Year", "memberid": "MemberID"}.get(n, n) for n in CLAIMS.names
    ]
    headers = {
        "plain.csv": default_header,
        "reversed.csv": [name.upper() for name in reversed(default_header)],
        "repeated.csv": ["Remark", "PCP", *default_header],
        "no_id.csv": default_header[1:],
        "headless.csv": default_header,
    }
    lines = []
    for index, (file_name, header) in enumerate(headers.items()):
        line_ending = "\r" * (index % 2)
        if file_name != "headless.csv":
            lines.append(
                (
                    file_name,
                    1,
                    "﻿" * (index % 2)
                    + _format_csv_line(header, index == 1)
                    + line_ending,
                )
            )
        for line_no in range(2, 60):
            rows = [generate_claim() for _ in header]
            names = [name.lower().replace("year", "claim_year") for name in header]
            fields = [row.get(name) for row, name in zip(rows, names)]
            fields = rng.choice(
                [fields] * 6 + [[], [" "], fields[:-2], [*fields, None]]
            )
            lines.append(
                (file_name, line_no, _format_csv_line(fields, index == 1) + line_ending)
            )
    return lines


def _format_csv_line(fields, quote_all: bool) -> str:
    texts = ["" if field is None else str(field).replace('"', "'") for field in fields]
    return ",".join(f'"{text}"' if quote_all or "," in text else text for text in texts)
