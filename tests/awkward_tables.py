"""Small edge-case input tables with many ties, nulls, duplicates and boundary values.

All names and figures are synthetic, and the mojibake is intentional.
"""

from __future__ import annotations

import random
from datetime import date, datetime
from decimal import Decimal

from tidyforce.schemas import TABLES

MAX_INT, MAX_LONG = 2**31 - 1, 2**63 - 1

LABEL_VALUES = {
    "company": [
        *(
            None,
            "",
            " ",
            "Acme",
            "ACME",
            " Acme",
            "Acme ",
            "Acme\t",
            "Ácme",
            "A\u0301cme",
        ),
        *(
            "Acme \u0301",
            "Bolt, Inc.",
            "bolt, inc.",
            "Группа",
            "ГРУППА",
            "商会",
            "x" * 230,
        ),
        *(
            "Northwind",
            "Northwinds",
            "Northwand",
            "Nörthwind",
            "Southwind",
            "Northwi",
            "Northwin",
        ),
    ],
    "location": [
        *(
            None,
            "",
            "Oslo",
            "OSLO",
            "Oslo ",
            "Oslo, Non-U.S.",
            "OSLO, NON-U.S.",
            "Lima\n",
        ),
        *(
            "Düsseldorf",
            "DÃ¼sseldorf",
            "DUSSELDÖRF",
            "Málmö",
            " Malmo",
            "Zone 4",
            "St. L'Eau-Bay",
        ),
    ],
    "industry": [
        None,
        "",
        " ",
        "Food",
        "food",
        "Cafés",
        "CAFES",
        "Crýpto X",
        "crypto",
        " Crypto",
    ],
    "stage": [None, "", "Seed", "SEED", "Unknown", "ünknown", "unknown "],
    "country": [
        None,
        "",
        "Peru",
        "Peru.",
        "United States",
        "UNITED STATES..",
        " United States.",
    ],
}
TYPED_VALUES = {
    "total_laid_off": [None, None, 0, 7, 7, 100, MAX_INT],
    "percentage_laid_off": [
        None,
        None,
        *map(Decimal, ["0", "0.1", "0.125", "1", "9.9999"]),
    ],
    "layoff_date": [
        *(None, date(1, 1, 1), date(1582, 10, 10), date(2023, 3, 6), date(2023, 3, 9)),
        *(date(2023, 3, 12), date(2024, 12, 31), date(2025, 1, 1), date(9999, 12, 31)),
    ],
    "funds_raised_millions": [None, None, -MAX_INT - 1, 0, 5, 50, MAX_INT],
}
TEXT_VALUES = {
    "total_laid_off": [
        *(
            None,
            "",
            " ",
            "0",
            "7",
            " 7 ",
            "7.0",
            "6.5",
            "100",
            "0" * 45 + "100",
            "99." + "9" * 45,
        ),
        *(
            "7.",
            ".5",
            "-7",
            "1e2",
            "7\n",
            "\t7",
            "٧",
            "N/A",
            "n/a",
            "2147483647.4",
            "2147483647.5",
        ),
    ],
    "percentage_laid_off": [
        *(None, None, "", "", " ", "0.1", "0.10", " 0.1", "0.12345", "1", "9.99994"),
        *("9.99995", "15%", "0,25"),
    ],
    "layoff_date": [
        *(
            None,
            "",
            "3/6/2023",
            "3/6/2023",
            "03/06/2023",
            " 3/6/2023 ",
            "3/9/2023",
            "2/29/2024",
        ),
        *(
            "1/1/0001",
            "10/10/1582",
            "12/31/9999",
            "1/1/0000",
            "2/30/2023",
            "3/6/69",
            "3/6/70",
        ),
        *("2023-03-06", "0000-01-01", "3/6/2023\n"),
    ],
    "source_url": [None, "memo"],
    "funds_raised": [None, "", "$1,250"],
    "date_added": [None, "1/2/2024"],
}
NAMES = [
    "",
    " Ann",
    "Ann",
    "ANN",
    "Ánn",
    "Jo\u0308a\u0301n",
    "😀Dan",
    "Lee\t",
    "é" * 50,
    "a" * 51,
]
STAFF_VALUES = {
    "employee_id": [-5, *range(1, 40), MAX_LONG - 1, MAX_LONG],
    "first_name": NAMES,
    "last_name": ["Roe", "ROE", "Poe", "", "😀" * 50],
    "age": [None, 0, 30, 31, 40, 41, 50, 51, 59, 60, MAX_INT],
    "gender": [None, "", "Male", "MALE", "Male ", "Female", "Fémale", "undisclosed"],
    "birth_date": [
        None,
        date(1985, 1, 1),
        date(1989, 1, 1),
        date(1989, 12, 31),
        date(1990, 1, 1),
    ],
    "occupation": [
        None,
        "",
        "Clerk",
        "CLERK",
        "Manager",
        "mánager",
        "Submanagerial",
        "z" * 51,
    ],
    "salary": [None, 0, 9_999, 10_000, 49_999, 50_000, 50_000, 70_000, 75_001, MAX_INT],
    "dept_id": [None, 1, 1, 2, 3, 4, 99],
    "inserted_at": [datetime(2026, 1, day) for day in range(1, 5)],
    "updated_at": [datetime(2026, 1, day) for day in range(1, 5)],
}
DEPARTMENTS = [
    (1, "Fleet"),
    (2, "Finance"),
    (3, "FINÁNCE"),
    (4, "Finance "),
    (9, "d" * 51),
]

FEED_A_HEADER = ",".join(TABLES["layoff_feed_a"].names)
CSV_HEADERS = {
    "a.csv": FEED_A_HEADER,
    "odd name+%20/é.csv": FEED_A_HEADER,
    "upper.csv": FEED_A_HEADER.upper(),
    "twice.csv": 'Stage,"COMPANY",company,other',
    "single.csv": "company",
    "unrelated.csv": "x,y",
    "broken.csv": 'company,"stage',
    "headless.csv": None,
}
CSV_FIELDS = ["", '""', "NULL", '"NULL"', "7", '"12"', "123456789"] * 5 + [
    *(
        "null",
        " 7",
        "1234567890",
        '"a,b"',
        '"say ""hi"""',
        "back\\slash",
        'st"ray',
        '"x"y',
        "é",
    ),
]


def generate_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)

    def generate_rows(table_name: str, count: int, value_pools: dict) -> list[tuple]:
        """Generate random rows, mostly copies of an earlier row with up to three values changed."""
        columns = TABLES[table_name].names
        rows = []
        for _ in range(count):
            row = {
                column: rng.choice(value_pools.get(column, [None]))
                for column in columns
            }
            if rows and rng.random() < 0.7:
                changed_columns = rng.sample(columns, rng.randrange(4))
                row = {
                    **rng.choice(rows),
                    **{column: row[column] for column in changed_columns},
                }
            rows.append(row)
        return [tuple(row.values()) for row in rows]

    def assign_ids(ids: list[int], rows: list[tuple]) -> list[tuple]:
        return [(row_id, *row[1:]) for row_id, row in zip(ids, rows)]

    nullable_values = {
        **STAFF_VALUES,
        **{name: [None, *STAFF_VALUES[name]] for name in ("first_name", "last_name")},
    }
    insert_values = {
        **nullable_values,
        "employee_id": [None, *STAFF_VALUES["employee_id"]],
    }
    inserts = assign_ids(
        list(range(90)), generate_rows("salary_inserts", 90, insert_values)
    )
    updates = assign_ids(
        list(range(90)), generate_rows("demographic_updates", 90, STAFF_VALUES)
    )
    demographics = generate_rows("employee_demographics", 26, nullable_values)
    feed_a_values = {
        **LABEL_VALUES,
        **TYPED_VALUES,
        **TEXT_VALUES,
        "total_laid_off": TYPED_VALUES["total_laid_off"],
    }
    fix_values = {
        "company": LABEL_VALUES["company"][1:],
        **{
            name: [None] * 6 + LABEL_VALUES[name]
            for name in ("location", "country", "industry")
        },
        "layoff_date": [None, None, None, date(2023, 3, 6)],
    }
    return {
        "layoff_records": generate_rows(
            "layoff_records", 500, {**LABEL_VALUES, **TYPED_VALUES}
        ),
        "layoff_feed_a": generate_rows("layoff_feed_a", 500, feed_a_values),
        "layoff_feed_b": generate_rows(
            "layoff_feed_b", 700, {**LABEL_VALUES, **TEXT_VALUES}
        ),
        "layoff_csv_lines": _generate_csv_lines(rng),
        "company_fixes": generate_rows("company_fixes", 10, fix_values),
        "employee_demographics": assign_ids(
            rng.sample(STAFF_VALUES["employee_id"], 26), demographics
        ),
        "employee_salary": generate_rows("employee_salary", 200, STAFF_VALUES),
        "departments": DEPARTMENTS,
        "salary_inserts": inserts + rng.sample(inserts, 20),
        "demographic_updates": updates + rng.sample(updates, 20),
    }


def _generate_csv_lines(rng: random.Random) -> list[tuple]:
    rows = []
    for file_name, header in CSV_HEADERS.items():
        n_columns = (header or "").count(",") + 1
        field_counts = rng.choices(
            [n_columns - 1, n_columns, n_columns + 1], [1, 10, 1], k=40
        )
        lines = [
            header,
            *(",".join(rng.choices(CSV_FIELDS, k=k)) for k in field_counts),
            header,
            "",
        ]
        rows += [
            (file_name, line_no, line)
            for line_no, line in enumerate(lines, 1)
            if line is not None
        ]
    return rows
