"""Small edge-case tables with nulls, ties, duplicates, skewed keys and schema drift.

All names, complaints and malformed records are synthetic test data.
"""

import csv
import io
import random
from datetime import date, datetime

from tests.support import PAYMENT_HEADER, SCHEMAS

_LANDED_AT = datetime(2025, 1, 1)
_NAMES = ["", " C1", "c1", "m2", "Ｍ3", "Cé", "C😀", "Cｚ"]
_NAMES += [f"C{i}" for i in range(40)] + ["M1", "M2"]
_TYPES = ["TRANSFER"] * 4 + ["CASH_OUT"] * 4 + ["PAYMENT", "transfer", "CASH_OUT ", ""]
_AMOUNTS = [
    -5.0,
    -1.0,
    -0.5,
    0.0,
    0.125,
    4.0,
    8.0,
    15.99,
    16.0,
    32.0,
    50.0,
    100.0,
    1.25e7,
]
_PRODUCTS = ["Credit card"] * 3 + ["Checking or savings account"] * 2
_PRODUCTS += ["CREDIT CARD or prepaid", "Credit card ", "Home loan"]
_DATES = [
    "2024-02-29",
    "2023-02-29",
    "3/7/2024",
    "03/07/2024",
    "13/1/2024",
    "2024-3-7",
    "soon",
]
_DATES += [" 2024-01-05", "12/31/2023"]
_COMPLAINT_HEADERS = [
    "Complaint ID,Date received,Product,Sub-product,Issue,Company,State,Company response,Narrative",
    "ID,DATE,PRODUCT,SUB PRODUCT,ISSUE,COMPANY,STATE,RESOLUTION,NOTES",
    "ComplaintID, Date Received,product,sub_product,Issue ,company,state,Resolution,resolution",
    "Complaint ID,Date received, Product,Sub-product,Issue,Company,State,Resolution,Narrative",
    "Complaint ID,Date received,Product,Kind,Topic,Company,State,Resolution,Narrative",
]


def edge_case_tables(seed=7):
    rng = random.Random(seed)
    payments = [_random_payment(rng) for _ in range(700)]
    payments += [
        payments[0] | {"type": "CASH_OUT", "name_orig": "C0", "amount": 8.0}
    ] * 200
    payments += rng.sample(payments, 60)
    payments.append(_random_payment(rng) | {"type": "LONE"})
    rng.shuffle(payments)
    return {
        "payments": [{"source_id": 3 * i, **row} for i, row in enumerate(payments)],
        "payment_corrections": _random_corrections(rng),
        "payment_files": _random_payment_files(rng),
        "complaint_files": _random_complaint_files(rng),
        "complaint_exports": [
            {"export_row": i, **_random_complaint(rng)} for i in range(400)
        ],
        "macro_files": _random_macro_files(rng),
        "macro_observations": _random_observations(rng),
        "stored_complaints": [
            _random_stored_complaint(rng, i) for i in range(0, 1200, 2)
        ],
        **_random_star_schema(rng),
    }


def _with_random_nulls(rng, row, null_rate=0.03):
    return {
        name: None if rng.random() < null_rate else value for name, value in row.items()
    }


def _random_payment(rng):
    amount = (
        rng.choice(_AMOUNTS) if rng.random() < 0.6 else rng.randrange(1, 20_000) / 100
    )
    opening_balance = rng.choice([0.0, -0.0, amount, 100.0, rng.randrange(10**6) / 100])
    values = [
        rng.choice([rng.randint(1, 60), rng.randint(1, 60), rng.randint(400, 744)]),
        rng.choice(_TYPES),
        amount,
        "C0" if rng.random() < 0.3 else rng.choice(_NAMES),
        opening_balance,
        rng.choice([0.0, opening_balance, opening_balance - amount]),
        "C0" if rng.random() < 0.35 else rng.choice(_NAMES),
        rng.choice([0.0, 100.0]),
        rng.choice([0.0, 100.0, 100.0 + amount]),
        int(rng.random() < 0.08),
        int(rng.random() < 0.05),
    ]
    return _with_random_nulls(rng, dict(zip(list(SCHEMAS["payments"])[1:], values)))


def _random_corrections(rng):
    changes = [
        {
            "change_id": change_id,
            "source_id": 30 if rng.random() < 0.3 else rng.randrange(150),
            "sent_at": datetime(2025, 1, rng.randint(1, 28)),
            "voided": rng.choice([True, False, False, None]),
            **_random_payment(rng),
        }
        for change_id in range(200)
    ]
    changes += rng.choices(changes, k=80)
    rng.shuffle(changes)
    return changes


def _random_csv(rng, header, rows):
    """Generate CSV text with LF or CRLF line endings, blank lines and malformed records."""
    buffer = io.StringIO()
    line_ending = rng.choice(["\n", "\r\n"])
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(buffer, lineterminator=line_ending, quoting=quoting)
    buffer.write(header + line_ending)
    for row in rows:
        fields = [
            rng.choice(["", "NA", "null", "NaN"]) if v is None else v for v in row
        ]
        malformed = [
            fields[:-1],
            [*fields, "extra"],
            header.split(","),
            [],
            ["9h", *fields[1:]],
        ]
        writer.writerow(rng.choice(malformed) if rng.random() < 0.1 else fields)
    return buffer.getvalue().removesuffix(rng.choice(["", line_ending]))


def _file_rows(contents):
    return [
        {
            "file_id": i,
            "file_name": f"file_{i % 7}.csv",
            "landed_at": _LANDED_AT,
            "content": content,
        }
        for i, content in enumerate([*contents, None, "", "\n\n"])
    ]


def _random_payment_files(rng):
    columns, contents = PAYMENT_HEADER.split(","), []
    for n_rows in (600, 20, 0, 30, 5, 8, 10):
        col_order = rng.sample(range(11), 9 if n_rows == 5 else 11)
        rows = [list(_random_payment(rng).values()) for _ in range(n_rows)]
        rows += [
            [1, "DEBIT", "1.25E7", 'C9, "till" \\', 1, 1, "M1", "+0", 0, 0, 0]
        ] * bool(n_rows)
        header = ",".join(columns[i] for i in col_order)
        contents.append(
            _random_csv(rng, header, [[row[i] for i in col_order] for row in rows])
        )
    return _file_rows([*contents, contents[0], contents[3]])


def _random_complaint(rng):
    numeric_id = 6 if rng.random() < 0.3 else rng.randrange(160)
    row = {
        "complaint_id": rng.choice(
            ["{}", "{}", " {} ", "00{}", "{}.0", "{}.5", "REF-{}", "-{}"]
        ),
        "date_received": rng.choice(_DATES),
        "product": rng.choice(_PRODUCTS),
        "sub_product": "Plain",
        "issue": rng.choice(["Fees", "Fees, again"]),
        "company": rng.choice(["Bank A", "Crédit B"]),
        "state": "CA",
        "company_response": rng.choice(["Closed", "Open"]),
        "narrative": rng.choice(
            ['They said "no".', 'One,\n\n"two"\r\nthree\\', "word\n" * 40]
        ),
    }
    return _with_random_nulls(
        rng, row | {"complaint_id": row["complaint_id"].format(numeric_id)}
    )


def _random_complaint_files(rng):
    return _file_rows(
        _random_csv(
            rng, header, [list(_random_complaint(rng).values()) for _ in range(n_rows)]
        )
        for n_rows in (150, 6)
        for header in _COMPLAINT_HEADERS
    )


def _random_stored_complaint(rng, complaint_id):
    month = rng.choice([3, 3, 3, 11, rng.randint(1, 12)])
    return {
        "complaint_id": complaint_id,
        "date_received": rng.choice([date(2023, month, 7), date(2024, month, 7), None]),
        "product": rng.choice(_PRODUCTS),
        "sub_product": rng.choice(["Plain", "Plain", "", None]),
        "issue": rng.choice(
            ["Fees"] * 8 + ["", "fees", *(f"Issue {i}" for i in range(8))]
        ),
        "company": rng.choice(["Bank A"] * 6 + ["", "Crédit B", "Bank C", "Bank D"]),
        "state": rng.choice(["CA", "CA", "NY", "", None]),
        "resolution": rng.choice(["Closed", "Open", ""]),
    }


def _random_observations(rng):
    rows = []
    for series, per_month in (
        ("UNRATE", 1),
        ("CPIAUCSL", 1),
        ("DEXUSEU", 4),
        ("OTHER", 1),
    ):
        for month in range(2018 * 12 + 6, 2023 * 12):
            for _ in range(rng.randint(0, 2 * per_month)):
                day = date(month // 12, month % 12 + 1, rng.randint(1, 28))
                dates = [day.isoformat()] * 8 + [
                    f"{day.month}/{day.day}/{day.year}",
                    "late",
                    None,
                ]
                values = [f"{rng.randint(10, 60) / 10}"] * 20 + [
                    ".",
                    "NaN",
                    "",
                    "1e2",
                    "-1",
                    None,
                ]
                row = series, rng.choice(dates), rng.choice(values)
                rows.append(dict(zip(SCHEMAS["macro_observations"], row)))
    return rows + rng.sample(rows, 20)


def _random_macro_files(rng):
    error_page = "<html>\n<p>Try again</p>\n"
    downloads = [
        (
            "UNRATE",
            200,
            "DATE,UNRATE\r\n2019-01-01,3.5\r\n\r\n2/1/2019,.\r\n3/1/2019,4\r\n",
        ),
        ("UNRATE", 200, "\nperiod,unrate\n2019-01-01,3.6\n2019-01-01,3.6\nlate,1"),
        ("UNRATE", 503, error_page),
        ("UNRATE", 200, "\r\n\n"),
        ("CPIAUCSL", 200, "Cpi,CPI,date\n1,250.5,2019-01-01\n"),
        ("CPIAUCSL", 200, error_page),
        ("DEXUSEU", None, "DATE,DEXUSEU\n2019-01-01,1.1\n"),
        ("DEXUSEU", 200, None),
        ("OTHER", 200, "DATE,UNRATE\n2019-01-01,1\n"),
    ]
    rows = [
        dict(zip(SCHEMAS["macro_files"], (i, series, _LANDED_AT, status, content)))
        for i, (series, status, content) in enumerate(downloads)
    ]
    return rng.sample(rows, len(rows))


def _random_star_schema(rng):
    facts = []
    for _ in range(300):
        keys = [rng.randint(1, 5), rng.randint(1, 60), rng.randint(1, 35)]
        keys.append(rng.choice([7, rng.randint(1, 35)]))
        flags = [rng.random() < 0.2, False]
        values = [
            *keys,
            rng.choice(_AMOUNTS),
            *flags,
            *rng.choices([0.0, 0.01, 5.0], k=4),
        ]
        row = _with_random_nulls(
            rng, dict(zip(list(SCHEMAS["stored_facts"])[1:], values))
        )
        facts.append({"transaction_id": rng.randrange(1000), **row})
    accounts = [
        {
            "account_id": rng.randint(1, 30),
            "account_name": rng.choice([None, *_NAMES[:30]]),
            "account_type_id": rng.choice([1, 1, 2, 0, 9, None]),
        }
        for _ in range(45)
    ]
    types = enumerate(["TRANSFER", None, "PAYMENT", "TRANSFER"], 1)
    return {
        "stored_facts": facts + [facts[0]] * 120 + rng.sample(facts, 20),
        "stored_accounts": accounts + rng.sample(accounts, 10),
        "stored_types": [dict(zip(SCHEMAS["stored_types"], row)) for row in types],
        "stored_steps": [{"step": step} for step in range(1, 55)],
    }
