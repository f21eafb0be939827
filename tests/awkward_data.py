"""Small input tables covering edge cases. All data, including the corrupted text, is synthetic."""

import random
from datetime import date, datetime, timedelta

from starmart.feed import COUNT_COLUMNS, FEED_COLUMNS
from tests.support import (
    make_csv_file,
    make_response_body,
    make_report,
    make_response,
    update,
)

BAD_DATES = [
    None,
    "",
    "17/03/2024",
    "2024-3-7",
    "2024-02-30",
    "0000-00-00",
    " 2024-03-07",
    "2024-03-07\n",
]
BAD_DATES += ["2024-03-7T", "2024-03-07 10:00:00", "31/02/2024"]
EDGE_CASE_NAMES = [
    None,
    "",
    "NA",
    " padded ",
    'a "b", c\\',
    "line\r\nbreak",
    "é",
    "e\u0301",
    "\uffee",
    "😀" * 255,
    "x" * 256,
]


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    stored_monthly = [
        (101, 1, "2024-12", 5),
        (101, 2, "2023-01", -4),
        (102, 10, "2024-12", 3),
        (777, 4, "2024-12", 0),
    ]
    stored_monthly += [
        (778, 0, "2023-01", 9),
        (500, 1, "2024-03", 0),
        (2**40, 7, "2023-01", 2**40),
    ]
    return {
        "staged_counts": _make_staged_counts(rng),
        "feed_updates": _make_feed_updates(rng),
        "api_responses": _make_api_responses(),
        "csv_files": _make_csv_files(),
        "stored_provinces": [
            {"province_id": 1, "province_name": "O'Old "},
            {"province_id": -9, "province_name": ""},
        ],
        "stored_districts": [
            {"district_id": 101, "province_id": 1, "district_name": 'Old "one"'},
            {"district_id": 102, "province_id": None, "district_name": "😀" * 255},
            {"district_id": 778, "province_id": 44, "district_name": "y" * 300},
        ],
        "stored_monthly": [
            dict(
                zip(
                    ("id", "district_id", "case_id", "month_label", "total"),
                    (index * 7 - 10, *row),
                )
            )
            for index, row in enumerate(stored_monthly)
        ],
    }


def _random_counts(rng: random.Random) -> dict:
    return {
        name: rng.choice([None, -6, 0, 0, 1, 2, 3, 5, 8, 40]) for name in COUNT_COLUMNS
    }


def _make_staged_counts(rng: random.Random) -> list[dict]:
    rows = []
    for district, province, report_rate in [
        (101, 1, 0.9),
        (102, 1, 0.5),
        (103, 1, 0.2),
        (2**40, -2, 0.6),
    ]:
        days = [
            date(2023, 12, 20) + timedelta(offset)
            for offset in range(397)
            if rng.random() < report_rate
        ]
        rows += [
            make_report(str(day), district, province, **_random_counts(rng))
            for day in days
        ]
    rows += [
        make_report(f"2024-05-{day:02}", 104, 1, suspect_diisolasi=3)
        for day in range(1, 32)
    ]
    rows += [make_report(bad_date, **_random_counts(rng)) for bad_date in BAD_DATES]
    rows += [
        make_report(
            f"2024-06-{n + 1:02}", 200 + n % 4, n % 3, nama_kab=name, nama_prov=name
        )
        for n, name in enumerate(EDGE_CASE_NAMES)
    ]
    rows += [
        make_report("2024-07-01", *codes, **_random_counts(rng))
        for codes in [(None, 1), (102, None), (None, None), (102, 3)]
    ]
    rows += [
        make_report(
            "2024-08-01",
            closecontact=2**31,
            suspect=-(2**31),
            closecontact_discarded=2**33,
        ),
        make_report("2024-03-09", 500),
    ]
    rows += [
        make_report("2024-02-29", 300 + n // 2, 4, nama_kab=f"Name {(n + 1) // 2}")
        for n in range(24)
    ]
    rows += [
        make_report("2024-01-05", 600, 5, nama_kab=None, nama_prov="z" * 256),
        dict.fromkeys(FEED_COLUMNS),
    ]
    rows += (
        rng.sample(rows, 60) + [make_report("2024-09-09", suspect_diisolasi=1)] * 500
    )
    rng.shuffle(rows)
    return rows


def _make_feed_updates(rng: random.Random) -> list[dict]:
    rows = []
    for update_id in rng.sample(range(-50, 1000), 400):
        received_at = datetime(2025, 1, 20) + timedelta(
            days=rng.randrange(30), minutes=rng.choice([0, 30, 60, 91, 1439])
        )
        day = str(
            received_at.date() - timedelta(rng.choice([-1, 0, 0, 1, 3, 4, 14, 15, 133]))
        )
        names = {
            "nama_kab": rng.choice(EDGE_CASE_NAMES),
            "nama_prov": rng.choice(EDGE_CASE_NAMES),
        }
        key = (
            rng.choice([day] * 60 + BAD_DATES),
            rng.choice([101, 101, 102, 900, None]),
            rng.choice([1, 1, 8, None]),
        )
        rows.append(
            update(update_id, str(received_at), *key, **names, **_random_counts(rng))
        )
    rows += [
        update(2000, "2025-01-21 00:30:00.000001", "2024-01-05", 600, None),
        update(2001, "2025-01-22", "2024-09-09"),
    ]
    rows += rng.sample(rows, 40) + rows[:1] * 200
    rng.shuffle(rows)
    return rows


def _make_api_responses() -> list[dict]:
    valid_body = make_response_body(
        make_report(suspect_diisolasi=4),
        make_report("2024-03-02", "102", "1", probable_discarded="-7"),
    )
    values = [
        2.5,
        7.0,
        "-",
        "n/a",
        " 7",
        "+7",
        "007",
        "7\n",
        True,
        [1],
        {"n": 1},
        2**63 - 1,
        2**63,
        str(-(2**63)),
    ]
    bodies = [
        None,
        "",
        "<html>busy</html>",
        valid_body[:-9],
        valid_body + "<html>",
        valid_body + valid_body,
        valid_body + "]",
        valid_body + ', "more": 1',
        valid_body.replace('"', "'"),
        valid_body.replace(": 4", ": NaN"),
        f" \n{valid_body}\t",
        f"[{valid_body}]",
        "null",
        '"text"',
        '{"data": null}',
        '{"data": ""}',
        '{"data": {"content": "[]"}}',
        '{"data": {"content": {}}}',
        '{"Data": {"content": []}}',
        '{"data": [{"content": []}]}',
        '{"seal": [], "unread": 1, "data": {"content": [{}]}}',
        make_response_body(),
        make_response_body(1, None, "{}", [make_report()]),
        make_response_body(
            None,
            make_report(suspect_meninggal=1),
            "text",
            {},
            make_report(kode_kab=103, suspect_discarded=7.0),
            [{}],
        ),
        make_response_body(*[make_report(confirmation_a=value) for value in values]),
        make_response_body(*[make_report(bad_date, 200, 2) for bad_date in BAD_DATES]),
        make_response_body(
            *[
                make_report(kode_kab=200 + n // 2, nama_kab=name, nama_prov=name)
                for n, name in enumerate(EDGE_CASE_NAMES)
            ]
        ),
        make_response_body(
            make_report(20240301, nama_kab=True, nama_prov={"z": 1, "a": [2.5]})
        ),
        make_response_body(
            make_report(suspect_rawat_jalan=3, Probable_X="2", suspected=1),
            make_report(None, **{"a.b`_closecontact": 1}),
        ),
        '{"data": {"content": [{"closecontact": 5, "KODE_KAB": 1, "kode_prov": 6, "tanggal": "2023-12-31"}]}}',
    ]
    rows = [make_response(index, body) for index, body in enumerate(bodies)]
    revised_body = make_response_body(
        make_report(suspect_diisolasi=5),
        make_report("2024-03-03"),
        make_report("2024-03-03", closecontact_meninggal=None),
    )
    fetches = [
        ("a", "10:00:00", 200, make_response_body(make_report("2020-01-01"))),
        ("a", "11:00:00", 200, valid_body),
        ("a", "11:00:00", 200, revised_body),
        ("a", "11:00:00", 503, valid_body),
        ("a", "12:00:00", 200, "cut {"),
        ("b", "10:00:00", None, None),
        ("b", "09:59:59", 500, None),
        ("b", "10:09:00", 429, ""),
        ("b", "10:10:00", 200, valid_body),
        ("b", "10:11:00", 200, make_response_body()),
        ("b", "23:00:00", 404, None),
    ]
    rows += [
        make_response(
            100 + index,
            body,
            status,
            f"https://counts.example.invalid/{page}",
            f"2024-03-04 {time}",
        )
        for index, (page, time, status, body) in enumerate(fetches)
    ]
    random.Random(3).shuffle(rows)
    return rows


def _make_csv_files() -> list[dict]:
    header = "kode_prov,KODE_KAB,nama_prov,nama_kab,tanggal,suspect_diisolasi"
    raw_counts = [
        "007",
        "7.0",
        "-7.00",
        "7.",
        "2.5",
        "-",
        "n/a",
        "NA",
        "1O",
        "+7",
        " 7",
        '"7"',
        '""',
        str(2**63),
        "1e3",
    ]
    return [
        make_csv_file(
            1,
            header,
            "1,101,North,One,2024-03-01,4",
            "",
            '1,102,"No,rth","T""wo\\",2024-03-02,',
            "",
            end="\r\n",
        ),
        make_csv_file(
            2,
            header,
            *[f"1,101,North,One,2024-04-01,{raw_count}" for raw_count in raw_counts],
        ),
        make_csv_file(
            3,
            header,
            '1,101,No"rth,One,2024-03-01,1',
            '1,101,"North,One,2024-03-01,1',
            '1,101,"N"x,One,2024-03-01,1',
        ),
        make_csv_file(
            4,
            header,
            "1,101,North,One,2024-03-01,1",
            "1,101",
            "1,101,North,One,2024-03-01,1,9",
            header,
        ),
        make_csv_file(
            5, header, "2,201,NA, padded ,,3", "2,201,South,Two,2024-02-30,3"
        ),
        make_csv_file(
            6, header, ",202,South,Two,2025-01-01,3", "3,,East,,2025-01-01,3"
        ),
        make_csv_file(
            7,
            header,
            f"2,203,South,{'x' * 256},2024-03-01,1",
            f"2,204,South,{'😀' * 255},2024-03-01,1",
        ),
        make_csv_file(8, header),
        make_csv_file(9, ""),
        make_csv_file(
            10,
            'suspect_a_b,"Probable",x,kode_kab,Kode_Kab,my_SUSPECT,SUSPECT,closecontact_',
            "a,1,,5,z,b,2,1.50",
        ),
        make_csv_file(11, 'kode_kab,"broken', "1,2"),
        make_csv_file(
            12,
            header,
            *[
                f"1,{100 + n % 7},North,One,2024-05-{n % 28 + 1:02},{n}"
                for n in range(1500)
            ],
        ),
    ]
