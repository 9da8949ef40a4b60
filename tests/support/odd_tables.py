"""Small edge-case tables with nulls, ties, boundary values and malformed text.

All data is synthetic, including the password hashes and corrupt records.
"""

import json
import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from hashlib import sha256

import pyarrow.parquet as pq

from sparksieve.schemas import PERSON_EXPORT, TABLES
from tests.support import plain
from tests.support.tables import create_arrow_table

START = datetime(2025, 3, 10, tzinfo=timezone.utc)
IDS = [-(2**63), -1, *range(40), 2**53 + 1, 2**63 - 1]
WORDS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "é",
    "e\u0301",
    "Aa",
    "BB",
    "\uff5e",
    "\U0001f600",
    'q"r',
    "x,y",
    "b\\",
    "null",
    "5",
]
ADDRESSES = [
    None,
    "",
    " 10.0.0.1",
    "unknown",
    *[f"10.0.0.{octet}" for octet in range(30)],
]

NAME_LINES = [
    '{"id":1,"name":"a"}',
    ' {"name":" \\u00e9\\n\\"\\\\ ", "id":-9223372036854775808}\t',
    "{}",
    '{"id":null,"name":null,"tags":[1,{"id":"x"}],"place":{"zone":1,"zone":2}}',
    '{"id":"x","id":7,"Id":1.5,"score":1e2,"code":3}',
    '{"id":7,"id":null,"score":4,"code":"z","active":true,"":null}',
    '{"id":9223372036854775808}',
    '{"id":1.0}',
    '{"id":"1"}',
    '{"name":5}',
    '{"name":{"a":1}}',
    '{"id":1} trailing',
    '{"id":1}{"id":2}',
    '{"id":1},{"_end_of_record":"."}]}',
    '],"items":[{"id":7}',
    '[{"id":1}]',
    "null",
    "{'id':1}",
    '{"id":01}',
    '{"id":1,}',
    '{"x":NaN}',
    '{"name":"tab\there"}',
    '{"id: 4, "name": "lost quote"}',
    '{"id":5 "name":"lost comma"}',
    '{"id":6,"name":"cut',
    "\u00a0",
    "\x0c",
]
BOOK_ELEMENTS = [
    '<book id="b1"><title>One</title><price>1.50</price></book>',
    "<book\n  id=' b1 '><title> x &amp; <![CDATA[<y>]]> </title><title>last\r\nline&#233;</title><genre/></book>",
    '<book id="b2"><author> </author><price></price><bookmark>3</bookmark><publish_date>soon</publish_date></book>',
    '<book id="b2"><price> -.5 </price><!-- note --><description>\u00a0kept\u00a0</description></book>',
    '<book id=""><extra><title>nested</title></extra></book>',
    "<book></book>",
    '<book ID="1"><PRICE>ask</PRICE><title>T</title><Title>other</Title></book>',
    '<book id="b5" Id="a Title = 1"><title><![CDATA[<Title>]]> ID="2"></title><!-- > " --><GENRE/></book>',
    '<book id="b1"><price>1,5</price></book>',
    '<book id="b3"><price>NaN</price></book>',
    '<book id="b3 12" wide"><title>Quote</title></book>',
    '<book id="b3"><title>Salt & pepper</title></book>',
    '<book id="b3"><title>Typo</titel></book>',
    '<book id="b4"><title>No end tag</title>',
    "<bookshelf>ignored</bookshelf></book>",
]
BOOK_LINES = [
    "007,Title,Text",
    '"1"," a, ""b"" ",""',
    ",,",
    'true,"true", true',
    "1,2",
    "1,2,3,4",
    '1,a"b,c',
    '1,"a"b,c',
    '1, "a",c',
    '2,"opens',
    'middle ""part""',
    'closes",end',
    'x",y,"z',
    '","',
    '"',
    'a,b,"',
    '",c,d',
    '",,"',
    "\U0001f600,\u2028,\u0085",
]
BOOK_HEADERS = ["id,title,description"] * 4 + [
    '"id","title","description"',
    "id,description,title",
    'id,"title',
]
MIXED_HEADERS = [
    "Title,ID,Description",
    "id,title",
    "id,ID,author",
    'edition,"",a.b',
    "id,title,author,x",
    '"id',
]
LOGIN_HEADERS = ["person_id,ip,timestamp"] * 4 + [
    "ip,person_id,timestamp",
    "person_id,ip",
    "person_id,ip,timestamp,ip",
]
NUMBER_TEXTS = [
    "1",
    "2",
    "+3",
    "-1",
    "004",
    '"5"',
    "77",
    "",
    " 1",
    "1.0",
    "x",
    "2147483648",
    "9223372036854775808",
    "٣",
]
TIME_TEXTS = ["2025-03-04 05:06:07"] * 6 + [
    "",
    "0001-01-01 00:00:00",
    "0000-01-01 00:00:00",
    "2025-02-29 00:00:00",
    "2025-03-04 24:00:00",
    "2025-03-04 05:06:60",
    "2025-3-4 5:06:07",
    "2025-03-04T05:06:07",
]


def _random_timestamp(rng):
    """Return a timestamp within one microsecond of a five-minute, half-hour or daily window boundary."""
    day = rng.choice([0, 0, 0, 1, 6, 7, 14, 20, 21])
    minute = rng.choice([0, 5, 30, 55, 60, 90])
    return START + timedelta(
        days=day, minutes=minute, microseconds=rng.choice([-1, 0, 0, 1])
    )


def _generate_persons(rng):
    def make_person(person_id):
        name = rng.choice([("a", "bc"), ("ab", "c"), (None, "c"), ("", "c")])
        location = rng.choice([None, "", "x", "x"])
        name = (
            name
            if rng.random() < 0.6
            else (rng.choice(WORDS), rng.choice([None, *WORDS]))
        )
        email = rng.choice(
            [
                None,
                "",
                " ",
                "a@x.example",
                " A@x.example",
                "É@x.example",
                "é@x.example",
                f"{person_id}@x.example",
            ]
        )
        details = (
            email,
            rng.choice([None, "", "F", "f"]),
            location,
            "Lane",
            rng.choice([None, 0, -1, 7]),
        )
        user_name = rng.choice([None, *WORDS])
        password_hash = rng.choice([None, "h1", "h2"])
        return (
            person_id,
            user_name,
            *name,
            password_hash,
            *details,
            rng.choice(ADDRESSES[:9]),
        )

    persons = [make_person(person_id) for person_id in rng.sample(IDS, 36)]
    return persons + rng.sample(persons, 6)


def _generate_logins(rng):
    def make_login(ip):
        return (
            rng.choice([None, *IDS]),
            ip,
            _random_timestamp(rng) if rng.random() < 0.95 else None,
        )

    logins = [make_login("10.0.0.0") for _ in range(150)] + [
        make_login(rng.choice(ADDRESSES)) for _ in range(50)
    ]
    logins += [make_login(rng.choice(["10.0.1.1", "10.0.1.2"])) for _ in range(60)]
    logins += [
        (1, "old", plain.EPOCH - timedelta(seconds=1)),
        (2, "old", plain.EPOCH),
        (3, "own", START),
    ]
    logins += [(None, "anonymous", START), (None, "half", START), (4, "half", START)]
    return logins + rng.sample(logins, 30)


def _generate_person_export(rng):
    columns = rng.choice(
        [PERSON_EXPORT.names, PERSON_EXPORT.names[::-1] + ["plan"]] * 3
        + [PERSON_EXPORT.names[1:]]
    )

    def make_field(column):
        return rng.choice(
            NUMBER_TEXTS
            if column in ("id", "street_number")
            else ["", '""', "a", " b ", '"c,""d"""']
        )

    return [
        ",".join(columns),
        *[",".join(map(make_field, columns)) for _ in range(12)],
        "1,short",
    ]


def _generate_landing_files(rng):
    def make_login_line():
        return ",".join(
            [
                rng.choice(NUMBER_TEXTS),
                rng.choice(["", "1", "10.0.0.1", '"10.0.0.1"']),
                rng.choice(TIME_TEXTS),
            ]
        )

    line_generators = {
        "names_json": lambda: rng.choices(NAME_LINES, k=20),
        "books_xml": lambda: [
            "<shelf>",
            *rng.choices(BOOK_ELEMENTS, k=10),
            rng.choice(["</shelf>", ""]),
        ],
        "books_csv": lambda: [rng.choice(BOOK_HEADERS), *rng.choices(BOOK_LINES, k=60)],
        "mixed_csv": lambda: [
            rng.choice(MIXED_HEADERS),
            *rng.choices(BOOK_LINES, k=20),
        ],
        "persons_csv": lambda: _generate_person_export(rng),
        "logins_csv": lambda: [
            rng.choice(LOGIN_HEADERS),
            *[make_login_line() for _ in range(20)],
            '1,"open',
        ],
    }
    files = []
    for folder, generate_lines in line_generators.items():
        line_endings = ["\n", "\r\n", "\r", "\n \t\n"]
        texts = [
            "".join(rng.choice(line_endings) + line for line in generate_lines())
            + rng.choice(["", "\n"])
            for _ in range(10)
        ]
        texts += [
            "",
            "",
            " \n",
            generate_lines()[0],
            texts[0],
            "\ufeff" + texts[1].lstrip(),
        ]
        file_names = [
            "_hidden",
            "../up",
            "a b%20#?.gz",
            "é\U0001f600",
            "long" * 70,
            *map(str, range(11)),
        ]
        files += [
            (f"{folder}/{name}", folder, START + timedelta(rng.randrange(3)), text)
            for name, text in zip(file_names, texts)
        ]
    # Include every JSON and XML edge case at least once, plus a header that collides with a source metadata column.
    required_lines = {
        "names_json": NAME_LINES,
        "books_xml": BOOK_ELEMENTS,
        "mixed_csv": ["_file_path,__FILE_PATH,id", "a,b,1"],
    }
    return files + [
        (f"{folder}/all", folder, START, "\n".join(lines))
        for folder, lines in required_lines.items()
    ]


def _generate_suits(rng):
    def make_suit(src, dst):
        return (
            src,
            dst,
            rng.choice([None, "", "claim", "claim", "claim", "Claim"]),
            rng.choice([None, _random_timestamp(rng)]),
        )

    path_vertices = rng.sample(range(100, 108), 8)
    suits = [
        make_suit(rng.choice([None, *IDS[:14]]), rng.choice([None, *IDS[:14], IDS[-1]]))
        for _ in range(50)
    ]
    suits += [
        make_suit(*edge)
        for edge in [
            *zip(path_vertices, path_vertices[1:]),
            (20, 20),
            (21, 22),
            (22, 21),
            (23, None),
            (24, 200),
        ]
    ]
    return suits + rng.sample(suits, 8)


def _generate_suit_lines(rng):
    def make_edge_json():
        record = {
            "source": rng.choice(WORDS),
            "target": rng.choice(WORDS),
            "type": rng.choice([None, 3, "claim"]),
        }
        return json.dumps(record, ensure_ascii=rng.random() < 0.5)

    lines = [make_edge_json() for _ in range(10)] + [
        "",
        " \r\n",
        "[]",
        '{"source":"a"',
        '{"source":5,"target":"t"}',
        "{}",
    ]
    lines += [
        '\n{"target":"loop","source":"loop","type":{"a":1,"a":2}} ',
        '{"source":"Aa","target":"BB"}',
    ]
    return [
        (3 * index, line)
        for index, line in enumerate(
            [*lines, '{"source":"\U0001f601","target":"\uff5f"}']
        )
    ]


def _generate_stops(rng):
    def make_stop(index):
        stop_time = rng.choice(
            [_random_timestamp(rng)] * 5
            + [
                plain.EPOCH - timedelta(microseconds=1),
                plain.EPOCH,
                START.replace(year=2026),
            ]
        )
        passenger_counts = rng.choices(
            [0, 1, 63, 64, 8192, 9999, 10000, -1, -65, 2**31 - 1, -(2**31)], k=2
        )
        line = rng.choice(["A1", "A1", "a1 ", "", 'Ø "x"\\\t/\U0001f600', "L" * 200])
        return (
            f"e{index}{rng.choice(WORDS)}",
            rng.choice([1, 1, 300, -(2**31)]),
            line,
            stop_time,
            *passenger_counts,
        )

    return [make_stop(index) for index in range(60)]


def _generate_messages(rng, payloads):
    rng.shuffle(payloads)
    keys = [None, b"", b"A1", b"\xff\x00"]
    return [
        (7 * index - 20, rng.choice(keys), payload, _random_timestamp(rng))
        for index, payload in enumerate(payloads)
    ]


def _generate_corrections(rng, stops):
    return [(*stop[:4], rng.randrange(3), stop[5]) for stop in rng.choices(stops, k=80)]


def _generate_stop_json_messages(rng, stops):
    valid_json = plain.stop_to_json(("j", 1, "A1", START, 2, 3))
    replacements = [
        (":1,", ':"1",'),
        (":2,", ":2.0,"),
        (":3}", ":2147483648}"),
        ('"A1"', "null"),
        ('"j"', "7"),
        ("line", "Line"),
    ]
    replacements += [
        ("03-10", "02-30"),
        (".000Z", "Z"),
        ("Z", "+01:00"),
        ("}", ""),
        ("}", "} x"),
        (",", " ,\n"),
        ("}", ',"x":[{}]}'),
    ]
    payloads = [plain.stop_to_json(stop) for stop in _generate_corrections(rng, stops)]
    return _generate_messages(
        rng,
        payloads
        + [
            None,
            "",
            valid_json,
            *[valid_json.replace(*replacement) for replacement in replacements],
        ]
        * 2,
    )


def _generate_stop_avro_messages(rng, stops):
    valid_avro = plain.stop_to_avro(("v", 1, "A1", START, 2, 3))
    malformed = [
        None,
        b"",
        valid_avro[:-1],
        b"\x01" + valid_avro,
        b"\x02\xff" + valid_avro[2:],
        plain.encode_varint(2**40),
        b"\xff" * 30,
    ]
    malformed += [
        plain.stop_to_avro(("v", 2**31, "A1", 0, 2, 3)),
        plain.stop_to_avro(("v", 1, "A1", 2**62, 2, 3)),
    ]
    return _generate_messages(
        rng,
        [
            *map(plain.stop_to_avro, _generate_corrections(rng, stops)),
            valid_avro + b"\x80",
            *malformed,
        ],
    )


def write_tables(folder, rows_by_table):
    """Write every table as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            create_arrow_table(rows_by_table.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return folder


def write_edge_case_tables(folder, seed=1):
    rng = random.Random(seed)
    stops = _generate_stops(rng)
    capital_amounts = [
        None,
        Decimal(0),
        Decimal("-1e-18"),
        Decimal("232.5"),
        Decimal("9" * 20 + "." + "9" * 18),
    ]
    rows_by_table = {
        "persons": _generate_persons(rng),
        "logins": _generate_logins(rng),
        "account_reviews": [
            (person_id, rng.random() < 0.4, _random_timestamp(rng))
            for person_id in [*IDS[::2], 500]
        ],
        "landing_files": _generate_landing_files(rng),
        "companies": [
            (
                company_id,
                *rng.choices([None, *WORDS[:9]], k=2),
                rng.choice(capital_amounts),
            )
            for company_id in IDS[1:]
        ],
        "suits": _generate_suits(rng),
        "suit_lines": _generate_suit_lines(rng),
        "raw_messages": _generate_messages(
            rng,
            rng.choices([None, *WORDS, *["PING"] * 8], k=150) + ["once", "x" * 100_000],
        ),
        "seen_digests": [
            (sha256(word.encode()).digest(), len(word), START)
            for word in ["a", "", "never sent"]
        ],
        "train_stops": stops[:45] + stops[:5],
        "stop_json": _generate_stop_json_messages(rng, stops[30:]),
        "stop_avro": _generate_stop_avro_messages(rng, stops[35:]),
        "recent_logins": [
            (login_id, *login) for login_id, login in enumerate(_generate_logins(rng))
        ]
        * 2,
        "login_reviews": [
            (login_id, rng.random() < 0.3, _random_timestamp(rng) + timedelta(days=20))
            for login_id in range(0, 400, 2)
        ],
    }
    return write_tables(folder, rows_by_table)
