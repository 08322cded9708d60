"""Small synthetic tables made up mostly of edge cases. Malformed values are intentional.

One hot key holds a third of the activity, one activity row has many duplicates, and timestamps and amounts often tie.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import get_sample_data_dir

HOT_KEY = 5_000_000_001
NAN, INFINITY = float("nan"), float("inf")

NAMES = [
    *(
        None,
        "",
        " ",
        "Ada",
        " Ada ",
        "ada",
        "Straße",
        "ßen",
        "İlk",
        "ΟΔΥΣ",
        "ゾギ",
        "😀x",
        "\xa0pad\xa0",
        "x" * 300,
    ),
    *(
        "a,b",
        'say "hi"',
        '"',
        "two\nlines",
        "cr\rlf\r\n",
        "\ttab",
        "back\\slash",
        "end\\",
        "<&>",
        "]]>",
        "#hash",
        "NA",
    ),
]
EMAILS = [
    *(
        None,
        "",
        " ",
        "a@b.test",
        " A.b+1@Mail.Example.TEST ",
        "a@b",
        "a@@b.c",
        "a@b..c",
        "a@b.test\n",
        "é@b.c",
    ),
    *("u12x345@h-1.example", "٣@b.c", "a@" + "b." * 2000 + "c"),
]
CITY_CODES = [
    None,
    "",
    "AA-1",
    "aa-1",
    " AA-1",
    "BB-2",
    "CC-3",
    "DD-4",
    "EE-5",
    "ZZ-9",
    'q"\n,',
]
AMOUNTS = [
    None,
    *map(
        Decimal,
        "0.00 0.50 -0.50 2.50 -3.50 4.99 100.00 100.00 100.00 100.01 9999999999.99".split(),
    ),
]
URLS = [
    *(
        None,
        "",
        "ftp://a.b/",
        "HTTPS://A.b-c.Example:8080",
        "http://a/p/q?ref=&ref=2#",
        "http://a?x=1&ref=mail#f=1",
    ),
    *(
        "http://a/?xref=1&Ref=2",
        "http://a#ref=1",
        "http://a/ref=1?",
        "http://-a.b/",
        "http://a-.b/",
        "http://a..b/",
    ),
    *(
        "http://a:/",
        "http://a/%4",
        "http://a/%4g",
        "http://a/%4A?ref=a%20b+c",
        "http://a b/",
        "http://u@a/",
    ),
    *(
        "http://a/x\n",
        "http://a/?a?b",
        "http://a//b://c?ref=http://d/",
        "http://a/" + "seg/" * 3000 + "?&&ref=x=y",
    ),
]
JSON_TEXTS = [
    *(
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        "[]",
        '[{"retries":1}]',
        "{}",
        ' {"retries":0}\t',
        '{"retries":1} x',
    ),
    *(
        '{"retries":1}{"retries":2}',
        '{"retries":1},{}',
        '{"retries":1}]',
        '{"retries":1',
        '{"retries":1,}',
    ),
    *(
        "{'retries':1}",
        '{"retries":01}',
        '{"retries":NaN}',
        '{"Retries":1}',
        '{"retries":"1"}',
        '{"retries":1.5}',
    ),
    *(
        '{"retries":true}',
        '{"retries":2147483648}',
        '{"retries":-2147483648}',
        '{"retries":3,"retries":3}',
    ),
    *(
        '{"device":"x","retries":2}',
        '{"device":[{"os":"a"}],"retries":2}',
        '{"device":null}',
        '{"device":{"os":5}}',
    ),
    *(
        '{"device":{"os":"\\u00e9\\n\\"","version":12},"labels":["a",null]}',
        '{"device":{"os":""},"labels":[]}',
    ),
    *(
        '{"labels":[null,"a"]}',
        '{"labels":[1]}',
        '{"labels":[["a"]]}',
        '{"labels":"a"}',
        '{"labels":{"0":"a"}}',
    ),
    *(
        '{"labels":["a",{"k":1,"k":2}],"retries":1}',
        '{"labels":[[{"k":1,"k":1}]],"device":7,"retries":1}',
    ),
    *(
        '{"device":{"os":{"k":1,"k":1},"version":2}}',
        '{"device":{"os":"a"}},{"seal":1}',
        '{"device":{"os":"a\\\'"}}',
    ),
]
CUSTOM_FIELDS = [
    *(
        None,
        "",
        " ",
        "007",
        " +7 ",
        "-0",
        "2.5",
        "-2.505",
        "-0.004",
        "1.",
        ".5",
        "1e3",
        "1,000",
        "\t7",
        "7\n",
        "٣",
    ),
    *(
        "2147483647",
        "2147483648",
        "-2147483648",
        "9999999999.994",
        "9999999999.995",
        "9" * 45,
        "0" * 45 + "1",
    ),
    *(
        "2024-02-29",
        "2025-02-29",
        "2025-1-5",
        "2025",
        "2025-01-05T",
        "0000-01-01",
        "TRUE",
        "Y",
        "no",
        "0",
        "yeſ",
    ),
]
PREFS = [
    None,
    "",
    ";;",
    "beta",
    "beta=",
    "lang=a;lang=b",
    "theme=x=y;lang",
    "lang=a;lang",
    "=v; b=1;B=2;é=3;a=4",
]

CSV_HEADER = "person_id,first_name,last_name,age,joined_on,balance,active,postal_code"
FEED_LINES = {
    "csv": [
        *(
            CSV_HEADER,
            "",
            "1,A,B,019,2024-02-29,1.5,TRUE,007",
            '5000000001,"a,b"," c ""d"" ",18,,2,false,7',
            "3,A",
        ),
        *(
            "4,A,,+20,2024-01-01,-1e2,true,1,spare",
            ",,,,,,,",
            '6,A,"",99999999999,,,,',
            "7,a\\,b\\,-1,,,,",
            CSV_HEADER,
        ),
    ],
    "txt": [
        *(
            "",
            "# note;;;;",
            "1;A;B;20;29.02.2024",
            '2;"a;b";" c ""d"" ";NA;NA',
            "3;A;B;20",
            "4;A;B;20;01.01.2024;x",
        ),
        *(
            "5;A;B;ten;01.01.2024",
            "6;A;B;1;30.02.2024",
            "7;A;B;1;1.2.2024",
            ";;;;",
            'NA; a ;"";007;',
            "8;na;\\;1.5;",
        ),
        *("9;A;B;2147483648;", "x;A;B;1;", "10;A;B;-1;2024-01-01", "11;#;B;1;01.01.24"),
        *("12;A;B;٣;", "٣;A;B;1;", "13;A;B;1;01.01.0000", "14;A;B;1;01x01x2024"),
    ],
    "json": [
        *(text for text in JSON_TEXTS if text is not None),
        '{"tags":["a","a",""],"age":30,"address":{"city_code":"AA"},"last_name":" \\u00e9 ","person_id":5000000001}',
        '{"person_id":"1","age":"ten","first_name":"","tags":[],"address":null,"other":{"age":1}}',
        '{"person_id":9223372036854775808,"age":2147483648,"Last_name":"x","address":{}}',
        '{"person_id":2,"age":29.5,"last_name":null}',
    ],
    "xml": [
        *(
            '<?xml version="1.0"?>',
            "<people>",
            "</people>",
            "",
            "<person/>",
            '<person id="2"><age>1</age>',
        ),
        '<person id="5000000001"><first_name> A &amp; &#233; </first_name><last_name/><age>007</age></person>',
        '  <person id="x"><last_name>\t<![CDATA[<AGE>]]> </last_name><age>ten</age><tag/><tag>a</tag></person>',
        '<person ID="3"><Age>5</Age><LAST_NAME>X</LAST_NAME><Tag/><x><age>6</age><tag/></x></person>',
        "<person id='4'><last_name>A</last_name><last_name>B</last_name><age>2147483648</age></person>",
        *(
            "<person><last_name>A & B</last_name></person>",
            "<person><age>1</age></person> x",
            "<Person></Person>",
        ),
        *(
            "<person></person><person></person>",
            "<person><x>&bad;</x><age>1</age></person>",
            "<persons></persons>",
        ),
    ],
}
UPLOADS = [
    *(
        b"",
        b"\n",
        b"\xef\xbb\xbf",
        b"first_name,last_name,age",
        b"first_name,last_name,age\r\n",
        b"a\n\xff\n",
    ),
    b'id,name,note\n007,Ann,\n2,"B, ""x""","l1\nl2"\n\n3,Cy\n4,Di,n,extra,\n',
    b"\xef\xbb\xbffirst_name,last_name,age\r\n\r\nStra\xc3\x9fe, b ,019\r\nA,,18.5\r\nA,B,18\r\nA,B\r\nA,B,20,x",
    b'AGE,note,Last_Name,"first_name"\n30,"a\r\nb",x\\,y"z\n30,"a\r\nb",x\\,y"z\n-1,,,\n',
    *(
        b"first_name,last_name,age,Age\nA,B,20,20\n",
        b"first_name,last_name,age\nA,B,20\nA,B,ten\n",
    ),
    *(
        b"first_name,last_name,age\nA,B, 20\n",
        b"first_name,last_name,age\nA,B,1e2\n",
        b"first_name,age\nA,20\n",
    ),
    *(
        b"\nfirst_name,last_name,age\nA,B,20\n",
        b"first_name,last_name,age\nA\rB,C,20\n",
        b"a,b\r1,2\r",
    ),
    *(
        b"a,b,a\n1,2,3\n1,2\n",
        b'null,,\n"[""x""]",2,3,4\n',
        b'a,b\n"x"y"z,""\n"open,\nend',
        b'a\n""\n \n,\n',
    ),
    b"a\n\xc2\x85\xe2\x80\xa8\x0b\x00\n\xef\xbb\xbf\n",
    b'first_name,last_name,age\n"' + b'x""' * 20_000 + b'",B,40\n',
]
UPLOAD_NAMES = [
    "a.csv",
    "b.CSV",
    "c.v2.txt",
    "d",
    ".e",
    "..f.g",
    "h.",
    "dir.x/i",
    "dir/.j.csv",
    "k é.csv",
    "l\n.m",
]


def write_edge_case_tables(output_dir: Path, empty: bool = False) -> str:
    """Write all tables as Parquet using the sample tables' schemas and return the output directory."""
    for name, rows in _generate_tables(random.Random(7)).items():
        schema = pq.read_schema(f"{get_sample_data_dir('sf0.001')}/{name}.parquet")
        table = pa.Table.from_pylist(
            [] if empty else [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _generate_tables(rng: random.Random) -> dict[str, list[tuple]]:
    choice = rng.choice
    ids = [HOT_KEY + i for i in range(40)]
    # Timestamps cluster around a month end, New York's DST gap and overlap, the model's cutoff, and the Unix epoch.
    base_times = [
        datetime(2025, 1, 31, 23),
        datetime(2025, 3, 9, 2),
        datetime(2025, 11, 2, 1),
        datetime(2025, 5, 1),
    ]
    offsets = [
        timedelta(minutes=m, microseconds=us)
        for m in (0, 0, 30, 60, 75, 1440)
        for us in (0, 0, 1, -1)
    ]

    def random_person_id() -> int | None:
        return choice([HOT_KEY] * 20 + ids + [None, None, 77])

    def random_timestamp() -> datetime:
        return choice([*base_times, *base_times, datetime(1970, 1, 1)]) + choice(
            offsets
        )

    def maybe_null(value):
        return None if rng.random() < 0.12 else value

    def random_array(values: list) -> list | None:
        return maybe_null([choice(values) for _ in range(choice([0, 1, 2, 5]))])

    def make_person_row(person_id: int | None) -> tuple:
        age = choice(
            [
                None,
                -1,
                0,
                1,
                2,
                17,
                18,
                19,
                21,
                22,
                40,
                63,
                64,
                65,
                120,
                121,
                999,
                2**31 - 1,
                -(2**31),
            ]
        )
        joined_on = maybe_null(date(2024, 2, choice([28, 29])))
        active = choice([None, True, True, False])
        names = (choice(NAMES), choice(NAMES[:6] + NAMES))
        updated_at = maybe_null(choice(base_times))
        return (
            person_id,
            *names,
            age,
            choice(EMAILS),
            choice(CITY_CODES),
            random_person_id(),
            joined_on,
            choice(AMOUNTS),
            active,
            updated_at,
        )

    def to_people_extra_row(row: tuple) -> tuple:
        (
            person_id,
            first_name,
            last_name,
            age,
            email,
            city,
            referrer,
            joined_on,
            balance,
            active,
            updated_at,
        ) = row
        age = choice([age, age, age, 17.5, -0.0, NAN, INFINITY, -INFINITY])
        return (
            person_id,
            updated_at,
            last_name,
            first_name,
            city,
            email,
            age,
            active,
            balance,
            joined_on,
            referrer,
        )

    def make_activity_row(activity_id: int) -> tuple:
        kind = choice(
            ["order"] * 6
            + ["refund", "view", "cart", " Order ", "view ", "", None, "é" * 70]
        )
        channel_and_city = choice(["web", "web", "app", "store", "", None]), choice(
            CITY_CODES
        )
        duration = choice([None, NAN, INFINITY, 0.0, 1.5, 1.5, 1.5, 2.25, rng.random()])
        numeric_fields = (
            choice([None, 0, 1, 1, 7, -7, 250]),
            choice(AMOUNTS[:-1]),
            duration,
            choice([None, 0, 4, 255, 260, -1]),
        )
        return (
            activity_id,
            random_person_id(),
            kind,
            *channel_and_city,
            maybe_null(random_timestamp()),
            random_timestamp(),
            *numeric_fields,
            choice(URLS),
            choice(JSON_TEXTS),
        )

    def make_profile_row(person_id: int, custom_field: str | None) -> tuple:
        geo = maybe_null({"lat": maybe_null(1.5), "lon": -2.5})
        address = {
            "street": maybe_null("1 Way"),
            "city_code": choice(CITY_CODES),
            "postal_code": maybe_null("007"),
            "geo": geo,
        }
        contact_values = [
            None,
            "",
            " ",
            " None",
            "NONE",
            *(f"c{rng.randrange(60)}" for _ in range(12)),
        ]
        contacts = random_array(
            [
                None,
                *(
                    {"kind": maybe_null("mail"), "value": value}
                    for value in contact_values
                ),
            ]
        )
        array_fields = (
            random_array([None, "", "b", "B", "a", "😀", "ｚ"]),
            random_array([None, 49, 50, 100, 2**31 - 1, -(2**31)]),
            contacts,
        )
        address = choice([address] * 4 + [None, dict.fromkeys(address)])
        return (
            person_id,
            address,
            *array_fields,
            choice(PREFS),
            custom_field,
            choice(NAMES),
        )

    people = [make_person_row(choice(ids[:-5] + [HOT_KEY] * 8)) for _ in range(150)]
    people += people[:10] + [(HOT_KEY + 1, *[None] * 10)]
    people_extra = [
        to_people_extra_row(row)
        for row in people[::4]
        + [make_person_row(random_person_id()) for _ in range(60)]
        + [(None,) * 11] * 12
    ]
    activity = [make_activity_row(activity_id) for activity_id in range(600)]
    for activity_id, (channel, quantity, amount) in enumerate(
        [("one", 1, 1), ("flat", 1, 5), ("flat", 2, 5)], 600
    ):
        activity.append(
            (
                activity_id,
                HOT_KEY,
                "order",
                channel,
                None,
                None,
                choice(base_times),
                quantity,
                Decimal(amount),
            )
        )
    activity += (
        activity[:30]
        + [next(row for row in activity if row[2] == "order" and None not in row)] * 100
    )

    paths = [
        *(
            f"feeds/office=north/day=2025-01-05/a.{extension}"
            for extension in ("csv", "txt", "json", "xml", "v2.csv")
        ),
        *(
            f"feeds/office={partition}/b.csv"
            for partition in ("south/day=2024-02-29", "South/day=2025-01-05")
        ),
        *(
            f"feeds/office=north/{partition}/b.csv"
            for partition in ("day=2025-02-30", "day=2025-1-5", "day=2025-01-05/x")
        ),
        *(
            "feeds/office=north/day=2025-01-06/c.CSV",
            "other/_d é.JSON",
            "feeds/office=north/day=2025-01-05/a.csv.bak",
        ),
    ]
    lines = [
        (path, line)
        for path in paths
        for line in FEED_LINES.get(path.split(".")[-1].lower(), ["1,A,B,20"]) * 2
    ]
    float_values = [None, NAN, INFINITY, 0.0, 0.25, 10.0, 10.0, -10.0]
    return {
        "people": people,
        "people_extra": people_extra,
        "activity": activity,
        "memberships": [
            (
                i,
                random_person_id(),
                choice([None, "", "plus", "Plus", "é"]),
                maybe_null(random_timestamp()),
                maybe_null(random_timestamp()),
                choice(AMOUNTS),
            )
            for i in range(-20, 200)
        ],
        "profiles": [
            make_profile_row(HOT_KEY + i, field)
            for i, field in enumerate(CUSTOM_FIELDS * 2)
        ],
        "feed_lines": [(i, *line) for i, line in enumerate(lines)],
        "uploads": [
            (f"{i}/{UPLOAD_NAMES[i % len(UPLOAD_NAMES)]}", base_times[0], content)
            for i, content in enumerate(UPLOADS)
        ],
        "cities": [
            *(
                ("AA-1", "Aa", "North", "America/New_York"),
                ("BB-2", "Aa", None, "Asia/Kolkata"),
            ),
            *(
                ("CC-3", None, "unknown", "+02:00"),
                ("DD-4", "Dd", "", "europe/berlin"),
                ("EE-5", "Ee", "North", None),
            ),
        ],
        "age_bands": [
            *(
                ("all", None, None),
                ("minor", None, 17),
                ("senior", 65, None),
                ("eighteen", 18, 18),
                ("none", 40, 20),
            ),
            *(("adult", 18, 64), ("any int", -(2**31), 2**31 - 1)),
        ],
        "documents": [
            (
                i,
                maybe_null("".join(rng.choices(NAMES[1:], k=i % 5))),
                choice(NAMES),
                choice(NAMES),
                maybe_null(i),
            )
            for i in range(200)
        ],
        "region": [(0, "North"), (1, None)],
        "nation": [(0, "Aa", None), (1, "Bb", 0), (2, None, 7)],
        "supplier": [(0, "name", None), (1, "name", 2)],
        "part": [(1, "name", " brand ")],
        "customer": [
            (i, "name", i % 4, 0.0, choice([None, "", "A", "a"])) for i in range(8)
        ],
        "orders": [
            (i, maybe_null(i % 10), choice([*"FPOf", None]), choice(float_values))
            for i in range(80)
        ],
        "lineitem": [
            (
                i,
                1,
                1,
                1,
                *(choice(float_values + float_values[3:]) for _ in range(4)),
                choice("RN"),
                choice(["O", None]),
            )
            for i in range(120)
        ],
    }
