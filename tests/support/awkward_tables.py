"""Small tables of edge-case rows. All data, including the corrupted text, is synthetic."""

import gzip
import random
from datetime import datetime, timedelta, timezone

from tests.support.tables import HEADER, timestamp_at, line, make_snapshot

BOM = "\ufeff"
CHANNELS = [
    *(
        "Alpha",
        "Alpha",
        "Alpha",
        "alpha",
        " Alpha\t",
        "AL\xa0 PHA",
        "al pha",
        "",
        "UNKNOWN",
    ),
    *(
        '"Beta, Inc"',
        '"The ""Q"" Show"',
        "Émile",
        "ÉMILE",
        "😂",
        "！",
        "a\u2028b",
        "100%s",
        "$1\\",
    ),
]
TIMES = [
    *(
        f"2024-0{month}-{day}T17:13:01.000Z"
        for month in (1, 2)
        for day in (10, 11, 13, 19, 28)
    ),
    *(
        "2024-02-09",
        "2023-12-31T23:30:00-01:00",
        "2024-01-01T00:30:00+18:00",
        "2024-02-30T00",
    ),
    *(
        "2024-01-01T00:30:00+18:01",
        "2024-01-01T24:00:00Z",
        "2024-01-01T10:00:00.1234567Z",
    ),
    *(
        "1899-12-31T00:00:00Z",
        "0000-00-00",
        "9999-99-99T",
        "2024-2-9",
        "２０２４-０２-０９",
        "",
    ),
    *(
        '"2024-02-09T17:13:01.000Z"',
        '"2024-02-09"',
        " 2024-02-09T17:13:01Z",
        '20"24"-02-09',
    ),
    *('2024-02-09"T,17"', "🕒 2024-02-09T17", "2024-02-09\u2028", "2024-02-091"),
]
TRENDING_DATES = ["24.10.02", "24.11.02", "24.14.02", "24.30.02", '"00.01.01"', ""]
VIEWS = [
    *(
        "0",
        "7",
        "100",
        "100",
        "250",
        "3000000000",
        "007",
        "+5",
        "-7",
        " 9\t",
        '"40"',
        "",
    ),
    *("1.5", "1e3", "0x10", '"1,000"', "12\x7f", "١٢", "9223372036854775808", "-"),
]
MALFORMED_LINES = [
    *(
        "",
        " \t",
        ",",
        ",,,",
        '"',
        'tail of a description"',
        "a, b, c, d, e, f, g, h, i",
    ),
    *(
        HEADER,
        HEADER,
        BOM + HEADER,
        HEADER.upper(),
        '"' + HEADER.replace(",", '","') + '"',
    ),
    *(line(video_id="video_id"), line(video_id="video_id", time=' "2024-02-09"')),
]


def make_edge_case_line(rng):
    if rng.random() < 0.2:
        return rng.choice(MALFORMED_LINES)
    text = line(
        rng.choice(CHANNELS),
        rng.choice(TIMES),
        rng.choice(VIEWS),
        video_id=rng.choice(["v1", "v2", "v3", "V3", '"v4"', "", BOM + "v5"]),
        trending_date=rng.choice(TRENDING_DATES),
        title=rng.choice(['"A title"'] * 6 + ["bare, comma", '"12\\""', ""]),
        likes=rng.choice(VIEWS),
        comments_disabled=rng.choice(["True", "FALSE", " false", "yes", ""]),
        description=rng.choice(['"Some, text"'] * 4 + ['"torn, ', "", "x,y"]),
    )
    return text[: rng.randrange(len(text))] if rng.random() < 0.1 else text


def make_edge_case_tables(seed=7):
    rng = random.Random(seed)
    return {
        "export_lines": _export_lines(rng),
        "export_files": _export_files(),
        "raw_uploads": _uploads(rng),
        "legacy_lines": _legacy_lines(rng),
        "video_snapshots": _snapshots(rng),
        "video_categories": [
            (1, "Music"),
            (2, "Music"),
            (3, None),
            (4, " News"),
            (5, "UNKNOWN"),
        ],
    }


def _shuffled_line_rows(rng, files):
    """Return the files' lines as rows in random order, with non-contiguous line numbers."""
    rows = [
        (file_id, line_no, value)
        for file_id, values in files.items()
        for line_no, value in zip(
            sorted(rng.sample(range(-40_000, 200_000), len(values))), values
        )
    ]
    return rng.sample(rows, len(rows))


def _export_lines(rng):
    files = {n: [make_edge_case_line(rng) for _ in range(25)] for n in range(2, 10)}
    first_line = line("First", views=5)
    overflow_lines = [
        line("Big", views=2**63 - 1),
        line("Big", views=9),
        line("Big", views=1 - 2**63),
    ]
    files[-3] = [
        first_line,
        line("First", "2024-02-09T00:00", 5),
        *overflow_lines,
        first_line,
    ]
    files[1] = [HEADER, *(make_edge_case_line(rng) for _ in range(250))]
    files[10], files[11], files[12] = (
        files[2],
        files[2][::-1],
        files[3][5:] + files[3][:8],
    )
    files[13] = files[14] = files[2**40] = [HEADER]
    return _shuffled_line_rows(rng, files)


def _export_files():
    return [
        (1, "archive.csv", "XA", timestamp_at(0)),
        (2, "a.csv", "XB", timestamp_at(1)),
        (10, "a.csv", "XB", timestamp_at(1)),
        (11, "a.csv", "xb", timestamp_at(0)),
        (3, "b.csv", None, timestamp_at(9)),
        (12, "b.csv", "UNKNOWN", timestamp_at(2)),
        (4, "withdrawn.csv", "X/=%", timestamp_at(3)),
        (20, "withdrawn.csv", "XA", timestamp_at(4)),
        (21, "filled.csv", "XA", timestamp_at(1)),
        (5, "filled.csv", "", timestamp_at(5)),
        (6, "A.csv", "XA", timestamp_at(6)),
        (13, "header.csv", "XH", timestamp_at(7)),
    ]


def _uploads(rng):
    uploads = [(-9, "empty.csv", b""), (-8, "empty.csv.gz", gzip.compress(b""))]
    uploads.append((-7, "mark.csv", BOM.encode()))
    invalid_utf8 = [
        b"\xff",
        b"\xe9",
        b"\xe2\x82",
        b"\xed\xa0\x80",
        b"\xf0\x9f\x98",
        b"\xc0\xaf",
    ]
    for upload_id in (-2, 0, 3, 9, 10, 2**40):
        lines = [HEADER, *(make_edge_case_line(rng) for _ in range(30))]
        text = "".join(value + rng.choice(["\n", "\r", "\r\n"]) for value in lines)
        content = (
            BOM * (upload_id % 3) + text + rng.choice(["", "no line end"])
        ).encode()
        content = content.replace(b"pha", b"p" + rng.choice(invalid_utf8))
        if upload_id % 2:
            gzip_members = gzip.compress(content[:99]) + gzip.compress(content[99:])
            uploads.append((upload_id, "../same name.gz", gzip_members))
        else:
            uploads.append((upload_id, "_plain.bz2", content))
    return uploads


def _legacy_lines(rng):
    headers = [
        "video_id,channel_title,publish_time,views",
        ' VIEWS ,"Publish_Time",likes,video_id,views,channel_title',
        "video_id,channel_title,views",
        "vıdeo_id,channel_title,publish_time,viewſ",
        "",
    ]
    value_pools = [CHANNELS, TIMES, VIEWS]

    def make_random_record():
        return ",".join(
            rng.choice(rng.choice(value_pools)) for _ in range(rng.randrange(8))
        )

    files = {
        n: [header, *(make_random_record() for _ in range(60)), header]
        for n, header in enumerate(headers)
    }
    return _shuffled_line_rows(rng, files)


def _snapshots(rng):
    def make_random_snapshot(snapshot_id):
        captured = rng.randrange(-6, 10) * 12 + rng.choice([0, 0, 24 * 31, 24 * 92])
        return make_snapshot(
            snapshot_id,
            captured,
            captured + rng.choice([-1, 1, 1, 1, 48, 48.01, 900]),
            market=rng.choice(["XA", "XA", "XB", "XC", "xa", "", "UNKNOWN", None]),
            video_id=rng.choice(
                ["hot"] * 20 + [f"v{n}" for n in range(40)] + ["", " v1", None]
            ),
            title=rng.choice(["One", "One", " One\t", "one", "", None]),
            channel_title=rng.choice([*CHANNELS, None]),
            category_id=rng.choice([1, 2, 3, 4, 5, 99, None]),
            publish_time=rng.choice([*TIMES, None]),
            tags=rng.choice(
                ['"a"|" A "|"b|c"', '"Été" | ÉTÉ||', "[None]", "x\xa0|x", "", None]
            ),
            views=rng.choice(
                [0, 5, 5, 99_999, 100_000, 2_000_000, 10**7, 10**15, -1, None]
            ),
            **{
                name: rng.choice([0, 3, 80, -1, None]) for name in ("likes", "dislikes")
            },
        )

    rows = [
        make_random_snapshot(snapshot_id)
        for snapshot_id in rng.sample(range(-50, 9000), 500)
    ]
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    for snapshot_id, timestamp in enumerate(
        [epoch, epoch - timedelta(microseconds=1)], 9000
    ):
        rows.append(
            make_snapshot(snapshot_id, captured_at=timestamp, received_at=timestamp)
        )
    rows.append(
        make_snapshot(9002, captured=24 * 4000, received=-70, market="zero", views=0)
    )
    rename_chain = [f"Name {n}" for n in rng.sample(range(9), 9)]
    for n, titles in enumerate(zip(rename_chain, rename_chain[1:])):
        for offset, title in enumerate(titles):
            rows.append(
                make_snapshot(
                    9100 + 2 * n + offset, video_id=f"moved{n}", channel_title=title
                )
            )
    rows += rng.sample(rows, 40) + rows[:1] * 60
    return rng.sample(rows, len(rows))
