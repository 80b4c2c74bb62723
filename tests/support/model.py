"""Naive pure-Python implementation of the export rules, used to verify the Spark expressions."""

import gzip
import re
from collections import Counter

TRIM_CHARS = "".join(map(chr, range(33)))


def raw_fields(line):
    """Split the line on every comma preceded by an even number of quotes."""
    split_points = [
        n
        for n, char in enumerate(line)
        if char == "," and line.count('"', 0, n) % 2 == 0
    ]
    return [
        line[start + 1 : end]
        for start, end in zip([-1, *split_points], [*split_points, len(line)])
    ]


def value(line, position):
    fields = raw_fields(line)
    return (
        fields[position].replace('"', "").strip(TRIM_CHARS)
        if position < len(fields)
        else None
    )


def normalized(line):
    normalized_fields = (
        field[:10] if n == 5 else field for n, field in enumerate(raw_fields(line))
    )
    return line if line.startswith("video_id,") else ",".join(normalized_fields)


def parse_integer(text):
    is_number = text is not None and re.fullmatch(r"[+-]?[0-9]+", text)
    return int(text) if is_number and -(2**63) <= int(text) < 2**63 else None


def report_values(line):
    """Return the channel, views and publish date of a line without normalising it."""
    channel, date = value(line, 3), value(line, 5)
    is_date = date is not None and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", date)
    return (
        "UNKNOWN" if channel is None else channel,
        parse_integer(value(line, 7)) or 0,
        date if is_date else None,
    )


def expected_reports(raw_lines):
    """Return the expected output lines of the channel report and the date report."""
    lines = [normalized(line) for line in raw_lines]
    views_by_channel = Counter()
    counts_by_date = Counter()
    for channel, views, date in (
        report_values(line) for line in lines if line != lines[0]
    ):
        views_by_channel[channel] += views
        counts_by_date[date] += 1
    del counts_by_date[None]

    def get_top_ten(totals):
        return sorted(totals.items(), key=lambda entry: (-entry[1], entry[0]))[:10]

    return (
        [f'("{channel}",{total})' for channel, total in get_top_ten(views_by_channel)],
        [f"({date}, {total})" for date, total in get_top_ten(counts_by_date)],
    )


def decode_file_lines(file_name, content):
    data = gzip.decompress(content) if file_name.endswith(".gz") else content
    lines = data.removeprefix(b"\xef\xbb\xbf").splitlines()
    return [line.decode("utf-8", "replace") for line in lines]
