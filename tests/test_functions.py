"""Column expressions on hand-picked values, evaluated by Spark.

The SQL texts, timestamps and page texts below are made up for these tests.
"""

from __future__ import annotations

import pytest

import datetime as dt

from pyspark.sql import functions as F

from trailsync.functions.requests import page_number, page_reason
from trailsync.functions.text import clean_sql_text, replace_nul, strip_after_unlock, truncate_text
from trailsync.functions.time import parse_event_time, truncate_to_millis


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def apply(spark, values, fn, kind="string"):
    df = one_column(spark, values, kind).withColumn("i", F.monotonically_increasing_id())
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


CLEANING = [
    (None, None),
    ("", ""),
    ("ACCOUNT UNLOCK \x00", "ACCOUNT UNLOCK?"),
    ("UNLOCK TABLES", "UNLOCKTABLES"),
    ("unlock tables", "unlock tables"),
    ("UNLOCK\x00 x", "UNLOCK? x"),
    ("XUNLOCK  a UNLOCK\n\tb", "XUNLOCKa UNLOCKb"),
    ("UNLOCK\u00a0x", "UNLOCKx"),
    ("UNLOCK\ufeffx", "UNLOCKx"),
    ("UNLOCK\u3000 \u2028x", "UNLOCKx"),
    ("UNLOCK\u1680\u2000\u200a\u202f\u205fx", "UNLOCKx"),
    ("UNLOCK\u000bx", "UNLOCKx"),
    ("UNLOCK\u0085x", "UNLOCK\u0085x"),
    ("UNLOCK", "UNLOCK"),
]


def test_clean_sql_text_cases(spark):
    got = apply(spark, [i for i, _ in CLEANING], clean_sql_text)
    assert got == [o for _, o in CLEANING]


def test_cleaning_is_idempotent(spark):
    once = apply(spark, [i for i, _ in CLEANING], clean_sql_text)
    twice = apply(spark, once, clean_sql_text)
    assert once == twice


def test_replace_nul_keeps_length(spark):
    values = ["a\x00b\x00", None, "é\x00漢😀"]
    assert apply(spark, values, replace_nul) == ["a?b?", None, "é?漢😀"]


def test_strip_leaves_nul(spark):
    assert apply(spark, ["UNLOCK\x00 x"], strip_after_unlock) == ["UNLOCK\x00 x"]


def test_truncate_counts_code_points(spark):
    long_text = "é😀" * 2500  # 5,000 code points, multi-byte in UTF-8
    got = apply(spark, [long_text, "short", None], truncate_text)
    assert got[0] == long_text[:4000] and len(got[0]) == 4000
    assert got[1:] == ["short", None]


PARSING = [
    ("6/30/2023 11:08:59.961342 PM", dt.datetime(2023, 6, 30, 23, 8, 59, 961342)),
    ("2023-06-30 23:08:59.961342", dt.datetime(2023, 6, 30, 23, 8, 59, 961342)),
    ("2026-03-05 14:02:11.9", dt.datetime(2026, 3, 5, 14, 2, 11, 900000)),
    ("2026-03-05 14:02:11", dt.datetime(2026, 3, 5, 14, 2, 11)),
    ("  2026-3-5 4:2:1.000128 ", dt.datetime(2026, 3, 5, 4, 2, 1, 128)),
    ("3/5/2026 12:00:00 AM", dt.datetime(2026, 3, 5, 0, 0, 0)),
    ("3/5/2026 12:30:00 pm", dt.datetime(2026, 3, 5, 12, 30, 0)),
    ("3/5/2026 2:02:11.123456 Pm", dt.datetime(2026, 3, 5, 14, 2, 11, 123456)),
    ("2026-03-05T14:02:11", None),
    ("2026-03-05 14:02:11Z", None),
    ("2026-03-05 14:02:11.1234567", None),
    ("2026-02-30 10:00:00", None),
    ("2026-03-05 24:00:00", None),
    ("2026-03-05 10:60:00", None),
    ("2026-03-05 10:00:60", None),
    ("13/45/2026 10:00:00.1 PM", None),
    ("3/5/2026 0:10:00 AM", None),
    ("3/5/2026 13:10:00 PM", None),
    ("3/5/2026 1:10:00PM", None),
    ("\t2026-03-05 14:02:11", None),
    ("2026-03-05  14:02:11", None),
    ("", None),
    (None, None),
    ("2026-03-05 14:02:1٣", None),
]


def test_parse_event_time_cases(spark):
    got = apply(spark, [i for i, _ in PARSING], parse_event_time)
    assert got == [o for _, o in PARSING]


def test_truncate_to_millis_ignores_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        values = [dt.datetime(2026, 3, 8, 2, 30, 0, 123456), dt.datetime(1969, 12, 31, 23, 59, 59, 999999), None]
        got = apply(spark, values, truncate_to_millis, kind="timestamp_ntz")
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [dt.datetime(2026, 3, 8, 2, 30, 0, 123000), dt.datetime(1969, 12, 31, 23, 59, 59, 999000), None]


PAGES = [
    (None, None, 1),
    ("", None, 1),
    ("1", None, 1),
    ("07", None, 7),
    ("+2", None, 2),
    ("2147483647", None, 2147483647),
    ("0", "below_one", None),
    ("-1", "below_one", None),
    ("-0", "below_one", None),
    ("000", "below_one", None),
    ("2147483648", "too_large", None),
    ("99999999999", "too_large", None),
    ("0000000000012", None, 12),
    (" 3", "not_integer", None),
    ("3 ", "not_integer", None),
    ("abc", "not_integer", None),
    ("2.5", "not_integer", None),
    ("1e2", "not_integer", None),
    ("٣", "not_integer", None),
    ("+", "not_integer", None),
    ("--1", "not_integer", None),
]


def test_page_validation(spark):
    texts = [p for p, _, _ in PAGES]
    assert apply(spark, texts, page_reason) == [r for _, r, _ in PAGES]
    assert apply(spark, texts, page_number) == [n for _, _, n in PAGES]


def test_literals_and_bounds_ignore_session_zone(spark):
    from audit_tables import tables_dir
    from trailsync.functions.time import ntz_literal
    from trailsync.plans import replication

    value = dt.datetime(2026, 3, 10, 0, 0, 0, 123456)
    folder = tables_dir("sf0.001")
    previous = spark.conf.get("spark.sql.session.timeZone")
    counts = []
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert spark.range(1).select(ntz_literal(value)).first()[0] == value
            counts.append(replication.incremental_sync_by_timestamp(spark, folder).count())
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert len(set(counts)) == 1


def python_parse(text):
    """A plain parser with the same rules, to check the Spark expression against."""
    import re

    if text is None:
        return None
    s = text.strip(" ")
    iso = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(?:\.([0-9]{1,6}))?", s)
    us = re.fullmatch(
        r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(?:\.([0-9]{1,6}))? ([AaPp][Mm])", s
    )
    if iso:
        y, mo, d, h, mi, sec, frac = iso.groups()
        hour = int(h)
        if hour > 23:
            return None
    elif us:
        mo, d, y, h, mi, sec, frac, half = us.groups()
        if not 1 <= int(h) <= 12:
            return None
        hour = int(h) % 12 + (12 if half.upper() == "PM" else 0)
    else:
        return None
    if int(mi) > 59 or int(sec) > 59:
        return None
    try:
        return dt.datetime(int(y), int(mo), int(d), hour, int(mi), int(sec), int((frac or "").ljust(6, "0") or 0))
    except ValueError:
        return None


def random_time_text(rng):
    def pick(low, high, wild_low, wild_high):
        return str(rng.randint(low, high) if rng.random() < 0.9 else rng.randint(wild_low, wild_high))

    y = rng.choice(["2026", "2026", "2024", "1999", "0001", "26"])
    mo, d = pick(1, 12, 0, 13), pick(1, 28, 29, 32)
    h, mi, s = pick(1, 12, 0, 25), pick(0, 59, 60, 61), pick(0, 59, 60, 61)
    if rng.random() < 0.5:
        mo, d, h, mi, s = (v.zfill(2) if rng.random() < 0.5 else v for v in (mo, d, h, mi, s))
    frac = rng.choice(["", "", ".9", ".123456", ".000128", ".1234567", "."])
    if rng.random() < 0.5:
        text = f"{y}-{mo}-{d}{rng.choice([' ', ' ', ' ', 'T', '  '])}{h}:{mi}:{s}{frac}{rng.choice(['', '', '', 'Z'])}"
    else:
        text = f"{mo}/{d}/{y} {h}:{mi}:{s}{frac}{rng.choice([' AM', ' pm', ' Pm', ' PM', 'PM', ' XM', ''])}"
    pad = rng.choice(["", "", " ", "  ", "\t"])
    return pad + text + rng.choice(["", " "])


def test_parse_event_time_equals_a_plain_parser(spark):
    import random

    rng = random.Random(7)
    texts = [random_time_text(rng) for _ in range(600)] + [None, "", "2026-03-05 14:02:1٣"]
    got = apply(spark, texts, parse_event_time)
    expected = [python_parse(t) for t in texts]
    mismatches = [(t, g, e) for t, g, e in zip(texts, got, expected) if g != e]
    assert not mismatches, mismatches[:5]
    assert sum(e is not None for e in expected) > 100


def python_page_reason(text):
    import re

    if text is None or text == "":
        return None
    m = re.fullmatch(r"([+-]?)([0-9]+)", text, flags=re.ASCII)
    if not m:
        return "not_integer"
    value = int(m.group(2)) * (-1 if m.group(1) == "-" else 1)
    if value < 1:
        return "below_one"
    if value > 2_147_483_647:
        return "too_large"
    return None


def python_clean(text):
    import re

    if text is None:
        return None
    spaces = "\t\n\x0b\x0c\r \u00a0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000\ufeff"
    return re.sub("UNLOCK[" + re.escape(spaces) + "]+", "UNLOCK", text.replace("\x00", "?"))


def test_page_reason_and_cleaning_equal_plain_versions(spark):
    import random

    rng = random.Random(11)
    pieces = ["0", "7", "00", "+", "-", " ", "9", "2147483647", "2147483648", "1e2", ".", "٣", "a"]
    pages = ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 4))) for _ in range(400)] + [None, ""]
    assert apply(spark, pages, page_reason) == [python_page_reason(p) for p in pages]

    bits = ["UNLOCK", "unlock", "X", " ", "\t", "\x00", "\u00a0", "\u3000", "\ufeff", "\u0085", "\u2009", "é", "\n", "LOCK"]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randint(0, 8))) for _ in range(400)] + [None]
    assert apply(spark, texts, clean_sql_text) == [python_clean(t) for t in texts]


@pytest.mark.parametrize("end", ["\n", "\r", "\u2028", "\u0085"])
def test_text_after_a_line_break_is_no_part_of_a_value(spark, end):
    from trailsync.functions.requests import page_reason
    from trailsync.functions.time import parse_event_time

    rows = spark.createDataFrame([("7" + end, "2026-03-05 14:02:11" + end, "3/5/2026 2:02:11 PM" + end)], "p string, a string, b string")
    got = rows.select(page_reason("p"), parse_event_time("a"), parse_event_time("b")).first()
    assert tuple(got) == ("not_integer", None, None)


def test_sigma_has_one_lower_case_letter(spark):
    from trailsync.plans.replica import distinct_values

    users = spark.createDataFrame([("ΟΔΟΣ",), ("οδοσ",)], "os_username string")
    assert [r[0] for r in distinct_values(users, "os_username", ignore_case=True).collect()] == ["οδοσ"]
