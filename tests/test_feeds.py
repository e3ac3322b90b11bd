"""Feed CSV parsing: raw lines, CSV files and schema inference."""

from __future__ import annotations

import datetime
import os

import pytest

from campaignstar.sources import feeds


def _lines(spark, prefix, texts):
    rows = [(f"{prefix}2025-01-06/f.csv", i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "file_name string, line_number long, line string")


def test_event_lines_parse_with_bad_fields_kept(spark):
    header = "campaign_id,course_campaign_name,user_id,user_name,campaign_date,digital_marketing_team," \
             "event_status,event_type,marketing_product,user_response_time"
    # Made-up feed lines, several deliberately broken (bad numbers, dates, short and long lines).
    lines = _lines(spark, "inbound/events/", [
        header,
        '5000000001,"email, x",7,"Ann ""A""",2025-03-04,org_a_x,1,open,p,12\r',
        "5,c,N/A,Bob,03/04/2025,t,abc,sent,p,12.5",
        "",
        "6,c,8,Cy,2025-02-30,t,1,click",
        "7,c,9,Di,2025-03-04,t,0,open,p,5,extra",
    ])
    got = {r.line_number: r for r in feeds.event_feed_ingest(lines).collect()}
    assert sorted(got) == [2, 3, 5, 6]
    r = got[2]
    assert (r.campaign_id, r.course_campaign_name, r.user_name, r.user_response_time) == \
        (5000000001, "email, x", 'Ann "A"', 12)
    assert (got[3].user_id, got[3].campaign_date, got[3].event_status, got[3].user_response_time) == \
        (None, None, None, None)
    assert (got[5].campaign_date, got[5].marketing_product, got[5].user_response_time) == (None, None, None)
    assert got[6].user_response_time == 5


def test_user_lines_keep_case_and_blanks(spark):
    # A made-up user line with blanks kept and a non-numeric activity value.
    lines = _lines(spark, "inbound/users/", [
        "user_id,user_name,user_email,user_country,user_state,user_timezone,user_last_activity,user_device_type",
        "4000000000, Ann ,A@X.ORG,United States,New York,America/New_York,recent, mobile ",
    ])
    r = feeds.user_feed_ingest(lines).first()
    assert (r.user_id, r.user_name, r.user_last_activity, r.user_device_type) == (4000000000, " Ann ", None, " mobile ")


def test_csv_files_large_ids_and_inference(spark, scratch):
    # A made-up event file whose status field is deliberately not a number.
    path = os.path.join(scratch, "events.csv")
    with open(path, "w") as f:
        f.write("campaign_id,course_campaign_name,user_id,user_name,campaign_date,digital_marketing_team,"
                "event_status,event_type,marketing_product,user_response_time\n")
        f.write("5000000001,c,7,Ann,2025-03-04,t,abc,open,p,12\n")
    r = feeds.read_campaign_events(spark, path).first()
    assert (r.campaign_id, r.event_status, r.campaign_date) == (5000000001, None, datetime.date(2025, 3, 4))
    inferred = dict(feeds.read_csv(spark, path, infer_schema=True).dtypes)
    plain = dict(feeds.read_csv(spark, path, infer_schema=False).dtypes)
    assert inferred["campaign_id"] == "bigint" and plain["campaign_id"] == "string"


def test_line_inference(spark):
    lines = _lines(spark, "inbound/users/", ["a,b,c,d", "1,x,2025-01-02,5000000000", "2,,2025-01-03,3"])
    body = feeds.data_lines(lines, "inbound/users/")
    schema = feeds.infer_line_schema(body, ["a", "b", "c", "d"])
    assert [f.dataType.simpleString() for f in schema.fields] == ["int", "string", "date", "bigint"]


def _brute_force(lines, prefix, columns):
    """Parse raw feed lines one by one with Python's csv module."""
    import csv
    import re

    def cast(text, kind):
        if text is None or text == "":
            return None
        if kind == "string":
            return text
        if kind == "date":
            if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
                return None
            try:
                return datetime.date.fromisoformat(text)
            except ValueError:
                return None
        try:
            value = int(text.strip())
        except ValueError:
            return None
        bits = 31 if kind == "int" else 63
        return value if -(2 ** bits) <= value < 2 ** bits else None

    out = {}
    for r in lines:
        if not r.file_name.startswith(prefix) or r.line_number == 1:
            continue
        text = r.line[:-1] if r.line.endswith("\r") else r.line
        if text == "":
            continue
        fields = next(csv.reader([text]))
        fields += [None] * (len(columns) - len(fields))
        out[(r.file_name, r.line_number)] = tuple(cast(f, k) for f, (_, k) in zip(fields, columns))
    return out


@pytest.mark.parametrize("folder_name", ["sf_small", "odd"])
def test_ingest_matches_line_by_line_parse(spark, request, folder_name):
    from campaignstar.sources.tables import feed_lines

    raw = feed_lines(spark, request.getfixturevalue(folder_name))
    rows = raw.collect()
    kinds = {"LongType()": "bigint", "IntegerType()": "int", "DateType()": "date", "StringType()": "string"}
    for prefix, columns, parse in ((feeds.USER_FEED_PREFIX, feeds.USER_FEED_COLUMNS, feeds.user_feed_ingest),
                                   (feeds.EVENT_FEED_PREFIX, feeds.EVENT_FEED_COLUMNS, feeds.event_feed_ingest)):
        typed = [(n, kinds[repr(t)]) for n, t in columns]
        want = _brute_force(rows, prefix, typed)
        got = {(r.file_name, r.line_number): tuple(r[n] for n, _ in typed) for r in parse(raw).collect()}
        assert set(got) == set(want)
        # Lines ending inside an open quote have values left open; all others must agree.
        open_quote = {(r.file_name, r.line_number) for r in rows if r.line.count('"') % 2 == 1}
        assert {k: got[k] for k in want if k not in open_quote} == {k: want[k] for k in want if k not in open_quote}



@pytest.mark.parametrize("folder_name", ["sf_small", "odd"])
def test_file_health_matches_line_by_line_count(spark, request, folder_name):
    from campaignstar.sources.tables import feed_lines

    raw = feed_lines(spark, request.getfixturevalue(folder_name))
    rows = raw.collect()
    got = {r.file_name: r for r in feeds.feed_file_health(raw).collect()}
    kinds = {"LongType()": "bigint", "IntegerType()": "int", "DateType()": "date", "StringType()": "string"}
    for prefix, columns in ((feeds.USER_FEED_PREFIX, feeds.USER_FEED_COLUMNS),
                            (feeds.EVENT_FEED_PREFIX, feeds.EVENT_FEED_COLUMNS)):
        typed = [(n, kinds[repr(t)]) for n, t in columns]
        parsed = _brute_force(rows, prefix, typed)
        raw_fields = _brute_force(rows, prefix, [(n, "string") for n, _ in columns])
        for r in rows:
            if not r.file_name.startswith(prefix):
                continue
            g = got[r.file_name]
            assert g.delivery_date == datetime.date.fromisoformat(r.file_name.split("/")[2])
        files = {r.file_name for r in rows if r.file_name.startswith(prefix)}
        for name in files:
            keys = [k for k in parsed if k[0] == name]
            bad = sum(1 for k in keys if any(v is None and raw_fields[k][i] is not None
                                               for i, v in enumerate(parsed[k])))
            open_quote = sum(1 for r in rows if (r.file_name, r.line_number) in parsed
                             and r.file_name == name and r.line.count('"') % 2 == 1)
            assert (got[name].data_rows, got[name].open_quote_rows) == (len(keys), open_quote)
            if open_quote == 0:
                assert got[name].rows_with_bad_fields == bad
