from __future__ import annotations

from tests.builders import parse_timestamp, day, make_dataframe
from tests.compare import collect_rows
from tillflow.functions import dates, text


def assert_maps(spark, function, expected: dict, data_type: str = "string") -> None:
    input_df = make_dataframe(
        spark, f"value {data_type}", [(value,) for value in expected]
    )
    assert dict(collect_rows(input_df.select("value", function("value")))) == expected


def test_strict_date_parses_only_valid_dates_in_exact_format(spark):
    invalid = [
        None,
        "",
        "-",
        "2023-02-29",
        "2024-1-5",
        "2024-01-05 ",
        "2024-01-05\n",
        "05/01/2024",
        "2024-01-05T00",
    ]
    assert_maps(
        spark,
        dates.strict_date,
        {"2024-02-29": day("2024-02-29"), **dict.fromkeys(invalid)},
    )


def test_strict_timestamp_parses_only_valid_timestamps_in_exact_format(spark):
    invalid = [
        f"2024-01-05{time}"
        for time in (
            "",
            " 24:00:00",
            " 10:60:00",
            " 23:59:60",
            "T10:00:00",
            " 10:00:00.5",
        )
    ]
    # These fall in the DST gaps of London and the session time zone, but are parsed without adjustment.
    valid = {
        ts: parse_timestamp(ts) for ts in ("2024-03-31 01:30:00", "2024-03-10 02:30:00")
    }
    assert_maps(spark, dates.strict_timestamp, {**valid, **dict.fromkeys(invalid)})


def test_london_time_repeats_an_hour_when_dst_ends(spark):
    utc_to_london = {
        parse_timestamp("2024-07-01 23:30"): parse_timestamp("2024-07-02 00:30"),
        parse_timestamp("2024-10-27 00:30"): parse_timestamp("2024-10-27 01:30"),
        parse_timestamp("2024-10-27 01:30"): parse_timestamp("2024-10-27 01:30"),
    }
    assert_maps(spark, dates.london_time, utc_to_london, "timestamp_ntz")


def test_utc_ntz_conversion_round_trips(spark):
    timestamps = [
        parse_timestamp("2024-03-10 02:30:00.000001"),
        parse_timestamp("1969-12-31 23:59:59.5"),
        None,
    ]
    assert_maps(
        spark,
        lambda ts: dates.to_utc_ntz(dates.from_utc_ntz(ts)),
        dict(zip(timestamps, timestamps)),
        "timestamp_ntz",
    )


def test_flags_ignore_case_but_not_whitespace(spark):
    flags = {
        "true": True,
        "TrUe": True,
        " true": False,
        "true\n": False,
        "1": False,
        "": False,
        None: False,
    }
    assert_maps(spark, lambda flag: text.equals_ignore_case(flag, "true"), flags)


def test_validates_email_addresses(spark):
    # These addresses are synthetic.
    valid = ["a@example.org", "A.b_c%d+e-f@mail-1.example.COM"]
    invalid = [
        None,
        "",
        "a@example",
        "a@example.o",
        "a@@example.org",
        "é@example.org",
        "a@example.org\n",
        "<a@b.co>",
    ]
    assert_maps(
        spark,
        text.is_valid_email,
        {**dict.fromkeys(valid, True), **dict.fromkeys(invalid, False)},
    )


def test_parses_decimal_numbers(spark):
    invalid = dict.fromkeys([None, "", "-", "n/a", "12 kg", "1,250.00", "1d", "0x10"])
    assert_maps(
        spark,
        text.decimal_number,
        {"12": 12.0, "-.5": -0.5, "+2.": 2.0, "1.5E-1": 0.15, **invalid},
    )


def test_headers_are_cleaned(spark):
    headers = {
        " Product ID\n": "Product_ID",
        "Price (GBP)": "Price_GBP",
        "Start\nDate": "StartDate",
    }
    assert_maps(spark, text.clean_header, {**headers, "{a}=b;\tc": "abc"})


def test_extracts_folder_date_from_path(spark):
    paths = {
        "/x/2024-01-01/feed/2024-01-02/a": "2024-01-02",
        "/feed/manual/2024-01-02/a": "",
        "/feed/2024-01-02": "",
    }
    assert_maps(spark, lambda path: text.extract_folder_date(path, "feed"), paths)
