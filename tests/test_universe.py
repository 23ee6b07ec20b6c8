"""Tests for symbol masters, instrument universes and storage names. Malformed master files are synthetic."""

from datetime import date

from tapehouse.operators import universe
from tapehouse.sources import downloads
from tests.support import MARKET_OPEN, assert_rows_equal, frame, masters, collect_tuples


def make_masters_df(spark, *bodies, segment="CM"):
    return frame(
        spark,
        "symbol_masters",
        [(file_id, segment, MARKET_OPEN, body) for file_id, body in enumerate(bodies)],
    )


def test_repairs_malformed_masters_and_reports_unreadable_files(spark):
    readable = [
        '{"A":{}}',
        '"A":1,',
        '{"A":1,"A":2}',
        '"A":{},',
        '  {"A":{"B":1},\r\n',
        '{"\\u0041":null',
    ]
    without_keys = ["", "{}"]
    unreadable = [
        None,
        '{"A":{},}',
        '{"A":1,"B":{"x',
        "<html></html>",
        '{"A":1}{"B":2}',
    ]
    masters_df = make_masters_df(spark, *readable, *without_keys, *unreadable)
    assert_rows_equal(
        universe.scan_masters(masters_df),
        [(file_id, "CM", 0, "A") for file_id in range(len(readable))],
    )
    assert_rows_equal(
        universe.unreadable_masters(masters_df).select("file_id"),
        [(file_id,) for file_id in range(8, 13)],
    )


def test_classifies_instruments_and_assigns_processing_order(spark, either_slicing):
    cash_df = make_masters_df(
        spark,
        '{"B-EQ":1,"Z-INDEX":1,"A-EQ":1,"c-eq":1,"D-EQ ":1,"XFUT":1}',
        '{"0-EQ":1,"B-EQ":1,"Y-INDEX":1}',
    )
    derivatives_df = make_masters_df(
        spark, '{"NSE:ZPE":1,"QFUT":1,"NSE:ACE":1,"BSE:ACE":1,"E-EQ":1}', segment="FO"
    )
    listed_df = universe.listed(cash_df.union(derivatives_df))
    expected = [
        ("B-EQ", "equity", 1, None),
        ("A-EQ", "equity", 2, None),
        ("0-EQ", "equity", 3, None),
        ("Z-INDEX", "index", 1, 1),
        ("Y-INDEX", "index", 2, 2),
        ("QFUT", "future", 1, 3),
        ("NSE:ACE", "option", 1, None),
        ("NSE:ZPE", "option", 2, None),
    ]
    assert_rows_equal(universe.assign_processing_order(listed_df), expected)
    first_per_kind = collect_tuples(
        universe.first_n_per_kind(listed_df, 1), "symbol", "side"
    )
    assert_rows_equal(
        first_per_kind,
        [("B-EQ", None), ("Z-INDEX", None), ("QFUT", None), ("NSE:ACE", "CE")],
    )


def test_coverage_counts_include_every_instrument_kind(spark):
    stores = {
        "stored": frame(spark, "symbol STRING", [("A-EQ",), ("A-EQ",), ("GONE-EQ",)])
    }
    counts_df = universe.count_coverage(
        universe.listed(masters(spark, ["A-EQ", "B-EQ"])), stores
    )
    assert_rows_equal(
        counts_df,
        [
            ("equity", 2, 1, 1),
            ("all", 2, 1, 1),
            *((kind, 0, 0, 0) for kind in ("index", "future", "option")),
        ],
    )


def test_parses_option_tickers(spark):
    unparsed = (False, None, None, None, None)
    expected = {
        "NSE:ALPHA2522028650CE": (
            True,
            "ALPHA",
            "25220",
            date(2025, 2, 20),
            28650,
            "CE",
            "ALPHA",
            "25220",
            "28650",
        ),
        "NSE:M&M25FEB3000.5PE": (
            True,
            "M&M",
            "25FEB",
            date(2025, 2, 27),
            3000.5,
            "PE",
            "MM",
            "FEB30",
            "00.5",
        ),
        "NSE:NEXT502522060000CE": (
            True,
            "NEXT50",
            "25220",
            date(2025, 2, 20),
            60000,
            "CE",
            "NEXT",
            "02522",
            "060000",
        ),
        "NSE:A25JUL5CE": (
            True,
            "A",
            "25JUL",
            date(2025, 7, 31),
            5,
            "CE",
            "AJU",
            "L5CE",
            "",
        ),
        "NSE:A25D315PE": (
            True,
            "A",
            "25D31",
            date(2025, 12, 31),
            5,
            "PE",
            "AD",
            "15PE",
            "",
        ),
        "NSE:A252305CE": (True, "A", "25230", None, 5, "CE", "A", "05CE", ""),
        "NSE:A25FEB05CE": (*unparsed, "CE", "AFE", "B05CE", ""),
        "NSE:FINANCE": (*unparsed, "CE", "FINAN", "CE", ""),
    }
    options_df = frame(spark, "symbol STRING", [(symbol,) for symbol in expected])
    assert_rows_equal(
        universe.parse_option_tickers(options_df),
        [(symbol, *parts) for symbol, parts in expected.items()],
    )


def test_derives_storage_names_and_flags_collisions(spark):
    long_name = "L" * 63
    expected = [
        ("NSE:M&M-EQ", "NSE_M&M-EQ", "NSE_M_M_EQ", "NSE_M_M_EQ", False, True, True),
        ("NSE:m-m-EQ", "NSE_m-m-EQ", "NSE_M_M_EQ", "NSE_m_m_EQ", False, True, True),
        ("3abc-EQ", "3abc-EQ", "sym_3ABC_EQ", "symbol_3abc_EQ", False, False, False),
        ("é:x", "é_x", "__X", "é_x", True, True, True),
        ("é_x", "é_x", "__X", "é_x", True, True, True),
        (
            f"{long_name}1",
            f"{long_name}1",
            long_name,
            f"{long_name}1",
            False,
            True,
            False,
        ),
        (
            f"{long_name}2",
            f"{long_name}2",
            long_name,
            f"{long_name}2",
            False,
            True,
            False,
        ),
    ]
    symbols_df = frame(
        spark, "symbol STRING", [(row[0],) for row in expected] + [("3abc-EQ",), ("",)]
    )
    assert_rows_equal(universe.storage_names(symbols_df), expected)


def test_reads_downloaded_files_as_input_tables(spark, tmp_path):
    (tmp_path / "cash.json").write_text('"A-EQ": {},\n"B-EQ": {},\n')
    (tmp_path / "errors.csv").write_text(
        'Code,Message,Description\n-5,"Said ""no""","Two\nlines"\n,,\n'
    )
    (tmp_path / "client.log").write_text("first\nsecond\n")
    cash_df = downloads.read_master_files(spark, str(tmp_path / "cash.json"), "CM")
    assert_rows_equal(universe.listed(cash_df).select("symbol"), [("A-EQ",), ("B-EQ",)])
    catalog_df = downloads.read_error_catalog(spark, str(tmp_path / "errors.csv"))
    assert_rows_equal(catalog_df, [(-5, 'Said "no"', "Two\nlines"), (None, None, None)])
    assert_rows_equal(
        downloads.read_client_log(spark, str(tmp_path / "client.log")),
        [(0, "first"), (1, "second")],
    )
