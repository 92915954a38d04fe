"""Decoders of landed replies, metadata and the catalog, on replies made up for the tests."""

import datetime as dt
import json

import pytest

from tidemark.sources import catalog, metadata, payloads
from tidemark.sources.tables import CATALOG_ENTRIES, LANDED_PAYLOADS, SERIES_META

UTC = dt.timezone.utc
LANDED = dt.datetime(2026, 1, 1, tzinfo=UTC)

# Made-up provider replies in the three dialects.
FRED_BODY = json.dumps({"observations": [
    {"date": "2024-01-03", "value": "0.75"}, {"date": "2024-01-04", "value": "."},
    {"date": "2024-02-30", "value": "1"}, {"date": "2024-01-05", "value": ""},
    {"date": "2024-01-08", "value": "NaN"}, {"date": "2024-01-09", "value": "-1.5e2"},
]})
SDMX_BODY = json.dumps({
    "dataSets": [{"series": {
        "0:0": {"observations": {"0": [1.5, 0], "1": [None], "2": "2.5", "3": []}},
        "0:1": {"observations": {"0": [9]}}}}],
    "structure": {"dimensions": {"observation": [{"id": "TIME_PERIOD", "values": [
        {"id": "2024-01"}, {"id": "2024-02"}, {"id": "2024-03"}, {"id": "2024-04"}]}]}},
})
SDMX_COMPOUND = json.dumps({
    "dataSets": [{"series": {"0": {"observations": {"1:0": [4.0], "0:1": "5", "1:9": [6]}}}}],
    "structure": {"dimensions": {"observation": [
        {"id": "OTHER", "values": [{"id": "x"}, {"id": "y"}]},
        {"id": "TIME", "values": [{"id": "2019-Q2"}, {"id": "2019-W05"}]}]}},
})
SDMX_NO_TIME = json.dumps({
    "dataSets": [{"series": {"0": {"observations": {"0": [1.0]}}}}],
    "structure": {"dimensions": {"observation": [{"id": "OTHER", "values": [{"id": "2024"}]}]}},
})
IMF_BODY = json.dumps({"CompactData": {"DataSet": {"Series": [
    {"Obs": [{"@TIME_PERIOD": "2024-01", "@OBS_VALUE": 0}, {"TIME_PERIOD": "2024-02", "OBS_VALUE": "2"}]},
    {"Obs": {"@TIME_PERIOD": "2024-03", "@OBS_VALUE": "x"}}]}}})
IMF_LONE = json.dumps({"CompactData": {"DataSet": {"Series": {"Obs": {"TIME_PERIOD": "2024", "OBS_VALUE": 7}}}}})


def _payloads(spark, rows):
    full = [(i + 1, "p", src, ds, key, None, None, LANDED, status, body) for i, (src, ds, key, status, body) in enumerate(rows)]
    return spark.createDataFrame(full, LANDED_PAYLOADS)


@pytest.fixture(scope="module")
def landed(spark):
    return _payloads(spark, [
        ("FRED", "WALCL", None, 200, FRED_BODY),            # 1
        (" ecb", "FLOW", "K", 200, SDMX_BODY),               # 2
        ("BIS", "FLOW", "K", 200, SDMX_COMPOUND),            # 3
        ("ECB", "FLOW", "K", 200, SDMX_NO_TIME),             # 4
        ("IMF", "IFS", "K", 200, IMF_BODY),                  # 5
        ("imf", "IFS", "K", 200, IMF_LONE),                  # 6
        ("FRED", "WALCL", None, 200, "{}"),                  # 7
        ("FRED", "WALCL", None, 500, None),                  # 8
        ("FRED", "WALCL", None, 200, '{"observations": [{"date": "2024-01-0'),  # 9 truncated
        ("XYZ", "WALCL", None, 200, FRED_BODY),              # 10
        ("FRED", "WALCL", None, 200, "   "),                 # 11
        ("FRED", "WALCL", None, 200, "[1, 2]"),              # 12
    ])


def _day(y, m, d):
    return dt.datetime(y, m, d)


def test_decode_fred(landed):
    rows = sorted((r.payload_id, r.element, r.date, r.value) for r in payloads.decode_fred(landed).collect())
    assert rows == [(1, 0, _day(2024, 1, 3), 0.75), (1, 5, _day(2024, 1, 9), -150.0)]


def test_decode_sdmx(landed):
    rows = sorted((r.payload_id, r.body_series, r.obs_key, r.series_id, r.date, r.value) for r in payloads.decode_sdmx(landed).collect())
    assert rows == [
        (2, "0:0", "0", "FLOW.K#0:0", _day(2024, 1, 1), 1.5),
        (2, "0:0", "2", "FLOW.K#0:0", _day(2024, 3, 1), 2.5),
        (2, "0:1", "0", "FLOW.K#0:1", _day(2024, 1, 1), 9.0),
        (3, "0", "1:0", "FLOW.K#0", _day(2019, 4, 1), 4.0),
    ]


def test_decode_imf(landed):
    rows = sorted((r.payload_id, r.series_index, r.obs_index, r.series_id, r.date, r.value) for r in payloads.decode_imf(landed).collect())
    assert rows == [
        (5, 0, 0, "IFS.K#0", _day(2024, 1, 1), 0.0),
        (5, 0, 1, "IFS.K#0", _day(2024, 2, 1), 2.0),
        (6, 0, 0, "IFS.K#0", _day(2024, 1, 1), 7.0),
    ]


def test_payload_rejects(landed):
    got = {r.payload_id: r.reason for r in payloads.payload_rejects(landed).collect()}
    assert got == {4: "no_rows", 7: "no_rows", 8: "status", 9: "bad_json", 10: "unsupported_source", 11: "no_body", 12: "bad_json"}


def test_decode_all_matches_dialects(landed):
    total = payloads.decode_fred(landed).count() + payloads.decode_sdmx(landed).count() + payloads.decode_imf(landed).count()
    assert payloads.decode_all(landed).count() == total


def test_parse_periods(landed):
    got = {r.label: r.period_start for r in payloads.parse_periods(landed).collect()}
    assert got["2019-Q2"] == _day(2019, 4, 1) and got["2019-W05"] is None
    assert got["2024-04"] == _day(2024, 4, 1) and got["2024"] == _day(2024, 1, 1)
    assert "x" not in got  # labels of a non-time dimension are not periods


def test_decode_units_latest_usable(spark):
    def body(units):
        return json.dumps({"seriess": [{"units": units}]})
    t = lambda day: dt.datetime(2020, 1, day, tzinfo=UTC)
    meta = spark.createDataFrame([
        (1, "p", "A", t(1), 200, body("Millions")),
        (2, "p", "A", t(3), 200, body("Billions")),
        (3, "p", "A", t(5), 500, None),
        (4, "p", "B", t(1), 200, '{"seriess": []}'),
        (5, "p", "C", t(1), 200, '{"seriess": [{"units": "x"'),
        (6, "p", "D", t(2), 200, body(" Thousands ")),
        (7, "p", "D", t(2), 200, body("Billions")),
    ], SERIES_META)
    got = {r.series_id: (r.meta_id, r.units) for r in metadata.decode_units(meta).collect()}
    assert got == {"A": (2, "Billions"), "B": (4, None), "C": (None, None), "D": (7, "Billions")}


def test_validate_catalog(spark):
    # Made-up configuration entries covering every rejection reason.
    entries = spark.createDataFrame([
        (1, "p", "FRED", "WALCL", None, None, None, "weekly", "2020-01-15", None),
        (2, "p", " fred ", "WALCL", None, None, "mine", "weekly", " 2021 ", "2022-03"),
        (3, "p", "ecb", None, "FLOW", "KEY", None, None, None, None),
        (4, "p", "BIS", None, None, "KEY", None, None, None, None),
        (5, "p", "XYZ", "S", None, None, None, None, None, None),
        (6, "p", None, "S", None, None, None, None, None, None),
        (7, "p", "FRED", "S", None, None, None, None, "01/02/2020", None),
        (8, "p", "FRED", None, None, None, None, None, None, None),
        (9, "p", "FRED", "T", None, None, None, None, "2024-02-30", None),
    ], CATALOG_ENTRIES)
    got = {r.entry_id: r for r in catalog.validate_catalog(entries).collect()}
    assert got[1].reject_reason == "superseded"
    assert got[2].reject_reason is None and got[2].name == "mine" and got[2].source == "FRED"
    assert got[2].start_date == _day(2021, 1, 1) and got[2].end_date == _day(2022, 3, 1)
    assert got[3].reject_reason is None and got[3].series_id == "FLOW.KEY" and got[3].name == "ECB_FLOW"
    assert got[4].reject_reason == "missing_id" and got[4].series_id is None
    assert got[5].reject_reason == "unsupported_source" and got[6].reject_reason == "unsupported_source"
    assert got[7].reject_reason == "bad_date" and got[9].reject_reason == "bad_date"
    assert got[8].reject_reason == "missing_id"
    assert got[1].start_date == _day(2020, 1, 15)
