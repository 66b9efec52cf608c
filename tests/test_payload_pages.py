"""Payload pages read back as sheet rows, and their comparison with the unpacked rows."""

import pyarrow as pa

from tradebook import jobs
from tradebook.operators import reconcile
from tradebook.sources import payload_pages

PAGE = "file_name string, first_row long, body string"


def test_page_rows_keep_the_written_text():
    body = '{ "values" :[["a", "", null, 123.0, 12345678.9, 1e3, -0, true],\n[], ["\\u00e9 \\ud800"]], "range": "x"}'
    assert payload_pages.page_rows(body) == [["a", "", None, "123.0", "12345678.9", "1e3", "-0", "true"], [], ["é ?"]]


def test_pages_that_cannot_be_read():
    assert payload_pages.page_rows('{"range": "x"}') == []
    for body in (None, "", "[]", '{"values": [["a"', '{"values": [["a"]]} more', '{"values": ["a"]}', '{"values": null}',
                 '{"values": [[NaN]]}', "[" * 100_000):
        assert payload_pages.page_rows(body) is None, body


def test_more_page_text_takes_more_tasks_not_larger_ones(spark, monkeypatch):
    text = '{"values": [["%s"]]}' % ("x" * 1000)
    pages = spark.createDataFrame([("f", i, text) for i in range(40)] + [("f", 40, "")], PAGE)
    monkeypatch.setattr(payload_pages, "TASK_BYTES", 5000)
    parsed = payload_pages.parsed_pages(pages)
    assert parsed.rdd.getNumPartitions() == 9 and parsed.where("rows IS NOT NULL").count() == 40
    monkeypatch.setattr(payload_pages, "PARSED_BYTES", 100)
    bodies = pa.array(["x" * 60, None, "x" * 60, "", "x" * 500, "x" * 10])
    assert list(payload_pages.runs_of_pages(bodies)) == [(0, 2), (2, 2), (4, 2)]


def test_scan_and_reconciliation(spark):
    """Export 1 and its repeat 2 name one file; 3 has a damaged page; 4 has no file."""
    pages = spark.createDataFrame([
        ("f", 0, '{"values": [["id"], ["1"], [2]]}'), ("f", 0, '{"values": [["id"], ["1"], [2]]}'), ("f", 3, '{"values": [[]]}'),
        ("g", 0, '{"values": [["id"], ["9"'), ("g", 2, "{}"), ("unlisted", 1, '{"values": [["7"]]}')], PAGE)
    exports = spark.createDataFrame([(1, "f"), (2, "f"), (3, "g"), (4, "h")], "export_id long, file_name string")
    rows = spark.createDataFrame([
        (1, 0, ["id"]), (1, 1, ["1"]), (1, 1, ["1"]), (1, 2, ["2.0"]), (1, 3, []), (3, 1, ["9"]), (4, 1, [None])],
        "export_id long, row_index int, cells array<string>")
    parsed = payload_pages.parsed_pages(pages)
    scanned = payload_pages.page_sheet_rows(parsed, exports).collect()
    assert sorted(map(tuple, scanned)) == [(e, *row) for e in (1, 2) for row in ((1, ["1"]), (2, ["2"]), (3, []))]
    assert [tuple(r) for r in payload_pages.unreadable_pages(parsed).collect()] == [("g", 0)]
    found = reconcile.payload_reconciliation(parsed, exports, rows).orderBy("export_id").collect()
    assert [tuple(r) for r in found] == [(1, 2, 0, 2, 1, 1), (2, 2, 0, 0, 3, 0), (3, 2, 1, 0, 0, 1), (4, 0, 0, 0, 0, 1)]


def test_reconciliation_accounts_for_every_data_row(spark, odd):
    found = {r["export_id"]: r["rows_matched"] + r["rows_only_in_journal"] for r in jobs.payload_reconciliation(spark, odd).collect()}
    assert found == {r["export_id"]: r["data_rows"] for r in jobs.export_audit(spark, odd).collect()}
    assert jobs.payload_scan(spark, odd).count() > 0
