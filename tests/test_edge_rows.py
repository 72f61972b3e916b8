"""Small made-up rows for the parsing helpers and the page cut-off rule."""

from __future__ import annotations

import datetime as dt
import json

from lakelens.functions import integer_text, is_blank, parse_number, strict_date
from lakelens.plans import feed


def test_parse_number_and_dates(spark):
    cells = ["850000.0", "1.25E7", " 12 ", "", None, "NaN", "Infinity", "1.5d", "0x10", "abc",
             "-3", "1,000", ".5", "5.", "9.5E7", "1e"]
    df = spark.createDataFrame([(c,) for c in cells], "t STRING")
    got = [r[0] for r in df.select(parse_number("t")).collect()]
    assert got == [850000.0, 12500000.0, 12.0, None, None, None, None, None, None, None,
                   -3.0, None, 0.5, 5.0, 95000000.0, None]
    ints = [r[0] for r in df.select(integer_text("t")).collect()]
    assert ints[2] is True and ints[0] is False and ints[10] is True
    blanks = [r[0] for r in df.select(is_blank("t")).collect()]
    assert blanks[3] and blanks[4] and not blanks[0]
    dates = ["2023-02-30", "2023-2-3", "17/03/2023", "", None, " 2023-01-05", "2024-02-29", "20230-01-01"]
    d = spark.createDataFrame([(x,) for x in dates], "t STRING")
    assert [r[0] for r in d.select(strict_date("t")).collect()] == \
        [None, None, None, None, None, None, dt.date(2024, 2, 29), None]


def _page(results):
    return json.dumps({"page": 1, "results": results})


def _fetch(fetch_id, day, page, minute, status, body, feed_name="movie/popular"):
    return (fetch_id, feed_name, day, page, dt.datetime(2024, 1, 1, 0, minute), status, body)


def test_json_cells_null_wrong_typed_text(spark):
    from lakelens.functions import parse_json_array
    from lakelens.plans.movies import CREW_MEMBER
    # Made-up crew cells: a numeric name, an object job, a lone object, a
    # string that mentions a key, and text that does not parse.
    cells = ['[{"name": 7, "job": "Director", "id": 1}]',
             '{"name": "Ana", "job": {"x": 1}}',
             '[{"name": "says \\"name\\": 5", "job": "Writer"}]',
             '[{"name": "Bo", "job": "Director"}',
             None]
    df = spark.createDataFrame([(c,) for c in cells], "c STRING")
    got = [r[0] for r in df.select(parse_json_array("c", CREW_MEMBER)).collect()]
    assert [(e.name, e.job, e.id) for e in got[0]] == [(None, "Director", 1)]
    assert [(e.name, e.job) for e in got[1]] == [("Ana", None)]
    assert [(e.name, e.job) for e in got[2]] == [('says "name": 5', "Writer")]
    assert got[3] is None and got[4] is None
