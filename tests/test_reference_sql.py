"""Every job with reference SQL returns what the SQL returns, on small and odd tables."""

import json

import pytest

from ripple.plans import  crawl
from tests.compare import duckdb_rows


@pytest.mark.parametrize("tables", ["sf_small", "odd"])
def test_page_items_equal_in_value(spark, request, tables):
    folder = request.getfixturevalue(tables)
    got = sorted((r.kind, r.requestKey, r.pageNo, r.pos, json.dumps(json.loads(r.item), sort_keys=True))
                 for r in crawl.page_items(spark, folder).collect())
    _, rows = duckdb_rows(folder, crawl.PAGE_ITEMS_VALUES_SQL)
    want = sorted((k, rk, p, pos, json.dumps(json.loads(item), sort_keys=True)) for k, rk, p, pos, item in rows)
    assert got == want
