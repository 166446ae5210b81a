"""Schemas of landed documents, merged over all of them."""

from __future__ import annotations

from fixtures import T0, landed
from surgecast.sources.inference import infer_feed_schema, inferred_schema_table


def test_schemas_merge(spark):
    docs = ['{"a": 1, "b": [{"c": null}]}', ' {"a": 1.5, "b": [{"c": null, "d": "x"}], "e": 1}', '{"e": "one", "f": []}', "7", '{"cut": ']
    rows = landed(spark, [(f"rainfall/{i}.json", T0, T0, doc) for i, doc in enumerate(docs)])
    assert infer_feed_schema(rows).simpleString() == "struct<a:double,b:array<struct<c:string,d:string>>,e:string,f:array<string>>"
    table = inferred_schema_table(spark, {"rain": rows}).collect()
    assert [(r.field, r.data_type) for r in table if r.field.startswith("b[]")] == [("b[].c", "string"), ("b[].d", "string")]


def test_no_documents(spark):
    assert infer_feed_schema(landed(spark, [("rainfall/a.json", T0, T0, "{")])).simpleString() == "struct<>"
