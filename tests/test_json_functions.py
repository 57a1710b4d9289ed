"""JSON text helpers: empty objects, validity, encoding."""

from __future__ import annotations

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from nulled_json import load_nulled
from offerlake.functions.json import (
    count_empty_objects,
    encode_json_line,
    is_complete_json,
    null_empty_objects,
    strip_json_text,
)

EMPTY_OBJECT_CASES = [
    ("{}", "null"),
    ('{"a":{}}', '{"a":null}'),
    ('{"a":{"b":{}}}', '{"a":{"b":null}}'),
    ('{"a":[{},[],{"b":{ }}]}', '{"a":[null,[],{"b":null}]}'),
    ('{"s":"x {} \\" {}","t":"\\\\","u":{}}', '{"s":"x {} \\" {}","t":"\\\\","u":null}'),
    ('{"{}":0,"b":"","c":false,"d":null}', '{"{}":0,"b":"","c":false,"d":null}'),
    ('{"a": {\n\t}, "b": [{}, 1]}', '{"a": null, "b": [null, 1]}'),
]


def _count(value) -> int:
    if isinstance(value, dict):
        return 1 if not value else sum(_count(v) for v in value.values())
    if isinstance(value, list):
        return sum(_count(v) for v in value)
    return 0


def _one_column(spark, texts):
    return spark.createDataFrame([(t,) for t in texts], "t string")


def test_null_empty_objects_cases(spark):
    df = _one_column(spark, [c[0] for c in EMPTY_OBJECT_CASES])
    got = [r[0] for r in df.select(null_empty_objects("t")).collect()]
    assert got == [c[1] for c in EMPTY_OBJECT_CASES]


def test_null_empty_objects_is_idempotent(spark):
    df = _one_column(spark, [c[0] for c in EMPTY_OBJECT_CASES])
    once = df.select(null_empty_objects("t").alias("t"))
    twice = once.select(null_empty_objects("t").alias("t"))
    assert [r[0] for r in once.collect()] == [r[0] for r in twice.collect()]


json_values = st.recursive(
    st.none() | st.booleans() | st.integers(-10**6, 10**6) | st.text(alphabet="ab {}\"\\é\n", max_size=6),
    lambda children: st.lists(children, max_size=4)
    | st.dictionaries(st.text(alphabet="ab{}\" ", max_size=4), children, max_size=4),
    max_leaves=20,
)


@settings(max_examples=60, deadline=None)
@given(st.lists(json_values, min_size=1, max_size=20))
def test_null_empty_objects_matches_recursive_rule(spark, values):
    texts = [json.dumps(v, ensure_ascii=False, separators=(",", ":")) for v in values]
    df = _one_column(spark, texts)
    rows = df.select(null_empty_objects("t"), count_empty_objects("t")).collect()
    for value, (cleaned, n_empty) in zip(values, rows):
        assert json.loads(cleaned) == load_nulled(json.dumps(value))
        assert n_empty == _count(value)


def test_complete_json(spark):
    cases = {
        '{"a":1}': True,
        "[1, 2]": True,
        '"x"': True,
        "null": True,
        "-1.5e3": True,
        '{"a":1': False,
        '{"a":1} x': False,
        "<html>": False,
        "": False,
        "nul": False,
        '{"a":[1,2}': False,
        '{"a":1}{"b":2}': False,
        "[1][2]": False,
        '{"a":1},{"b":2}': False,
        '{"a":1}] , [{"b":2}': False,
        '{"a":1}, "w":{"b":2}': False,
        "{'a':1}": False,
        '{"a":"x\ty"}': False,
        '{"a":"it\'s \\" {} \\u00e9"}': True,
        '{"a":1,"a":2}': True,
        "01": False,
        "NaN": False,
        '{"a":1} // x': False,
    }
    df = _one_column(spark, list(cases))
    got = dict(df.select("t", is_complete_json("t")).collect())
    assert got == cases


def test_strip_json_text(spark):
    df = _one_column(spark, ['\ufeff {"a":1}\t\r\n', "  ", '\ufeff\ufeff{}'])
    got = [r[0] for r in df.select(strip_json_text("t")).collect()]
    assert got == ['{"a":1}', "", '\ufeff{}']


def test_encode_json_line_keeps_order_and_text(spark):
    texts = ['{"b":1,"a":"Ing\\u00e9nieur \\ud83d\\ude80","n":null,"s":"x\\ny"}', None, "[1.5,true]"]
    df = _one_column(spark, texts)
    got = [r[0] for r in df.select(encode_json_line("t")).collect()]
    assert got[0] == '{"b":1,"a":"Ingénieur 🚀","n":null,"s":"x\\ny"}'
    assert got[1] == "null"
    assert got[2] == "[1.5,true]"
    assert all("\n" not in line for line in got)


def test_encode_json_line_in_spark_plan(spark):
    df = spark.range(3).select(F.format_string('{"i":%d,"t":"é"}', "id").alias("t"))
    got = sorted(r[0] for r in df.select(encode_json_line("t")).collect())
    assert got == ['{"i":0,"t":"é"}', '{"i":1,"t":"é"}', '{"i":2,"t":"é"}']


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet="{}[]\",:'\\\t 01eu-.ntrfalse", max_size=12) | json_values.map(json.dumps), min_size=30, max_size=60))
def test_complete_json_agrees_with_the_python_parser(spark, texts):
    def parses(text: str) -> bool:
        try:
            json.loads(text, parse_constant=lambda name: int(name))
        except ValueError:
            return False
        return True

    texts = [t.strip(" \t") for t in texts]
    rows = _one_column(spark, texts).select("t", is_complete_json("t")).collect()
    assert [(t, ok) for t, ok in rows] == [(t, parses(t)) for t in texts]


def test_encoding_keeps_numbers_and_half_characters(spark):
    """Made-up payloads that a round trip through a JSON library would change or refuse."""
    cases = {
        '{"n": 1e400, "d": 0.1234567890123456789012345, "big": 12345678901234567890123}':
            '{"n":1e400,"d":0.1234567890123456789012345,"big":12345678901234567890123}',
        '{"s": "\\ud83d alone", "t": "a \\/ b", "u": "\\u0007\\n"}': '{"s":"\\ud83d alone","t":"a / b","u":"\\u0007\\n"}',
        ' [ "x  y" , { } ] ': '["x  y",{}]',
    }
    rows = _one_column(spark, list(cases)).select(encode_json_line("t")).collect()
    assert [r[0] for r in rows] == list(cases.values())
