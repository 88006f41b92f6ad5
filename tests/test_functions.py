import math

from pyspark.sql import functions as F

from factorgrid.functions.numeric import clip_values, guarded_divide, nan_to_null
from factorgrid.functions.payload import embedded_payload, has_only_text_values, is_record_array, read_records
from factorgrid.functions.text import extract_tag_text, format_statement_url, strip_characters

INF = float("inf")


def test_guarded_divide_follows_float_rules(spark):
    df = spark.createDataFrame(
        [(120.0, 100.0), (0.0, 100.0), (5.0, 0.0), (-5.0, 0.0), (0.0, 0.0), (None, 1.0), (INF, INF)],
        "n double, d double")
    got = [r[0] for r in df.select(guarded_divide("n", "d")).collect()]
    assert got[:4] == [1.2, 0.0, INF, -INF]
    assert got[4:] == [None, None, None]


def test_nan_becomes_null(spark):
    df = spark.createDataFrame([(float("nan"),), (None,), (1.5,)], "v double")
    assert [r[0] for r in df.select(nan_to_null("v")).collect()] == [None, None, 1.5]


def test_clip_keeps_null_and_caps_infinity(spark):
    df = spark.createDataFrame([(-1.0,), (0.1,), (INF,), (None,), (0.32,), (-0.2,)], "v double")
    got = [r[0] for r in df.select(clip_values("v", -0.20, 0.32)).collect()]
    assert got == [-0.2, 0.1, 0.32, None, 0.32, -0.2]


def test_extract_tag_text(spark):
    df = spark.createDataFrame([("<a>Revenue</a>",), ("Revenue",), ("<b><a>X</a></b>",), (None,),
                                ("<a href='/x'>SG&amp;A Expenses</a>",)], "v string")
    got = [r[0] for r in df.select(extract_tag_text("v")).collect()]
    assert got == ["Revenue", None, "", None, "SG&amp;A Expenses"]


def test_strip_and_url(spark):
    df = spark.createDataFrame([("[o'neil] \"co\"",)], "v string")
    assert df.select(strip_characters("v", "[]'\"")).first()[0] == "oneil co"
    url = df.select(format_statement_url("https://h/x/", F.lit("AB"), F.lit("a-b"))).first()[0]
    assert url == "https://h/x/AB/a-b/income-statement?freq=Q"


def test_payload_takes_last_declaration_and_drops_semicolons(spark):
    # Made-up page markup for the test.
    page = ('<script>var a = 1; var originalData = [];\nvar originalData = '
            '[{"field_name": "<a>N&nbsp;I</a>", "2020-06-30": "1"}];\nvar b = 2;</script>')
    df = spark.createDataFrame([(page,), ("no data here",), ("x originalData = [1] tail",)], "html string")
    got = [r[0] for r in df.select(embedded_payload("html")).collect()]
    assert got[0] == ' [{"field_name": "<a>N&nbspI</a>", "2020-06-30": "1"}]\n'
    assert got[1] is None
    assert got[2] == " [1] tail"


def test_payload_rule_is_strict(spark):
    # Payloads made up for the test: (text, an array of objects, text values only).
    cases = [
        ('[{"a": "1"}]', True, True), (" [] \n", True, True), ('[{"a": "1"}] junk', False, None),
        ('[{"a": "1"}], [{"a": "1"}]', False, None), ('[{"a": "1"', False, None), ('{"a": "1"}', False, None),
        ("[1, 2]", False, None), ('[{"a": NaN}]', False, None), ("[{'a': '1'}]", False, None), (None, False, None),
        ('[{"a": Infinity}]', False, None), ("", False, None), ('[{"a": "1"}, [], {"b": "2"}]', False, None),
        ('[{"a": "1"}, null]', False, None), ('[{"a": 1}]', True, False), ('[{"a": null}]', True, False),
        ('[{"a": "x: 5 \\" : 6"}]', True, True), ('[{"a": "1", "b": {"c": "2"}}]', True, False),
        ('[{"a": "1", "a": "2"}]', True, True), ('[{"a": "1"}]]', False, None),
    ]
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "i int, p string")
    got = df.select("i", is_record_array(F.col("p")), has_only_text_values(F.col("p"))).collect()
    for i, array, text in got:
        assert array == cases[i][1], cases[i]
        assert cases[i][2] in (None, text), cases[i]


def test_last_value_of_a_repeated_key_counts(spark):
    df = spark.createDataFrame([('[{"a": "1", "b": "x", "a": "2"}, {"a": null}]',)], "p string")
    assert df.select(read_records(F.col("p"))).first()[0] == [{"b": "x", "a": "2"}, {"a": None}]

def test_guarded_divide_in_expression_has_no_ansi_error(spark):
    df = spark.createDataFrame([(1.0, 0.0)], "n double, d double")
    assert math.isinf(df.select(guarded_divide(F.col("n") * 2, F.col("d"))).first()[0])
