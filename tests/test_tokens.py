import pytest
from pyspark.sql import functions as F

from tessera.functions.entities import decode_entities
from tessera.functions.tokens import post_tokens

CASES = [
    ("RT @Ann: Go #Team42!", ["rt", "@ann", ":", "go", "#team42", "!"]),
    ("See http://x.io/AbC :D", ["see", "http://x.io/AbC", ":d"]),
    ("call 555-123-4567", ["call", "555-123-4567"]),
    ("don't pay 3.50...", ["don't", "pay", "3.50", "..."]),
    ("abc123 ab123 #a 8pm", ["abc", "123", "ab123", "#", "a", "8p", "m"]),
    ("a &amp; b", ["a", "&", "amp", ";", "b"]),
    ("a &amp; b &copy;", ["a", "and", "b", "©"]),
    ("wait…", ["wait", "…"]),
    ("<b>Bold</b> @x_1 ##tag's-x :-) (:", ["<b>", "bold", "</b>", "@x_1", "##tag's-x", ":-)", "(:"]),
    ("+1 (555) 123 4567 . . . x", ["+1 (555) 123 4567", ". . .", "x"]),
    ("Café NAÏVE 12:30 -5,2+", ["caf", "é", "naïve", "12:30", "-5,2+"]),
    ("", []),
]


@pytest.mark.parametrize("text,tokens", CASES)
def test_tokens(spark, text, tokens):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(post_tokens(decode_entities(F.col("t"))).alias("x")).collect()[0].x == tokens


def test_a_very_long_run_of_dots_is_one_token(spark):
    df = spark.range(1).select(F.concat(F.repeat(F.lit(". ."), 100_000), F.lit(" end")).alias("t"))
    tokens = df.select(post_tokens(F.col("t")).alias("x")).first().x
    assert [len(t) for t in tokens] == [300_000, 3]


def _decode(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    return df.select(decode_entities(F.col("t")).alias("x")).collect()[0].x


def test_entity_two_pass_rule(spark):
    assert _decode(spark, "a &amp; b") == "a &amp; b"
    assert _decode(spark, "a &amp; b &copy;") == "a  and  b ©"
    assert _decode(spark, "x &#39; y") == "x ' y"
    assert _decode(spark, "&#x27; &#0000065; &#1114112; &#55296;") == "&#x27; A &#1114112; &#55296;"
    assert _decode(spark, "&foo; &amp;") == "&foo;  and "
    assert _decode(spark, "&#38;copy; z") == "© z"
    assert _decode(spark, "no refs") == "no refs"
    assert _decode(spark, "&hellip;&#8230;") == "……"


def test_null_text_stays_null(spark):
    df = spark.createDataFrame([(None,)], "t string")
    assert df.select(post_tokens(decode_entities(F.col("t"))).alias("x")).collect()[0].x is None


def test_open_brackets_are_tokens_of_their_own(spark):
    import time

    from tessera.functions import tokens as K

    texts = ["a <b c> <d :< <", "<< x", "http://a.b/<c <e", "<a> >:) 8<", "<" * 50 + ">" + "<" * 50, " < a", ":)< b", "<"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    plain = df.select(F.regexp_extract_all("t", F.lit(K.TOKEN_PATTERN), 0).alias("k")).collect()
    assert [r.k for r in df.select(K.tokenize(F.col("t")).alias("k")).collect()] == [r.k for r in plain]
    took = []
    for mark in ".", "<":
        long = spark.createDataFrame([(mark + " x" + mark * 100_000,)], "t string")
        start = time.time()
        assert long.select(F.size(K.tokenize(F.col("t"))).alias("n")).first().n > 0
        took.append(time.time() - start)
    assert took[1] < 5 * took[0] + 3
