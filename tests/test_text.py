import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wordtide.functions.text import has_non_separator_space, is_blank, words
from wordtide.operators.tokens import adjacent_pairs, drop_blank, exclude_line, tokenize


def java_split(s):
    """Python statement of splitting at single ASCII white-space characters, trailing empties removed."""
    if s == "":
        return [""]
    parts = re.split(r"[ \t\n\x0b\f\r]", s)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


# Made-up lines for the test, with deliberately odd white space and control characters:
# (text, tokens, kept by the exact-line filter, kept by the blank-line filter).
EDGE = [
    ("", [""], True, False),
    (" ", [], True, False),
    ("\t", [], True, False),
    ("a  b", ["a", "", "b"], True, True),
    (" a b ", ["", "a", "b"], True, True),
    ("a b  ", ["a", "b"], True, True),
    ("a\x0ba", ["a", "a"], True, True),
    ("a\r", ["a"], True, True),
    ("\x01", ["\x01"], True, False),
    ("\xa0", ["\xa0"], True, True),
    ("你好 世界", ["你好", "世界"], True, True),
    ("Asd asd, asd", ["Asd", "asd,", "asd"], True, True),
    ("simple", ["simple"], False, True),
    ("Simple", ["Simple"], True, True),
    ("simple ", ["simple"], True, True),
    ("simple a", ["simple", "a"], True, True),
    (None, None, True, False),
]


def test_tokens_and_line_filters(spark):
    df = spark.createDataFrame([(i, t) for i, (t, *_rest) in enumerate(EDGE)], "i int, text string")
    got = {r.i: r.w for r in df.select("i", words("text").alias("w")).collect()}
    kept_exclude = {r.i for r in exclude_line(df).collect()}
    kept_blank = {r.i for r in drop_blank(df).collect()}
    for i, (_text, tokens, keep_excl, keep_blank) in enumerate(EDGE):
        assert got[i] == tokens, (i, got[i], tokens)
        assert (i in kept_exclude) == keep_excl, i
        assert (i in kept_blank) == keep_blank, i


def test_blank_and_flag_helpers(spark):
    df = spark.createDataFrame([("",), (" \x1f",), ("a",), ("a\xa0b",), ("x　",), (None,)], "text string")
    rows = df.select(is_blank("text").alias("b"), has_non_separator_space("text").alias("f")).collect()
    assert [r.b for r in rows] == [True, True, False, False, False, False]
    assert [bool(r.f) for r in rows] == [False, True, False, True, True, False]


ALPHABET = st.sampled_from(list(" \t\n\x0b\f\rab\xa0　\x01,Kk"))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=80))
def test_tokenizer_matches_single_separator_split(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = {r.i: r.w for r in df.select("i", words("text").alias("w")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == java_split(t), repr(t)


def test_positions_and_pairs(spark):
    df = spark.createDataFrame([(1, "a  b c"), (2, "x"), (3, None), (4, " ")], "id int, text string")
    toks = tokenize(df, keep=["id"], pos="pos").orderBy("id", "pos").collect()
    assert [(r.id, r.pos, r.word) for r in toks] == [(1, 0, "a"), (1, 1, ""), (1, 2, "b"), (1, 3, "c"), (2, 0, "x")]
    pairs = sorted((r.first_word, r.second_word) for r in adjacent_pairs(df).collect())
    assert pairs == [("", "b"), ("a", ""), ("b", "c")]


def test_weighted_tokens_have_bigint_one(spark):
    df = spark.createDataFrame([("a b",)], "text string")
    out = tokenize(df, weight="frequency")
    assert dict(out.dtypes)["frequency"] == "bigint"
    assert out.agg(F.sum("frequency")).first()[0] == 2
