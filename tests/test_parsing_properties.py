"""Generated lines against a plain-Python model of the splitting rules.

The model splits like a string split that keeps leading and inner empty
fields and drops trailing ones (an empty input gives one empty field).
"""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from changeflow.functions.text import words
from changeflow.functions.votes import ALLOWED_COLOURS, bad_reason, vote_fields

# Characters that stress the rules: separators, white space that is not a
# separator, case, an accent and a no-break space.
ALPHABET = [" ", ",", "\t", "\n", "\r", "a", "B", "é", " ", "x", "r", "e", "d", "R", "E", "D"]


def model_split(text: str, sep: str) -> list[str]:
    if text == "":
        return [""]
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


lines = st.lists(st.text(alphabet=ALPHABET, max_size=12) | st.sampled_from(["red", "u,Red", ",green", "u,,blue"]),
                 min_size=1, max_size=200)


@settings(max_examples=15, deadline=None)
@given(lines)
def test_tokens_follow_the_model(spark, batch):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(batch)], "i int, line string")
    got = {r.i: r.toks for r in df.select("i", words("line").alias("toks")).collect()}
    assert got == {i: model_split(s.lower(), " ") for i, s in enumerate(batch)}


@settings(max_examples=15, deadline=None)
@given(lines)
def test_votes_follow_the_model(spark, batch):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(batch)], "i int, line string")
    user, colour = vote_fields("line")
    rows = df.select("i", bad_reason("line").alias("reason"), user.alias("user"), colour.alias("colour")).collect()
    for r in rows:
        line = batch[r.i]
        fields = model_split(line, ",")
        if "," in line and len(fields) < 2:
            assert r.reason == "missing_field"
            continue
        assert r.reason is None
        if "," in line:
            assert (r.user, r.colour) == (fields[0].lower(), fields[1].lower())
            assert (r.colour in ALLOWED_COLOURS) == (fields[1].lower() in ALLOWED_COLOURS)


def test_null_line_is_a_bad_record(spark):
    df = spark.createDataFrame([(None,)], "line string")
    assert df.select(bad_reason("line")).first()[0] == "null_line"
    assert df.select(F.size(words("line"))).first()[0] in (None, -1)
