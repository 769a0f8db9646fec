"""Filters give every column back unchanged, whatever its name."""

from __future__ import annotations

from changeflow.llm.contamination import drop_contaminated
from changeflow.llm.pii import pseudonymise
from changeflow.llm.simhash import drop_near_duplicates
from changeflow.llm.toxicity import drop_toxic, learn_toxicity

NAMES = ["_hit", "_items", "_words", "_toxic", "_score", "_raw", "_probability", "_features", "_personal_data", "_copy",
         "row", "score", "a.b", "component_id", "fingerprint"]


def test_columns_stay(spark):
    schema = "doc_id long, `text` string, " + ", ".join(f"`{n}` string" for n in NAMES)
    words = [f"{c} one two three four five" * (i + 1) for i, c in enumerate("abcdefgh")]
    rows = [(i, text, *(f"{n}{i}" for n in NAMES)) for i, text in enumerate(words)] + [(9, None, *[None] * len(NAMES))]
    df = spark.createDataFrame(rows, schema)
    insults = [(100 + i, "you idiot" if i % 2 else "good day " * (i % 7 + 1)) for i in range(300)]
    model = learn_toxicity(spark.createDataFrame(insults, "doc_id long, text string"),
                           spark.createDataFrame([(i, i % 2) for i, _ in insults], "doc_id long, toxic int"))
    assert model.trees is not None
    benchmark = spark.createDataFrame([(1, "something else")], "item_id long, text string")
    for result in (drop_toxic(df, model), drop_contaminated(df, benchmark), pseudonymise(df, "k"), drop_near_duplicates(df)):
        assert result.columns == df.columns
        assert sorted(tuple(r) for r in result.collect()) == rows
    assert drop_contaminated(df.select("text"), benchmark).columns == ["text"]
