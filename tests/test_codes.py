"""Tests that encoded keys stay distinct and decode to their original strings."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from marginscope.operators import codes
from tests.comparison import assert_rows


@pytest.mark.parametrize("colliding, code_type", [(False, "bigint"), (True, "string")])
def test_totals_match_for_encoded_and_original_keys(
    frame, monkeypatch, colliding, code_type
):
    if colliding:
        monkeypatch.setattr(codes, "_code", length)
    rows = [("a", "b", 1), ("b", "a", 2), ("a", None, 3), ("a", "", 4), (None, None, 5)]
    lines = frame("cohort string, order_type string, amount int", rows * 2)
    codebook = codes.Codebook(lines.drop("amount"))
    totals = (
        codebook.encode(lines)
        .groupBy("cohort", "order_type")
        .agg(F.sum("amount").alias("total"))
    )
    assert totals.dtypes[:2] == [("cohort", code_type), ("order_type", code_type)]
    assert totals.where("order_type IS NULL").count() == 2
    assert_rows(codebook.decode(totals), [(*key, 2 * amount) for *key, amount in rows])
