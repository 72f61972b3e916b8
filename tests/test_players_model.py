"""The value model meets its accuracy bound on held-out edition-22 players."""

from __future__ import annotations

import math
import statistics

import pytest
from pyspark.sql import functions as F

from lakelens.functions import parse_number
from lakelens.plans.players import player_value_model
from lakelens.sources.tables import read_table


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_value_model_median_log_error(spark, data_root, tables):
    players = read_table(spark, f"{data_root}/{tables}", "players")
    predicted = player_value_model(players)
    truth = (players.where("edition = 22").dropDuplicates(["sofifa_id", "edition"])
             .select("sofifa_id", parse_number("value_eur").alias("value")).where(F.col("value") > 0))
    joined = predicted.join(truth, "sofifa_id").collect()
    assert predicted.count() == truth.count() == len(joined)
    assert all(r.predicted_value > 0 for r in joined)
    errors = [abs(math.log(r.predicted_value) - math.log(r.value)) for r in joined]
    assert statistics.median(errors) <= 0.35


def test_value_model_ignores_edition_22_values(spark, data_root):
    players = read_table(spark, f"{data_root}/sf0.01", "players")
    tenfold = (parse_number("value_eur") * 10).cast("string")
    changed = players.withColumn(
        "value_eur", F.when(F.col("edition") == 22, tenfold).otherwise(F.col("value_eur")))
    a = {r.sofifa_id: r.predicted_value for r in player_value_model(players).collect()}
    b = {r.sofifa_id: r.predicted_value for r in player_value_model(changed).collect()}
    assert a and a.keys() == b.keys()
    for k in a:
        assert a[k] == pytest.approx(b[k], rel=1e-9)
