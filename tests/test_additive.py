"""The additive model on rows with known effects, and its effective parameters against a dense solution."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from storepace.models import additive
from storepace.plans import additive as jobs
from storepace.plans.stored_panel import stored_panel_rows


def test_frame_gates_and_transforms_panel_rows(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    frame = jobs.additive_model_frame(spark, path)
    panel = stored_panel_rows(spark, path)
    top = panel.agg(F.max("spgh")).first()[0]
    gated = panel.where("goal_hours_corrected between 4 and 9 and store_goal > 0 and hours_since_open is not null")
    assert frame.count() == gated.where(F.col("spgh") < F.lit(top)).count()
    row = gated.where("gross_sales > 0").orderBy("spgh").first()
    same = [F.col(k) == F.lit(row[k]) for k in ("store_id", "business_date", "associate_id")]
    got = frame.where(same[0] & same[1] & same[2]).first()
    assert got.spgh_raw == pytest.approx(float(row.gross_sales) / float(row.goal_hours_corrected))
    assert got.log_tenure_ln == pytest.approx(math.log(row.tenure_months + 1))
    assert got.log_sales == pytest.approx(math.log(float(row.gross_sales) + 1))
    assert got.day_of_week == str(row.day_of_week)


def test_effective_parameters_equal_a_dense_solution(spark):
    rng, kappa, rows = np.random.default_rng(1), 5.0, []
    for a in range(12):
        rows.append((f"s{a % 4}", f"a{a}", float(rng.uniform(0.1, 40))))
    found = additive.group_parameters(spark.createDataFrame(rows, "store_factor string, associate_factor string, m double"), kappa)
    x = np.zeros((12, 16))
    for i, (s, _, _) in enumerate(rows):
        x[i, int(s[1])] = x[i, 4 + i] = 1.0
    data = x.T @ np.diag([m for *_, m in rows]) @ x
    assert found == pytest.approx(np.trace(np.linalg.solve(data + kappa * np.eye(16), data)))


def test_fit_settles_and_finds_known_effects(spark):
    rng = np.random.default_rng(7)
    n = 1500
    store, associate = rng.integers(0, 4, n), rng.integers(0, 5, n)
    tenure, opened, dow = rng.uniform(0, 3, n), rng.integers(0, 9, n), rng.integers(0, 7, n)
    eta = 4.5 + 0.3 * tenure + 0.2 * (store - 1.5) + 0.4 * (dow == 6)
    y = rng.gamma(8, np.exp(eta) / 8)
    rows = [
        (float(y[i]), float(tenure[i]), float(opened[i]), str(dow[i]), 1000.0 + i % 7, float(i % 2), f"s{store[i]}", f"s{store[i]}a{associate[i]}")
        for i in range(n)
    ]
    frame = spark.createDataFrame(
        rows,
        "spgh_raw double, log_tenure_ln double, hours_since_open double, day_of_week string, store_goal double, "
        "is_holiday_season double, store_factor string, associate_factor string",
    ).repartition(2).persist()
    model = additive.fit_additive(frame)
    assert model.extra["settled"]
    found = {r.name: r for r in additive.fit_statistics(model, frame).collect()}
    assert found["dow_6"].value == pytest.approx(0.4, abs=4 * found["dow_6"].std_error)
    assert 17 < found["effective_parameters"].value < 17 + 4 + 20
    assert 0.2 < found["adjusted_r2"].value < found["deviance_explained"].value + 0.2 < 1.2
    effects = additive.partial_effects(spark, model, frame, points=5).where("term = 'log_tenure_ln' and day_of_week = 0")
    ends = effects.orderBy("grid_index").collect()
    assert ends[-1].effect - ends[0].effect == pytest.approx(0.9, abs=0.25)
    for r in ends:  # the response is less certain than the term alone
        assert r.fitted_lower < r.fitted < r.fitted_upper and r.lower <= r.effect <= r.upper
    overlap = {(r.term_a, r.term_b): r.r2 for r in additive.concurvity(spark, model, frame).collect()}
    assert len(overlap) == 6 and all(0 <= v <= 1 for v in overlap.values())
    assert overlap["s_log_tenure_ln", "s_hours_since_open"] < 0.05


def test_plans_stay_small_however_many_passes_a_fit_takes(spark):
    rows = [(50.0 + 7 * (i % 11), i / 40, float(i % 9), str(i % 7), 1000.0 + i % 5, float(i % 2), f"s{i % 3}", f"a{i % 12}") for i in range(120)]
    frame = spark.createDataFrame(
        rows,
        "spgh_raw double, log_tenure_ln double, hours_since_open double, day_of_week string, store_goal double, "
        "is_holiday_season double, store_factor string, associate_factor string",
    ).coalesce(1)

    def size(passes: int) -> int:
        model = additive.fit_additive(frame, tolerance=-1.0, max_passes=passes)
        assert model.extra["passes"] == passes
        return len(model.associate_re._jdf.queryExecution().analyzed().toString())

    assert size(3) < 1.5 * size(1)
