"""Check that the models beat naive baselines on holdout data without data leakage."""

from collections import Counter
from datetime import date
from itertools import product
from math import log

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from earmark import Warehouse
from earmark.functions.dates import month_start
from earmark.plans.models.calibration import calibrate
from earmark.plans.models.forecast import material_demand_forecast
from earmark.plans.models.missed_sales import missed_sale_risk
from earmark.plans.models.reasons import note_reason_suggestion
from earmark.plans.models.windows import (
    _build_examples,
    commitment_demand_estimate,
    zero_sales_risk,
)
from earmark.sources.schemas import SCHEMAS
from earmark.sources.scratch import materialize
from earmark.statements import build_statement
from tests.support.results import (
    index_by_key,
    get_values,
    collect_rows,
    run_sql,
    run_reference_sql,
)
from tests.support.tables import commitment, line
from tests.support.usage import collect_stage_metrics

AS_OF = date(2025, 6, 30)


@pytest.fixture(scope="module")
def large(data_dir):
    return f"{data_dir}/sf0.1"


@pytest.fixture(scope="module")
def scored_windows(large):
    windows = index_by_key(run_reference_sql(large, "commitment_windows"))
    return {
        guid: window
        for guid, window in windows.items()
        if window["end_date"] >= date(2025, 1, 1)
    }


def test_zero_sales_risk_ranks_windows_without_orders_higher(
    spark, large, scored_windows
):
    scores = index_by_key(zero_sales_risk(spark, large))
    assert {guid: row["had_no_orders"] for guid, row in scores.items()} == {
        guid: row["order_count"] == 0 if row["end_date"] < AS_OF else None
        for guid, row in scored_windows.items()
    }
    assert all(0 <= row["risk"] <= 1 for row in scores.values())
    labeled_pdf = pd.DataFrame(
        row for row in scores.values() if row["had_no_orders"] is not None
    )
    positive_ranks = labeled_pdf.risk.rank()[labeled_pdf.had_no_orders]
    roc_auc = (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(labeled_pdf) - len(positive_ranks)
    )
    assert roc_auc > 0.7


def test_demand_estimate_beats_promised_qty_baseline(spark, large, scored_windows):
    estimates = index_by_key(commitment_demand_estimate(spark, large))
    assert estimates.keys() == scored_windows.keys()
    errors = Counter()
    for guid, window in scored_windows.items():
        row, demand = estimates[guid], window["sold_qty"] + window["missed_qty"]
        assert (
            row["promised_qty"] == (window["total_expected_sale_qty"] or 0)
            and row["predicted_qty"] >= 0
        )
        assert row["actual_qty"] == (demand if window["end_date"] < AS_OF else None)
        if row["actual_qty"] is not None:
            errors.update(
                {
                    name: abs(float(row[name]) - float(demand))
                    for name in ("predicted_qty", "promised_qty")
                }
            )
    assert errors["predicted_qty"] < 0.85 * errors["promised_qty"]


def test_forecast_beats_last_month_baseline(spark, large):
    monthly_sql = f"""SELECT material, date_trunc('month', doc_date)::DATE month_start, sum(cml_or_qty) quantity
        FROM ({build_statement("sale_lines")})
        WHERE accepted AND cml_or_qty > 0 AND material IS NOT NULL AND doc_date IS NOT NULL GROUP BY ALL"""
    monthly_rows = collect_rows(run_sql(large, monthly_sql))
    demand = Counter(
        {
            get_values(row, "material", "month_start"): row["quantity"]
            for row in monthly_rows
        }
    )
    rows = collect_rows(material_demand_forecast(spark, large))
    assert sorted(
        get_values(row, "origin_date", "material", "month_start") for row in rows
    ) == sorted(
        {
            (origin, material, date(2025, origin.month + horizon, 1))
            for origin in (date(2025, 3, 31), AS_OF)
            for material, month in demand
            for horizon in (1, 2, 3)
            if origin.replace(year=2024) < month < origin
        }
    )
    assert all(row["forecast_qty"] >= 0 for row in rows)
    assert all(
        (row["actual_qty"] is None) == (row["origin_date"] == AS_OF) for row in rows
    )
    backtest = [row for row in rows if row["origin_date"] < AS_OF]
    assert all(
        row["actual_qty"] == demand[row["material"], row["month_start"]]
        for row in backtest
    )
    forecast_error = sum(
        abs(row["forecast_qty"] - float(row["actual_qty"])) for row in backtest
    )
    baseline_error = sum(
        abs(demand[row["material"], date(2025, 3, 1)] - row["actual_qty"])
        for row in backtest
    )
    assert forecast_error < 0.85 * float(baseline_error)


def test_missed_sale_risk_beats_global_rate_baseline(spark, large):
    rows = collect_rows(missed_sale_risk(spark, large))
    sales_sql = f"FROM ({build_statement('sale_lines')}) WHERE material IS NOT NULL AND plant IS NOT NULL"
    holdout_sql = f"""SELECT material, plant, count(*), count(reason_rej) {sales_sql}
        AND doc_date BETWEEN '2025-04-01' AND '2025-06-30' GROUP BY ALL"""
    counts = [
        get_values(row, "material", "plant", "line_count", "missed_lines")
        for row in rows
    ]
    assert sorted(counts) == sorted(
        tuple(row.values()) for row in collect_rows(run_sql(large, holdout_sql))
    )
    global_rate = run_sql(
        large,
        f"SELECT count(reason_rej) / count(*) {sales_sql} AND doc_date < '2025-04-01'",
    )[0][0].as_py()

    def log_loss(row, rate):
        return -row["missed_lines"] * log(rate) - (
            row["line_count"] - row["missed_lines"]
        ) * log(1 - rate)

    assert sum(log_loss(row, row["predicted_rate"]) for row in rows) < 0.95 * sum(
        log_loss(row, global_rate) for row in rows
    )


def test_reason_suggestions_beat_majority_class_baseline(spark, large):
    labeled_rows = [
        row
        for row in collect_rows(note_reason_suggestion(spark, large))
        if row["reason_code"] is not None
    ]
    correct_count = sum(
        row["suggested_reason_code"] == row["reason_code"] for row in labeled_rows
    )
    majority_count = max(Counter(row["reason_code"] for row in labeled_rows).values())
    assert (
        len(labeled_rows) > 300
        and (correct_count - majority_count) / len(labeled_rows) > 0.4
    )


def test_reason_suggestions_ignore_case_and_handle_unseen_words(spark, make_source):
    labeled_rows = [
        commitment("a", "bid_1_6_u"),
        commitment("b", "spare_1_6_u", reason_code=90013),
    ]
    texts = ["spare", "SPARE", "", "unheard"]
    unlabeled_rows = [
        commitment(text, f"{text}_1_6_u", reason_code=None) for text in texts
    ]
    rows = index_by_key(
        note_reason_suggestion(
            spark, make_source(commitments=labeled_rows + unlabeled_rows)
        )
    )
    suggestions = [
        get_values(rows[text], "suggested_reason_code", "confidence") for text in texts
    ]
    assert (
        len(rows) == len(texts)
        and suggestions[0] == suggestions[1]
        and suggestions[0][0] == 90013
    )
    assert all(
        code in (90003, 90013) and 0 < confidence < 1
        for code, confidence in suggestions
    )


@pytest.mark.parametrize(
    ("model", "first_hidden_day", "key", "prediction"),
    [
        (zero_sales_risk, "2025-01-01", ["order_guid"], "risk"),
        (commitment_demand_estimate, "2025-01-01", ["order_guid"], "predicted_qty"),
        (
            material_demand_forecast,
            "2025-04-01",
            ["material", "month_start"],
            "forecast_qty",
        ),
        (missed_sale_risk, "2025-04-01", ["material", "plant"], "predicted_rate"),
    ],
)
def test_holdout_sales_do_not_leak_into_predictions(
    spark, data_dir, tmp_path, model, first_hidden_day, key, prediction
):
    source = f"{data_dir}/sf0.001"
    is_holdout = f"doc_date >= '{first_hidden_day}'"
    perturbed_sql = f"""SELECT * REPLACE (
        if({is_holdout}, 999, cml_or_qty) AS cml_or_qty,
        if({is_holdout}, NULL, sold_to) AS sold_to,
        if({is_holdout}, if(reason_rej IS NULL, '30', NULL), reason_rej) AS reason_rej
    ) FROM order_lines WHERE coalesce(reason_rej, '30') IN ('30', '32', '35', '65')"""
    for table in SCHEMAS:
        arrow_table = run_sql(
            source, perturbed_sql if table == "order_lines" else f"FROM {table}"
        )
        pq.write_table(arrow_table, tmp_path / f"{table}.parquet")

    def get_predictions(source_dir):
        rows = collect_rows(model(spark, source_dir))
        return {
            get_values(row, *key): row[prediction]
            for row in rows
            if row.get("origin_date") != AS_OF
        }

    assert get_predictions(str(tmp_path)) == pytest.approx(
        get_predictions(source), rel=1e-6
    )


@pytest.fixture(scope="module")
def planted(make_source):
    """Synthetic data: contracts sell half the promised quantity, critical spares none, and plant A2 misses 50% of sales."""
    train_dates = {"date_from": "20240101", "date_to": "20240501"}
    test_dates = {"date_from": "20250201", "date_to": "20250601"}
    commitments, lines = [], []
    for name, dates, sale_date in [
        *((str(n), train_dates, "2024-03-01") for n in range(40)),
        ("new", test_dates, "2025-04-10"),
    ]:
        commitments += [commitment(f"contract {name}", reason_code=90005, **dates)] * 2
        commitments.append(commitment(f"spare {name}", reason_code=90013, **dates))
        lines.append(line(f"contract {name}", 20, sale_date))
        for kind, prior_date in product(
            ["contract", "spare"], ["2023-12-01", "2024-12-01"]
        ):
            lines.append(line(f"{kind} {name}", 1, prior_date, sold_to="other"))
    commitments.append(commitment("vague", "x_TBD__", quantity=None, **test_dates))
    for months_ago, (plant, rejection_code) in product(
        range(24), [("A2", "30"), ("A2", None), ("A3", None), ("A3", None)]
    ):
        lines.append(
            line(
                "steady",
                10,
                month_start(AS_OF, -months_ago),
                plant=plant,
                reason_rej=rejection_code,
            )
        )
    lines += [
        line(None, 5),
        line("steady", None),
        line("steady", -7),
        line("steady", 9, None),
    ]
    return make_source(commitments=commitments, order_lines=lines)


def test_window_models_learn_synthetic_pattern(spark, planted):
    risks = index_by_key(zero_sales_risk(spark, planted))
    estimates = index_by_key(commitment_demand_estimate(spark, planted))
    assert (
        risks["contract new"]["risk"] < 0.1 < 0.9 < risks["spare new"]["risk"]
        and 0 < risks["vague"]["risk"] < 1
    )
    assert {guid: row["predicted_qty"] for guid, row in estimates.items()} == {
        "contract new": 20,
        "spare new": 0,
        "vague": 0,
    }


def test_material_models_learn_synthetic_pattern(spark, planted):
    forecast_df = material_demand_forecast(spark, planted).where("material = 'steady'")
    assert [row.forecast_qty for row in forecast_df.collect()] == pytest.approx(
        [30] * 6
    )
    rates = index_by_key(
        missed_sale_risk(spark, planted).where("material = 'steady'"), "plant"
    )
    assert rates["A2"]["predicted_rate"] > 3 * rates["A3"]["predicted_rate"] > 0


def test_models_handle_empty_training_data(spark, make_source):
    recent = commitment(
        "M", date_from="20250301", date_to="20250601", loaded_at="2025-03-01"
    )
    source = make_source(commitments=[recent], order_lines=[line("M", 5, "2025-05-01")])
    assert zero_sales_risk(spark, source).collect() == [("M", 0.5, False)]
    assert commitment_demand_estimate(spark, source).collect() == [("M", 30, 0.0, 5)]
    assert missed_sale_risk(spark, source).collect() == [("M", "A1", 1, 0, 0.5)]
    assert note_reason_suggestion(spark, source).collect() == [("M", 90003, None, None)]
    assert [
        row.forecast_qty > 0
        for row in material_demand_forecast(spark, source).collect()
    ] == [True] * 3


def test_calibration_varies_smoothly_with_sample_size_and_is_uncapped(spark):
    schema = "segment int, guess double, actual double"
    examples = [(size, 10.0, 0.0) for size in range(1, 13) for _ in range(size)] + [
        (99, 10.0, 5000.0)
    ] * 400
    predictions_df = spark.createDataFrame(
        [(segment, 10.0, None) for segment in [*range(13), 99]], schema
    )
    calibrated_df = calibrate(
        predictions_df, spark.createDataFrame(examples, schema)
    ).orderBy("segment")
    *scaled_down, scaled_up = (row.calibrated for row in calibrated_df.collect())
    assert scaled_down == pytest.approx([10 / 2**size for size in range(13)], abs=0.006)
    assert scaled_up == 5000


@pytest.mark.parametrize("model", [zero_sales_risk, commitment_demand_estimate])
def test_task_count_scales_with_sales_volume(spark, make_source, monkeypatch, model):
    monkeypatch.setattr("earmark.operators.ranges.MAX_BROADCAST_REACH", 10)
    monkeypatch.setattr("earmark.operators.range_totals.MAX_BROADCAST_RANGES", 10)
    monkeypatch.setattr("earmark.session.ROWS_PER_TASK", 1000)
    source = make_source(
        commitments=[commitment(f"M{i}") for i in range(200)],
        order_lines=[line(f"M{i}", 1) for i in range(200)] * 100,
    )
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    stages = collect_stage_metrics(spark, lambda: model(spark, source).collect())
    assert max(stage.rows_received for stage in stages) >= 20_000
    assert max(stage.rows_received / stage.tasks for stage in stages) < 2500
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions


def test_hot_key_triggers_skew_join_even_when_sales_compress_well(
    spark, make_source, monkeypatch
):
    plans = []

    def capture_plan(df, purpose):
        df.collect()
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    monkeypatch.setattr("earmark.operators.ranges.MAX_BROADCAST_REACH", 10)
    monkeypatch.setattr("earmark.operators.range_totals.MAX_BROADCAST_RANGES", 10)
    monkeypatch.setattr("earmark.plans.models.windows.materialize", capture_plan)
    source = make_source(
        commitments=[commitment(f"M{i}") for i in range(40)], order_lines=[line("M", 1)]
    )
    warehouse = Warehouse(spark, source)
    lines_df = warehouse.table("order_lines").withColumn(
        "n", F.expr("explode(sequence(1, 90000))")
    )
    lines_df = lines_df.withColumn(
        "material", F.expr("'M' || if(n % 9 > 0, 0, 1 + n % 37)")
    ).repartition(8)
    examples_df = _build_examples(
        warehouse.with_tables(order_lines=materialize(lines_df, "test-input"))
    )
    assert {row.order_guid: row.line_count for row in examples_df.collect()}[
        "M0"
    ] == 80_000
    assert plans[0].count("SortMergeJoin(skew=true)") == 2
