"""Check that jobs with approximate results stay within their stated error bounds of the exact values."""

from collections import Counter, defaultdict
from datetime import timedelta
from statistics import median

from quayside.jobs.invoices.history_reports import history_distinct_growth
from quayside.jobs.ledger import profiles
from quayside.jobs.operations.monitoring import run_duration_model
from tests.support.tables import (
    assert_same_rows,
    dicts,
    read_rows,
    run_sql,
    write_tables,
)


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def is_within_rank_error(value, population, quantile, relative_error):
    n_below = sum(x < value for x in population)
    n_at_or_below = sum(x <= value for x in population)
    min_rank = (quantile - relative_error) * len(population)
    max_rank = (quantile + relative_error) * len(population)
    return n_below < n_at_or_below and n_below <= max_rank and n_at_or_below >= min_rank


def test_column_profile(spark, data_dir):
    lines = read_rows(data_dir, "ledger_lines")
    profile = dicts(profiles.ledger_column_profile(spark, data_dir))
    assert len(profile) == 13
    for row in profile:
        non_null = [
            line[row["column_name"]]
            for line in lines
            if line[row["column_name"]] is not None
        ]
        assert (row["n_rows"], row["n_null"]) == (
            len(lines),
            len(lines) - len(non_null),
        )
        assert row["max_bytes"] == max(
            (len(value.encode()) for value in non_null if isinstance(value, str)),
            default=None,
        )
        assert is_close(row["n_distinct"], len(set(non_null))) and bool(
            row["n_distinct"]
        ) == bool(non_null)


def test_split_points_are_existing_ids_at_evenly_spaced_quantiles(spark, data_dir):
    ids = [line["line_id"] for line in read_rows(data_dir, "ledger_lines")]
    splits = sorted(profiles.extract_split_points(spark, data_dir).collect())
    assert [split.cut_no for split in splits] == (list(range(1, 32)) if ids else [])
    assert [split.boundary for split in splits] == sorted(
        split.boundary for split in splits
    )
    assert all(
        split.total_rows == len(ids)
        and is_within_rank_error(split.boundary, ids, split.cut_no / 32, 0.002)
        for split in splits
    )


def test_hot_keys_have_at_least_one_percent_of_rows(spark, data_dir):
    lines = read_rows(data_dir, "ledger_lines")
    expected = [
        {
            "column_name": name,
            "key_value": str(value),
            "est_rows": n_rows,
            "total_rows": len(lines),
        }
        for name in ("account_id", "journal_id", "cost_centre", "ledger_code")
        for value, n_rows in Counter(line[name] for line in lines).items()
        if value is not None and n_rows * 100 >= len(lines)
    ]
    assert_same_rows(dicts(profiles.ledger_hot_keys(spark, data_dir)), expected)


def test_lag_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    lags = defaultdict(list)
    for line in read_rows(data_dir, "ledger_lines"):
        if line["updated_at"]:
            lags[line["ledger_code"]].append(
                (line["committed_at"] - line["updated_at"]) // timedelta(microseconds=1)
            )
    rows = profiles.commit_lag_quantiles(spark, data_dir).collect()
    assert Counter(row[:2] for row in rows) == Counter(
        (code, per_mille) for code in lags for per_mille in (500, 950, 990, 999)
    )
    for code, per_mille, lag, n_rows in rows:
        assert n_rows == len(lags[code]) and is_within_rank_error(
            lag, lags[code], per_mille / 1000, 0.0005
        )


def test_distinct_growth(spark, data_dir):
    history = [
        (row["_load__load_time"].date(), row["invoice_id"])
        for row in read_rows(data_dir, "invoice_history")
    ]
    days = history_distinct_growth(spark, data_dir).collect()
    assert sorted(day.load_date for day in days) == sorted(
        {date for date, _ in history}
    )
    for day in days:
        daily_ids = [
            invoice_id for date, invoice_id in history if date == day.load_date
        ]
        cumulative_ids = [
            invoice_id for date, invoice_id in history if date <= day.load_date
        ]
        assert (day.day_rows, day.total_rows) == (len(daily_ids), len(cumulative_ids))
        assert is_close(day.day_invoices, len(set(daily_ids))) and is_close(
            day.total_invoices, len(set(cumulative_ids))
        )


def test_incremental_distinct_growth_matches_full_recompute(
    spark, sample_dir, database, tmp_path_factory
):
    history = read_rows(sample_dir, "invoice_history")
    for is_first_half in (True, False):
        increment = [
            row
            for row in history
            if (row["_load__load_time"].month < 7) == is_first_half
        ]
        data_dir = write_tables(
            tmp_path_factory.mktemp("part"), invoice_history=increment
        )
        growth_df = history_distinct_growth(spark, data_dir, database)
    assert_same_rows(
        dicts(growth_df), dicts(history_distinct_growth(spark, sample_dir))
    )


def test_duration_model_is_accurate_and_deterministic_on_holdout_runs(spark, data_dir):
    holdout_sql = """
        SELECT run_id FROM load_runs
        WHERE status = 'done' AND stopped_at > started_at AND len(batches) > 0 AND created_at >= '2024-10-01'"""
    runs = sorted(run_duration_model(spark, data_dir).collect())
    assert [run.run_id for run in runs] == sorted(
        run_sql(data_dir, holdout_sql)["run_id"].to_pylist()
    )
    assert all(0 < run.predicted_seconds < float("inf") for run in runs)
    assert (
        not runs
        or median(abs(run.predicted_seconds / run.actual_seconds - 1) for run in runs)
        <= 0.2
    )
    assert runs == sorted(run_duration_model(spark, data_dir).collect())
