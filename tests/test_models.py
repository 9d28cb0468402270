"""Tests for model accuracy on held-out data, data leakage, and scoring with saved models."""

from datetime import date, timedelta

import numpy as np
import pytest

from dockclock import Period, Settings, Tables
from dockclock.models import arrival_forecast, late_loads, load_seconds, schedules
from dockclock.models.arrival_profiles import arrival_profiles, cluster_profiles
from dockclock.queries import models
from tests.support import at, row_counts, create_dataframe, create_input_table


@pytest.fixture
def settings(store):
    return Settings(output=store.folder)


def quality(store, model_name):
    return store.read(f"models/{model_name}/quality").first()


def test_late_load_model_meets_auc_threshold_without_leakage(
    spark, data_dir, store, settings
):
    scored_df = models.predict_late_loads(spark, data_dir, settings)
    files_pdf = scored_df.toPandas()
    late_risks, on_time_risks = (
        files_pdf.risk[files_pdf.late == flag].to_numpy() for flag in (True, False)
    )
    auc = (np.sign(late_risks[:, None] - on_time_risks).mean() + 1) / 2
    assert len(files_pdf) >= 500 and files_pdf.risk.between(0, 1).all()
    assert auc >= 0.85
    assert quality(store, "late_loads").area_under_roc == pytest.approx(auc, abs=0.005)

    saved_model = late_loads.LateRiskModel.load(
        store.section("models/late_loads/model")
    )
    assert row_counts(saved_model.score(scored_df.drop("risk"))) == row_counts(
        scored_df
    )

    tables = Tables(spark, data_dir)
    train_df = late_loads.get_loaded_files(
        tables["file_inventory"].filter("created_at < '2024-02-01'"),
        tables["load_log"].filter("load_end < '2024-02-01'").repartition(5),
    )
    assert row_counts(
        late_loads.LateRiskModel.train(train_df).score(scored_df.drop("risk"))
    ) == row_counts(scored_df)


def test_run_time_model_beats_median_baseline_and_handles_unseen_maps(
    spark, data_dir, store, settings
):
    runs_pdf = models.predict_load_seconds(spark, data_dir, settings).toPandas()
    error = np.abs(np.log(runs_pdf.predicted_seconds / runs_pdf.actual_seconds)).mean()
    metrics = quality(store, "load_seconds")
    assert len(runs_pdf) >= 1000 and runs_pdf.load_start.min() >= at("02-01 00:00")
    assert metrics.model_error == pytest.approx(error)
    assert error <= 0.4 * metrics.baseline_error

    saved_model = load_seconds.RunTimeModel.load(
        store.section("models/load_seconds/model")
    )
    unseen_df = create_input_table(
        spark, "load_log", [dict(file_size=1), dict(file_size=2**62, map_name="new")]
    )
    assert all(
        0 < row.predicted_seconds < np.inf
        for row in saved_model.score(unseen_df).collect()
    )


def test_schedules_are_inferred_for_held_out_datasets(spark, samples, store, settings):
    datasets_pdf = models.infer_schedule(
        spark, str(samples / "sf0.1"), settings
    ).toPandas()
    held_out_pdf = datasets_pdf[
        datasets_pdf.held_out & datasets_pdf.known_schedule.notna()
    ]
    accuracy = (held_out_pdf.predicted_schedule == held_out_pdf.known_schedule).mean()
    assert len(held_out_pdf) >= 200 and accuracy >= 0.85
    assert quality(store, "schedules").accuracy == pytest.approx(accuracy)
    assert datasets_pdf.confidence.between(0.25, 1).all()

    mondays = [at("01-01 09:00") + timedelta(weeks=week) for week in range(13)]
    jobs_df = create_input_table(
        spark, "job_log", [dict(dataset_id=1, started_at=time) for time in mondays]
    )
    saved_model = schedules.ScheduleModel.load(store.section("models/schedules/model"))
    assert (
        saved_model.score(schedules.build_cadence_features(jobs_df))
        .first()
        .predicted_schedule
        == "weekly"
    )


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_clusters_are_compact_and_centroids_are_saved(
    spark, samples, store, settings, size
):
    sample_dir = str(samples / size)
    clustered_df = models.cluster_arrival_profiles(spark, sample_dir, settings)
    profiles_df = arrival_profiles(Tables(spark, sample_dir)["file_inventory"])
    folders_pdf = clustered_df.join(
        profiles_df, ["tenant", "folder", "peak_hour"]
    ).toPandas()
    profiles = np.stack(folders_pdf.profile)
    labels = folders_pdf.cluster_no.to_numpy()

    centroids = np.stack([profiles[labels == label].mean(axis=0) for label in range(4)])
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(profiles)), labels]
    assert (profiles.argmax(axis=1) == folders_pdf.peak_hour).all()
    assert folders_pdf.distance.to_numpy() == pytest.approx(assigned_distances)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert (assigned_distances**2).sum() <= 0.75 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()
    saved_pdf = (
        store.read("models/arrival_profiles/mean_profiles")
        .orderBy("cluster_no")
        .toPandas()
    )
    assert np.stack(saved_pdf.mean_profile) == pytest.approx(centroids)


@pytest.mark.parametrize(
    ("hours", "n_clusters"),
    [
        ([[3], [3, 3], [20]], 2),
        ([[9] * 5 + [extra] for extra in range(8)], 4),
    ],
)
def test_uses_as_many_clusters_as_distinct_profiles_allow(
    spark, store, hours, n_clusters
):
    scans = [
        dict(zone_name="RAW", folder=str(folder), created_at=at(f"01-02 {hour:02}:00"))
        for folder, folder_hours in enumerate(hours)
        for hour in folder_hours
    ]
    clustered_df = cluster_profiles(
        arrival_profiles(create_input_table(spark, "file_inventory", scans)), store
    )
    assert len(row_counts(clustered_df, "cluster_no")) == n_clusters


def test_forecast_beats_daily_mean_baseline_without_leakage(
    spark, data_dir, store, settings
):
    forecast_df = models.forecast_daily_arrivals(spark, data_dir, settings)
    daily_pdf = forecast_df.toPandas()
    metrics = quality(store, "arrival_forecast")
    assert daily_pdf.actual_rows.sum() >= 1000 and (daily_pdf.forecast_rows >= 0).all()
    assert set(daily_pdf.groupby("tenant").size()) == {14}
    assert metrics.model_error == pytest.approx(
        sum(abs(daily_pdf.forecast_rows - daily_pdf.actual_rows))
    )
    assert metrics.model_error <= 0.9 * metrics.baseline_error

    train_df = Tables(spark, data_dir)["file_inventory"].filter(
        "created_at < '2024-02-01'"
    )
    train_period = Period(date(2023, 12, 1), date(2024, 1, 31))
    leakage_free_df = arrival_forecast.forecast_daily_arrivals(
        train_df, train_period, store.section("blind")
    )
    assert row_counts(leakage_free_df.drop("actual_rows")) == row_counts(
        forecast_df.drop("actual_rows")
    )


def test_area_under_roc_distinguishes_close_scores(spark):
    risks = [(0.50001, False), (0.50002, True), (0.50003, True), (0.50003, False)]
    result_df = late_loads.area_under_roc(
        create_dataframe(spark, "risk double, late boolean", risks)
    )
    assert list(row_counts(result_df)) == [(4, 0.625)]
