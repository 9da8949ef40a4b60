"""Tests for model accuracy on held-out data, label leakage and model persistence."""

from datetime import timedelta

import numpy as np
import pytest

from sparksieve.models.address_clusters import cluster_addresses
from sparksieve.models.boardings import BoardingModel
from sparksieve.models.login_habits import score_logins
from sparksieve.plans import accounts, stops
from sparksieve.schemas import LOGIN, PERSON, STOP
from sparksieve.sources.tables import load_table
from tests.support.odd_tables import START, write_tables
from tests.support.tables import assert_same_rows, create_df, collect_rows


def area_under_curve(positives, negatives):
    return (np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2


def read_table_rows(tables, name):
    return [tuple(record.values()) for record in tables.records(name)]


def test_classifier_meets_auc_threshold_on_test_split(spark, sample_tables):
    labels = {
        person_id: label
        for person_id, label, _ in read_table_rows(sample_tables, "account_reviews")
    }
    scores = {True: [], False: []}
    for person_id, split_name, score in collect_rows(
        accounts.multi_account_classifier(spark, sample_tables.path)
    ):
        if split_name == "test":
            scores[labels[person_id]].append(score)
    assert area_under_curve(scores[True], scores[False]) >= 0.8


def test_classifier_scores_all_accounts_without_label_leakage(
    spark, odd_tables, tmp_path
):
    reviews = read_table_rows(odd_tables, "account_reviews")
    splits = {person["id"]: "unreviewed" for person in odd_tables.records("persons")}
    splits |= {
        person_id: "train" if time < accounts.TEST_PERIOD_START else "test"
        for person_id, _, time in reviews
    }
    scored = sorted(
        collect_rows(accounts.multi_account_classifier(spark, odd_tables.path))
    )
    assert [row[:2] for row in scored] == sorted(splits.items()) and all(
        0 <= row[2] <= 1 for row in scored
    )

    flipped = [
        (person_id, label != (splits[person_id] == "test"), time)
        for person_id, label, time in reviews
    ]
    write_tables(
        tmp_path,
        {"account_reviews": flipped}
        | {name: read_table_rows(odd_tables, name) for name in ("persons", "logins")},
    )
    rescored = sorted(
        collect_rows(accounts.multi_account_classifier(spark, str(tmp_path)))
    )
    assert [row[2] for row in rescored] == pytest.approx(
        [row[2] for row in scored], abs=1e-9
    )


def test_forecast_outperforms_median_baseline(spark, sample_tables):
    valid_stops = {
        stop
        for stop in read_table_rows(sample_tables, "train_stops")
        if 0 <= stop[4] <= 9999
    }
    median = np.median(
        [stop[4] for stop in valid_stops if stop[3] < stops.FORECAST_START]
    )
    forecast = stops.boarding_forecast(spark, sample_tables.path).toArrow()
    assert_same_rows(
        forecast.select([0, 1]),
        [(stop[0], stop[4]) for stop in valid_stops if stop[3] >= stops.FORECAST_START],
    )
    actual = forecast["passenger_on"].to_numpy()
    predicted = forecast["predicted_on"].to_numpy()
    assert np.abs(actual - predicted).mean() <= 0.9 * np.abs(actual - median).mean()


def test_saved_forecast_model_handles_unseen_lines_and_hours(spark, tmp_path):
    training_rows = [
        (f"{line}{n}", 1, line, START, boarded, 0)
        for line, boarded in (("busy", 90), ("quiet", 4))
        for n in range(200)
    ]
    BoardingModel.fit(create_df(spark, training_rows, STOP), str(tmp_path))
    test_df = create_df(
        spark,
        [("busy", START), ("quiet", START), ("new", START + timedelta(hours=125))],
        "line_code string, stop_time timestamp",
    )
    predicted = dict(
        collect_rows(
            BoardingModel.load(spark, str(tmp_path)).predict(test_df).drop("stop_time")
        )
    )
    assert predicted == pytest.approx({"busy": 90, "quiet": 4, "new": 20}, rel=0.05)


def test_ip_clusters_have_low_within_cluster_variance(spark, tables):
    clustered = accounts.ip_usage_clusters(spark, tables.path).toArrow()
    usage_sql = """SELECT ip, count(*), count(DISTINCT person_id),
        count(DISTINCT make_timestamp(epoch_us(login_time))::DATE)
        FROM logins WHERE ip IS NOT NULL GROUP BY ip"""
    assert_same_rows(
        clustered.drop_columns("cluster_no"), collect_rows(tables.sql(usage_sql))
    )
    points = np.log1p([row[1:4] for row in collect_rows(clustered)])
    cluster_ids = clustered["cluster_no"].to_numpy()

    def sum_of_squares(members):
        return ((members - members.mean(axis=0)) ** 2).sum()

    assert set(cluster_ids) == {0, 1, 2, 3}
    assert sum(
        sum_of_squares(points[cluster_ids == i]) for i in range(4)
    ) <= 0.25 * sum_of_squares(points)


@pytest.mark.parametrize(
    ("login_counts", "expected"), [([1, 1], [0, 0]), ([9, 1, 9], [1, 0, 1])]
)
def test_clustering_handles_fewer_distinct_points_than_clusters(
    spark, login_counts, expected
):
    usage = [(ip, count, 1, 1) for ip, count in enumerate(login_counts)]
    clustered_df = cluster_addresses(
        create_df(
            spark, usage, "ip int, login_count long, account_count long, day_count long"
        )
    )
    assert_same_rows(clustered_df.select("ip", "cluster_no"), enumerate(expected))


def test_unusual_ips_and_hours_each_increase_anomaly_score(spark):
    usual = [(1, "home", START + timedelta(days=day, hours=9)) for day in range(30)]
    night = START + timedelta(hours=3)
    morning = START + timedelta(hours=9, minutes=1)
    unusual = [(1, "signup", morning), (1, "hotel", morning), (1, "abroad", night)]
    logins_df = create_df(
        spark,
        [*usual, *unusual, unusual[-1], (None, "home", night), (2, "first", night)],
        LOGIN,
    )
    scored = collect_rows(
        score_logins(
            logins_df, create_df(spark, [(1, *[None] * 9, "signup")] * 2, PERSON)
        )
    )
    scores = {row[:3]: row[-1] for row in scored}
    scores_by_risk = [scores[login] for login in [usual[0], *unusual]]
    assert scores_by_risk == sorted(set(scores_by_risk)) and len(scored) == 35
    assert 0 < scores[2, "first", night] < scores[unusual[-1]]


def test_synthetic_takeovers_score_above_real_logins(spark, sample_tables):
    # Simulate takeovers: existing accounts log in from a new IP address in the middle of the night.
    victim_ids = sorted(
        {login["person_id"] for login in sample_tables.records("logins")} - {None}
    )[::20]
    takeovers_df = create_df(
        spark,
        [(victim, "intruder", START + timedelta(hours=3)) for victim in victim_ids],
        LOGIN,
    )
    logins_df, persons_df = (
        load_table(spark, sample_tables.path, name) for name in ("logins", "persons")
    )
    scored_df = score_logins(logins_df.union(takeovers_df), persons_df).selectExpr(
        "ip = 'intruder'", "score"
    )
    is_takeover, scores = map(np.array, zip(*collect_rows(scored_df)))
    assert area_under_curve(scores[is_takeover], scores[~is_takeover]) > 0.9


def test_takeover_scores_meet_auc_threshold_on_test_split(spark, sample_tables):
    labels = {
        login_id: label
        for login_id, label, _ in read_table_rows(sample_tables, "login_reviews")
    }
    scores = {True: [], False: []}
    for login_id, split_name, score in collect_rows(
        accounts.login_takeover_scores(spark, sample_tables.path)
    ):
        if split_name == "test":
            scores[labels[login_id]].append(score)
    assert area_under_curve(scores[True], scores[False]) >= 0.8


def test_takeover_model_scores_each_login_once_without_label_leakage(
    spark, odd_tables, tmp_path
):
    scored = sorted(
        collect_rows(accounts.login_takeover_scores(spark, odd_tables.path))
    )
    assert [row[0] for row in scored] == sorted(
        {row[0] for row in read_table_rows(odd_tables, "recent_logins")}
    )
    assert {row[1] for row in scored} == {"train", "test", "unreviewed"} and all(
        0 <= row[2] <= 1 for row in scored
    )

    table_rows = {
        name: read_table_rows(odd_tables, name)
        for name in ("persons", "logins", "recent_logins")
    }
    table_rows["login_reviews"] = [
        (login_id, label != (time >= accounts.LOGIN_TEST_PERIOD_START), time)
        for login_id, label, time in read_table_rows(odd_tables, "login_reviews")
    ]
    assert_same_rows(
        accounts.login_takeover_scores(spark, str(write_tables(tmp_path, table_rows))),
        scored,
    )
