"""Tests for the ML models, evaluated on held-out accounts."""

import random
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from subferry.models.connection_type import connection_type_imputation
from subferry.models.disconnection import disconnection_risk
from subferry.specs import expand_template, load_specification
from tests.support import collect_as_dict, client, run_duckdb_query, collect_row_counts

TYPES = [
    {"list_name": "connection_type", "id": n, "name": name}
    for n, name in enumerate(["Fiber", "Wireless", "Cable"])
]


def _join_last_rows(result_df, source: str) -> pd.DataFrame:
    columns, rows = run_duckdb_query(source, load_specification("current_accounts"))
    return result_df.toPandas().merge(
        pd.DataFrame(rows, columns=columns), on="account_number", validate="1:1"
    )


def _roc_auc(scores: pd.Series, is_positive: pd.Series) -> float:
    num_positives = is_positive.sum()
    num_negatives = (~is_positive).sum()
    return (
        scores.rank()[is_positive].sum() - num_positives * (num_positives + 1) / 2
    ) / (num_positives * num_negatives)


def test_connection_type_accuracy_meets_plan_baseline(spark, sample_source):
    accounts = _join_last_rows(
        connection_type_imputation(spark, sample_source), sample_source
    )
    train = accounts[accounts.fold == "train"]
    test = accounts[accounts.fold == "test"]
    mode_by_plan = train.groupby("net_plan").actual.agg(lambda labels: labels.mode()[0])
    baseline_predictions = test.net_plan.map(mode_by_plan).fillna(
        train.actual.mode()[0]
    )
    assert len(test) >= 500 and (test.ord % 5 == 0).all() and (train.ord % 5 != 0).all()
    assert (test.predicted == test.actual).mean() >= (
        baseline_predictions == test.actual
    ).mean()


def test_held_out_labels_do_not_leak_into_training(spark, make_source):
    plan_by_type = {"Fiber": "Glass 10", "Wireless": "Air 5"}
    labels = random.Random(4).choices(list(plan_by_type), k=200)
    clients = [
        client(
            n,
            str(n),
            net_plan=plan_by_type[label],
            connection_type="Cable" if n % 5 == 0 else label,
        )
        for n, label in enumerate(labels)
    ]
    clients += [
        client(201, "typo", profile="AIR_50", connection_type="wireless"),
        client(202, "blank"),
    ]
    result_df = connection_type_imputation(
        spark, make_source(legacy_client=clients, target_code=TYPES)
    )
    predictions = collect_as_dict(result_df, "account_number", "predicted")
    assert predictions.pop("blank") in plan_by_type
    assert predictions == {str(n): label for n, label in enumerate(labels)} | {
        "typo": "Wireless"
    }


@pytest.mark.parametrize(
    ("only_label", "predicted"), [("Cable", "Cable"), ("unlisted", None)]
)
def test_prediction_is_constant_with_fewer_than_two_classes(
    spark, make_source, only_label, predicted
):
    source = make_source(
        legacy_client=[client(1, "A", connection_type=only_label), client(2, "B")],
        target_code=TYPES,
    )
    assert collect_row_counts(
        connection_type_imputation(spark, source), "predicted"
    ) == Counter({(predicted,): 2})


def test_disconnection_risk_auc_meets_balance_baseline(spark, sample_source):
    accounts = _join_last_rows(disconnection_risk(spark, sample_source), sample_source)
    test = accounts[accounts.fold == "test"]
    balance = pd.to_numeric(test.balance.str.replace(",", ""), errors="coerce").fillna(
        0
    )
    assert (
        len(test) >= 500
        and (accounts.disconnected == (accounts.status == "Disconnected")).all()
    )
    assert _roc_auc(test.risk, test.disconnected) >= _roc_auc(
        balance, test.disconnected
    )


def test_scores_all_edge_case_accounts_in_session_with_observed_metrics(
    spark, odd_source
):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    risk_by_account = collect_as_dict(
        disconnection_risk(spark, odd_source), "account_number", "risk"
    )
    eligible_accounts_sql = expand_template(
        "SELECT account_number FROM ({{current_accounts}}) WHERE status IN ('Active', 'Disconnected')"
    )
    assert risk_by_account.keys() == {
        account for (account,) in run_duckdb_query(odd_source, eligible_accounts_sql)[1]
    }
    assert all(0 <= risk <= 1 for risk in risk_by_account.values())


@pytest.mark.parametrize(("status", "risk"), [("Active", 0.0), ("Disconnected", 1.0)])
def test_risk_is_zero_or_one_with_single_class(spark, make_source, status, risk):
    source = make_source(legacy_client=[client(1, "A", status=status)])
    assert collect_as_dict(
        disconnection_risk(spark, source), "account_number", "risk"
    ) == {"A": risk}
