"""The run-event fold, train-run lookup and the prediction batch checks on hand-made events."""

import datetime as dt
import json

import pytest

from larder.operators import predictions as P
from larder.operators import runs as R
from larder.schema import TABLE_SCHEMAS


def at(h, m=0):
    return dt.datetime(2025, 1, 1, h, m)


LONG_ERROR = "x" * 1200
TRAIN_P = json.dumps({"k_min": 2, "k_max": 10})


def ev(seq, run, command, status, when, rows_in=None, best_k=None, sil=None, params=None, scaler=None, err=None):
    return (seq, run, command, status, when, rows_in, best_k, sil, params, scaler, err)


# made-up run history covering late, repeated, failed and unfinished runs
EVENTS = [
    ev(1, 1, "train", "RUNNING", at(1), params=TRAIN_P, scaler="models/scaler"),
    ev(2, 2, "train", "RUNNING", at(2), params=TRAIN_P, scaler="models/scaler"),
    ev(3, 2, None, "FAILED", at(2, 5), err=LONG_ERROR),
    ev(4, 3, "train", "RUNNING", at(3), params=TRAIN_P, scaler="models/scaler"),
    ev(5, 3, None, "SUCCESS", at(3, 5), rows_in=10, best_k=3, sil=0.5, params=json.dumps({"k_min": 2})),
    ev(6, 4, "train", "RUNNING", at(4), params=TRAIN_P, scaler="models/scaler"),
    ev(7, 4, None, "SUCCESS", at(4, 5), rows_in=10, best_k=4, sil=0.6,
       params=json.dumps({"model_path": "models/run_4"}), scaler="models/run_4"),
    ev(8, 1, None, "SUCCESS", at(1, 5), rows_in=9, best_k=2, sil=0.4, params=json.dumps({"model_path": "models/run_1"})),
    ev(9, 5, "predict", "RUNNING", at(5), params=json.dumps({"train_run_id": 4, "model_path": "models/run_4"}),
       scaler="models/run_4"),
    ev(10, 5, None, "SUCCESS", at(5, 5), rows_in=7),
    ev(11, 5, None, "FAILED", at(5, 6)),
    ev(12, 6, "train", "RUNNING", at(6), params=TRAIN_P, scaler="models/scaler"),
    ev(13, 99, None, "SUCCESS", at(7)),
    ev(14, 6, "train", "RUNNING", at(8), params=TRAIN_P, scaler="other"),
    ev(15, 7, "deploy", "RUNNING", at(9), scaler="s"),
    ev(16, 8, "train", "RUNNING", at(9), params="{not json", scaler="s"),
    ev(17, 3, None, "done", at(9)),
]


@pytest.fixture()
def events(spark):
    return spark.createDataFrame(EVENTS, TABLE_SCHEMAS["run_events"])


def test_fold_gives_expected_states(events):
    runs = {r["run_id"]: r for r in R.current_runs(events).collect()}
    assert sorted(runs) == [1, 2, 3, 4, 5, 6]
    assert runs[1]["status"] == "SUCCESS" and runs[1]["finished_at"] == at(1, 5)
    assert runs[2]["status"] == "FAILED" and len(runs[2]["error_message"]) == 1000 and runs[2]["params"] == TRAIN_P
    assert runs[3]["status"] == "SUCCESS" and runs[3]["best_k"] == 3
    assert runs[4]["scaler_path"] == "models/run_4" and "model_path" in runs[4]["params"]
    assert runs[5]["status"] == "FAILED" and runs[5]["rows_in"] is None and "train_run_id" in runs[5]["params"]
    assert runs[6]["status"] == "RUNNING" and runs[6]["finished_at"] is None and runs[6]["scaler_path"] == "models/scaler"


def test_latest_train_run_and_named_run(events):
    runs = R.current_runs(events)
    assert R.latest_train_run(runs).first()["run_id"] == 4
    assert R.latest_train_run(runs, 1).first()["model_path"] == "models/run_1"
    assert R.latest_train_run(runs, 3).isEmpty()


def test_rejected_events_reasons(events):
    got = {r["seq"]: r["reason"] for r in R.rejected_events(events).collect()}
    assert got == {13: "unknown_run", 14: "already_started", 15: "invalid_command", 16: "invalid_params",
                   17: "invalid_status"}


def batches(spark, rows):
    return spark.createDataFrame(rows, "batch_id bigint, run_id bigint, received_at timestamp_ntz, rows_json string")


def test_batch_outcomes_in_check_order(spark, events):
    good = json.dumps([{"code": "001", "cluster_id": 1}, {"code": "002", "cluster_id": 0, "extra": 1}])
    b = batches(spark, [
        (1, 4, at(1), "[]"),
        (2, 4, at(2), json.dumps([{"code": "001", "cluster_id": 1}, {"code": "001", "cluster_id": 2}])),
        (3, 99, at(3), good),
        (4, 3, at(4), good),
        (5, 4, at(6), good),
        (6, 4, at(5), good),
        (7, 5, at(7), json.dumps([{"code": "001", "cluster_id": "3"}])),
        (8, 5, at(8), '[{"code": "001", "cluster_id": 1'),
        (9, 6, at(9), json.dumps({"code": "001"})),
    ])
    stored = spark.createDataFrame([(3, "009", 1)], TABLE_SCHEMAS["predictions"])
    out = {r["batch_id"]: (r["entries"], r["outcome"]) for r in
           P.batch_outcomes(b, R.registered_runs(events), stored.select("run_id")).collect()}
    assert out == {
        1: (0, "invalid_input"), 2: (2, "invalid_input"), 3: (2, "not_found"), 4: (2, "conflict"),
        5: (2, "conflict"), 6: (2, "accepted"), 7: (1, "invalid_input"), 8: (None, "invalid_input"),
        9: (None, "invalid_input"),
    }
    rows = sorted(tuple(r) for r in P.accepted_rows(b, P.batch_outcomes(b, R.registered_runs(events), stored.select("run_id"))).collect())
    assert rows == [(4, "001", 1), (4, "002", 0)]
