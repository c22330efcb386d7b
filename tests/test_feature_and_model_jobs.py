"""Preparation and model jobs on split rows made up for the test, against plain Python.

Odd values: a feature missing in every training row, NaN, nulls, and categories
that only test rows have."""

import datetime
import math
from statistics import median

import pytest

from churnlab.plans import features, modeling

CHARGES = {0: 20.0, 1: 90.0}


def made_up_row(i: int) -> dict:
    churned, test = i % 2, i % 4 >= 2 and i % 8 >= 4
    return {
        "customer_id": i, "as_of_ts": datetime.datetime(2026, 1, 1), "split": "test" if test else "train", "churned": churned,
        "dependents": None if i % 5 == 0 else i % 7, "birth_year": 1990 if test else None,
        "total_charges": math.nan if i % 9 == 0 else i * 1.5, "monthly_charge": CHARGES[churned],
        "addon_count": i % 3, "events_30d": i, "data_kb_30d": CHARGES[churned] * 2, "charge_30d": 1.0,
        "late_6m": churned, "unpaid_now": churned * 3, "tickets_90d": None if i % 2 else 1, "cancel_requests_90d": churned,
        "has_partner": churned == 0, "paperless_billing": None if i % 3 == 0 else True,
        "gender": "new" if test and i % 8 == 6 else ("f", "m", None)[i % 3], "region_code": f"r{i % 4}", "segment": ("b", "B", " b")[i % 3],
        "payment_method": "card", "contract_type": None, "internet_service": "fiber" if test else "dsl"}


ROWS = [made_up_row(i) for i in range(160)]
TRAIN = [r for r in ROWS if r["split"] == "train"]
TEST = [r for r in ROWS if r["split"] == "test"]
SCHEMA = ("customer_id long, as_of_ts timestamp, split string, churned int, dependents int, birth_year int, total_charges double, "
          "monthly_charge double, addon_count int, events_30d long, data_kb_30d double, charge_30d double, late_6m long, unpaid_now long, "
          "tickets_90d long, cancel_requests_90d long, has_partner boolean, paperless_billing boolean, gender string, region_code string, "
          "segment string, payment_method string, contract_type string, internet_service string")


def missing(value) -> bool:
    return value is None or value != value


MEDIANS = {c: median(v) if (v := [float(r[c]) for r in TRAIN if not missing(r[c])]) else None for c in features.NUMERIC_FEATURES}
KEPT = [c for c, m in MEDIANS.items() if m is not None]
VOCABULARY = {c: sorted({r[c] for r in TRAIN}, key=lambda v: (v is None, v or "")) for c in features.CATEGORICAL_FEATURES}


def filled(row: dict) -> list[float]:
    return [MEDIANS[c] if missing(row[c]) else float(row[c]) for c in KEPT]


def encoded(row: dict, column: str) -> list[float]:
    return [float(row[column] == v) for v in VOCABULARY[column]]


@pytest.fixture()
def split_rows(spark, monkeypatch):
    rows = spark.createDataFrame([tuple(r.values()) for r in ROWS], SCHEMA)
    monkeypatch.setattr(features, "split_training_rows", lambda spark, data_dir: rows)


def test_medians_come_from_training_rows(spark, split_rows):
    got = {r.column_name: (r.present, r.median) for r in features.numeric_medians(spark, "").collect()}
    assert got == {c: (sum(not missing(r[c]) for r in TRAIN), m) for c, m in MEDIANS.items()}
    assert got["birth_year"] == (0, None)
    for r in features.approx_median_impute(spark, "").collect():
        values = sorted(float(x[r.column_name]) for x in TRAIN if not missing(x[r.column_name]))
        assert r.median in values[(len(values) - 1) // 2:len(values) // 2 + 1] if values else r.median is None


def test_missing_numbers_are_filled(spark, split_rows):
    rows = features.impute_median(spark, "")
    assert rows.columns == ["customer_id", "as_of_ts", "split", *[f"{c}_imp" for c in KEPT]]
    assert {r.customer_id: list(r[3:]) for r in rows.collect()} == {r["customer_id"]: filled(r) for r in ROWS}


def test_vocabulary_and_one_hot(spark, split_rows):
    got = {(r.column_name, r.position): (r.category, r.train_rows) for r in features.categorical_vocabulary(spark, "").collect()}
    assert got == {(c, k): (v, sum(r[c] == v for r in TRAIN)) for c, values in VOCABULARY.items() for k, v in enumerate(values)}
    onehot = {(r.customer_id, r.column_name): r.onehot for r in features.one_hot_encode(spark, "").collect()}
    assert onehot == {(r["customer_id"], c): encoded(r, c) for r in ROWS for c in VOCABULARY}
    assert onehot[TEST[0]["customer_id"], "internet_service"] == [0.0]


def test_assembled_vectors(spark, split_rows):
    got = {r.customer_id: r.features for r in features.assemble_features(spark, "").collect()}
    assert got == {r["customer_id"]: filled(r) + [x for c in VOCABULARY for x in encoded(r, c)] for r in ROWS}


def test_null_profile(spark, split_rows):
    columns = [*features.NUMERIC_FEATURES, *features.CATEGORICAL_FEATURES]
    got = {(r.column_name, r.split): (r.rows, r.missing, r.missing_share, r.complete_rows) for r in features.feature_null_profile(spark, "").collect()}
    assert got == {(c, name): (len(rows), n := sum(missing(r[c]) for r in rows), n / len(rows), sum(not any(missing(r[k]) for k in columns) for r in rows))
                   for name, rows in (("train", TRAIN), ("test", TEST)) for c in columns}


def test_saved_model_shares_its_feature_tables_with_the_training_set(spark, sf001, monkeypatch):
    build, built = features.feature_tables, []
    monkeypatch.setattr(features, "feature_tables", lambda *args: built.append(args) or build(*args))
    rows = modeling.model_save_load(spark, sf001).collect()
    assert len(built) == 1 and rows and all(r.p_saved == r.p_loaded for r in rows)
