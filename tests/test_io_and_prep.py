import pytest

from churnlab.operators.feature_store import FeatureTable, write_feature_table
from churnlab.plans import io, profile, usage
from churnlab.workspace import run_folder
from tests.oracle import check

CASES = [
    (io.source_range, io.SOURCE_RANGE_SQL, ["id"]),
    (io.write_readback_check, io.WRITE_READBACK_CHECK_SQL, ["format"]),
    (io.source_load, io.SOURCE_LOAD_SQL, ["customer_id"]),
    (io.sink_overwrite, io.SINK_OVERWRITE_SQL, ["customer_id", "as_of_ts"]),
    (io.source_query, io.SOURCE_QUERY_SQL, ["customer_id", "as_of_ts"]),
    (io.feature_table_write, io.FEATURE_TABLE_WRITE_SQL, ["customer_id"]),
    (io.prep_select_columns, io.PREP_SELECT_COLUMNS_SQL, ["customer_id"]),
    (io.prep_drop_missing, io.PREP_DROP_MISSING_SQL, ["customer_id"]),
    (usage.row_count, io.ROW_COUNT_SQL, ["rows"]),
    (io.split_counts, io.SPLIT_COUNTS_SQL, ["train_count"]),
    (io.split_class_counts, io.SPLIT_CLASS_COUNTS_SQL, ["split", "churned"]),
    (profile.publish_profile_features, profile.PROFILE_FEATURES_SQL, ["customer_id"]),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, folder, job, sql, keys):
    data_dir = request.getfixturevalue(folder)
    check(job(spark, data_dir), sql, data_dir, keys)


@pytest.mark.parametrize("rows", [[(1, "a"), (1, "b")], [(1, "a"), (None, "b")]],
                         ids=["repeated", "null"])
def test_feature_table_rejects_bad_keys(spark, rows):
    df = spark.createDataFrame(rows, "customer_id BIGINT, segment STRING")
    table = FeatureTable(name="churn_features.bad_keys", df=df, primary_keys=("customer_id",))
    with pytest.raises(ValueError, match="repeat|null"):
        write_feature_table(table, run_folder(spark, "feature_tables") + "/bad")


def test_column_roles_and_type_selection(spark, sf001):
    roles = {r.column_name: (r.ordinal, r.role) for r in io.split_features_label(spark, sf001).collect()}
    assert roles["customer_id"] == (1, "key") and roles["as_of_ts"] == (2, "key")
    assert roles["churned"] == (9, "label")
    assert sum(1 for _, role in roles.values() if role == "feature") == 6
    numeric = [(r.column_name, r.ordinal) for r in io.select_numeric(spark, sf001).orderBy("ordinal").collect()]
    assert numeric == [("birth_year", 5), ("dependents", 7), ("paperless_billing", 12)]
    cats = [r.column_name for r in io.select_categorical(spark, sf001).orderBy("ordinal").collect()]
    assert cats == ["account_code", "gender", "has_partner", "region_code", "postal_code",
                    "segment", "payment_method", "total_charges_text"]


def test_bernoulli_sample_is_seeded_and_near_its_fractions(spark, sf001):
    a = io.stratified_sample_bernoulli(spark, sf001)
    b = io.stratified_sample_bernoulli(spark, sf001).repartition(7)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    labels = spark.read.parquet(f"{sf001}/churn_labels.parquet")
    for cls, frac in ((0, 0.25), (1, 0.75)):
        n = labels.where(f"churned = {cls}").count()
        kept = a.where(f"churned = {cls}").count()
        assert abs(kept - n * frac) <= 4 * (n * frac * (1 - frac)) ** 0.5


def test_outputs_follow_configuration(spark, sf001, tmp_path):
    from churnlab.sources.files import OutputConfig

    cfgs = (OutputConfig("orc", str(tmp_path / "ids_orc")), OutputConfig("json", str(tmp_path / "ids_json")))
    rows = {r.format: r for r in io.write_readback_check(spark, sf001, cfgs).collect()}
    n = spark.read.parquet(f"{sf001}/subscribers.parquet").count()
    assert set(rows) == {"orc", "json"}
    assert all(r.rows == n and r.id_sum == n * (n - 1) // 2 for r in rows.values())
    assert (tmp_path / "ids_orc").exists()
    back = io.sink_overwrite(spark, sf001, OutputConfig("orc", str(tmp_path / "labels")))
    assert back.count() == spark.read.parquet(f"{sf001}/churn_labels.parquet").count()
