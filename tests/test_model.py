"""Encoding, tree and scoring on tables the tests build, plus laws on the test tables."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from callsift.operators import metrics
from callsift.operators.encoding import encode, fit_vocabulary, slot_frame, vocabulary_frame
from callsift.operators.model import TreeParams, fit_classifier, load_classifier, save_classifier, score_requests
from callsift.operators.profiling import constant_features
from callsift.operators.split import holdout_split
from callsift.operators.tree_growth import Layout, read_block, store_binned
from callsift.plans import model_jobs
from callsift.plans.model_jobs import check_scorable
from callsift.spec import FeatureSpec
from tests.conftest import data_dir

# A table of berth bookings in a harbour, made up for the test: every booking was
# 'kept', some features are constant, names contain dots and one is the SQL
# keyword 'order'.
NUMERIC = ("length.m", "nights", "crew", "fee.eur")
VALUES = {
    "boat": ("barge", "cutter", "dinghy", "ketch", "yawl"),
    "flag.state": ("is", "no", "pt"),
    "order": ("phone", "walk-in"),
    "pier": ("north",),
}
CATEGORICAL = tuple(VALUES)
BERTHS = FeatureSpec("booking", "outcome", NUMERIC, CATEGORICAL)
N = 30
TYPES = {"booking": "bigint", "length.m": "double", "nights": "bigint", "crew": "bigint", "fee.eur": "double",
         **dict.fromkeys(CATEGORICAL, "string"), "outcome": "string"}


def bookings(spark, rows):
    return spark.createDataFrame([tuple(r[c] for c in TYPES) for r in rows], ", ".join(f"`{c}` {t}" for c, t in TYPES.items()))


def booking(i: int, **changed) -> dict:
    own = {"booking": i, "length.m": 6.5 + i % 9, "nights": 1 + i % 4, "crew": 2, "fee.eur": 31.5, "outcome": "kept"}
    return own | {c: v[i % len(v)] for c, v in VALUES.items()} | changed


@pytest.fixture(scope="module")
def fitted(spark):
    split = holdout_split(bookings(spark, [booking(i) for i in range(N)]), "booking", 0.2, 42, features=BERTHS.features).cache()
    vocab = fit_vocabulary(split, CATEGORICAL)
    return split, vocab, fit_classifier(split.filter(~F.col("is_test")), BERTHS, vocab)


def layout_of(spark, vocab):
    return [tuple(r) for r in slot_frame(spark, BERTHS, vocab.table).orderBy("slot").collect()]


def test_slots_follow_the_columns_and_their_sorted_values(spark, fitted):
    split, vocab, _ = fitted
    want = [(c, None) for c in NUMERIC] + [(c, v) for c in CATEGORICAL for v in sorted(VALUES[c])]
    assert layout_of(spark, vocab) == [(i, *x) for i, x in enumerate(want)]
    stored = slot_frame(spark, BERTHS, vocabulary_frame(split, CATEGORICAL)).orderBy("slot").collect()
    assert [tuple(r) for r in stored] == [(i, *x) for i, x in enumerate(want)]


def test_one_class_table_gives_one_leaf_and_perfect_report(fitted):
    split, _, model = fitted
    assert split.filter("is_test").count() == math.ceil(0.2 * N)
    assert model.tree.numNodes == 1
    preds = model.predict(split, keep=("booking", "is_test", "outcome"))
    assert {r["y_pred"] for r in preds.collect()} == {"kept"}
    counts = metrics.pair_counts(preds.filter("is_test"), y="outcome")
    report = {r["label"]: r for r in metrics.report_with_summary(counts).collect()}
    assert report["kept"]["f1"] == report["accuracy"]["precision"] == 1.0 and report["kept"]["support"] == 6
    assert [tuple(r) for r in metrics.confusion_matrix(counts).collect()] == [("kept", "kept", 6)]


def test_unseen_values_fail_under_error_and_zero_under_ignore(spark, fitted):
    _, vocab, model = fitted
    record = bookings(spark, [booking(900, boat="raft", pier="south", crew=7)])
    with pytest.raises(ValueError, match="does not know"):
        check_scorable(model, record, "booking")
    vec = encode(record, BERTHS, vocab, policy="ignore", keep=("booking",)) \
        .select(vector_to_array("features").alias("v")).first()["v"]
    layout = layout_of(spark, vocab)
    assert len(vec) == len(layout)
    assert all(vec[i] == 0.0 for i, c, _ in layout if c in ("boat", "pier"))
    assert sum(vec[i] for i, c, _ in layout if c in ("flag.state", "order")) == 2.0 and vec[NUMERIC.index("crew")] == 7.0
    assert model.predict(record, policy="ignore", keep=("booking",)).first()["y_pred"] == "kept"


def test_balanced_xor_is_not_split(spark):
    rows = [(i, a, b, "yes" if a != b else "no")
            for i, (a, b) in enumerate([(a, b) for a in "01" for b in "01"] * 10)]
    df = spark.createDataFrame(rows, "row_id bigint, a string, b string, y string")
    spec = FeatureSpec("row_id", "y", (), ("a", "b"))
    model = fit_classifier(df, spec, fit_vocabulary(df, spec.categorical))
    # A split with zero gain is not taken, so XOR stays one leaf.
    assert model.tree.numNodes == 1


def test_grown_tree_predicts_the_majority_of_each_combination(spark):
    rng = random.Random(7)
    rows, key = [], 0
    for a in "xyz":
        for b in "pq":
            for c in "uvw":
                p_yes = rng.choice([0.1, 0.3, 0.7, 0.9])
                for _ in range(rng.randint(5, 15)):
                    rows.append((key, a, b, c, "yes" if rng.random() < p_yes else "no"))
                    key += 1
    df = spark.createDataFrame(rows, "row_id bigint, a string, b string, c string, y string")
    spec = FeatureSpec("row_id", "y", (), ("a", "b", "c"))
    model = fit_classifier(df, spec, fit_vocabulary(df, spec.categorical))
    preds = {r["row_id"]: r["y_pred"] for r in model.predict(df, keep=("row_id",)).collect()}
    by_combo: dict[tuple, Counter] = {}
    for k, a, b, c, y in rows:
        by_combo.setdefault((a, b, c), Counter())[y] += 1
    for k, a, b, c, _ in rows:
        counts = by_combo[(a, b, c)]
        expected = "yes" if counts["yes"] > counts["no"] else "no"
        assert preds[k] == expected, (a, b, c, counts)


@pytest.mark.parametrize("part_rows", [150, 10**6])
def test_a_tree_grown_in_parts_has_the_splits_of_mllib(spark, part_rows):
    rng = random.Random(11)
    rows = [(i, rng.gauss(0, 9), rng.randrange(6), rng.choice("abcdefgh"), rng.choice("xyz")) for i in range(1500)]
    rows = [(*r, "yes" if rng.random() < (0.8 if r[1] > 3 and r[3] in "abc" else 0.2) else "no") for r in rows]
    df = spark.createDataFrame(rows, "row_id bigint, size double, calls int, a string, b string, y string")
    spec = FeatureSpec("row_id", "y", ("size", "calls"), ("a", "b"))
    vocab = fit_vocabulary(df, spec.categorical)
    model = fit_classifier(df, spec, vocab, TreeParams(part_rows=part_rows))
    labelled = encode(df, spec, vocab, keep=("y",)).withColumn("label", (F.col("y") == "yes").cast("double"))
    known = DecisionTreeClassifier(maxDepth=30, seed=42).fit(labelled)
    splits = lambda tree: tree.toDebugString.split("\n")[1:]
    assert known.numNodes > 200 and splits(model.tree) == splits(known)
    assert model.tree.featureImportances == known.featureImportances


def test_encoding_does_not_shuffle_records_by_value(spark, fitted, capsys):
    split, vocab, model = fitted
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        model.predict(split, keep=("booking",)).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    plan = capsys.readouterr().out
    assert plan.count("BroadcastHashJoin") == len(CATEGORICAL) and "SortMergeJoin" not in plan


def test_training_records_are_stored_in_blocks(spark):
    df = spark.range(0, 3000, numPartitions=2).selectExpr("id / 10 as size", "cast(id % 7 as double) as kind", "cast(id % 2 as int) as label")
    layout = Layout(((50.0, 100.0),), (5,), 2)
    stored = store_binned(df, ["size"], ["kind"], "label", layout).collect()
    assert len(stored) == 2
    found = []
    for block in stored:
        features, label = read_block(block.asDict(), layout)
        found += zip(*(a.tolist() for a in (*features, label)))
    # Kinds 5 and 6 have no slot.
    assert Counter(found) == Counter(((i > 500) + (i > 1000), min(i % 7, 5), i % 2) for i in range(3000))


def test_text_variants_and_nulls_when_scoring(spark, fitted):
    # Made up: one clean booking, one with case and edge-blank variants, one with a null.
    df = bookings(spark, [booking(1), booking(2, boat=" Cutter ", pier="\tNORTH"), booking(3, order=None)])
    out = {r["booking"]: r for r in score_requests(fitted[2], df, key="booking").collect()}
    assert out[1]["status"] == out[2]["status"] == "scored"
    assert out[1]["y_pred"] == out[2]["y_pred"]
    assert out[3]["status"] == "rejected_null_feature" and out[3]["y_pred"] is None


def test_constant_features_as_plain_text(spark):
    # Made-up rows: a constant double, a constant integer, a constant with a null, a varying column.
    df = spark.createDataFrame(
        [(1.1, 999, "a", 1), (1.1, 999, None, 2), (1.1, 999, "a", 3)],
        "rate double, pdays bigint, tag string, n bigint")
    got = {tuple(r) for r in constant_features(df, ("rate", "pdays", "tag", "n")).collect()}
    assert got == {("rate", "1.1"), ("pdays", "999")}


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.01")


def test_predictions_of_all_jobs_follow_one_tree(spark, tables):
    from callsift.plans.common import labelled
    from callsift.spec import FEATURES
    every = {r["row_id"]: r for r in model_jobs.train_and_score(spark, tables).collect()}
    held = {k for k, r in every.items() if r["is_test"]}
    assert len(held) == math.ceil(0.2 * len(every))
    right = {part: [r["y"] == r["y_pred"] for r in every.values() if r["is_test"] == part] for part in (True, False)}
    assert sum(right[True]) / len(right[True]) >= 0.75 and sum(right[False]) / len(right[False]) >= 0.85
    assert {r["row_id"]: r["y_pred"] for r in model_jobs.predict_table(spark, tables).collect()} == \
        {k: r["y_pred"] for k, r in every.items()}
    assert {r["row_id"]: r["y_pred"] for r in model_jobs.predict_holdout(spark, tables).collect()} == \
        {k: every[k]["y_pred"] for k in held}
    same: dict[tuple, str] = {}
    for r in labelled(spark, tables).collect():
        assert same.setdefault(tuple(r[c] for c in FEATURES), every[r["row_id"]]["y_pred"]) == every[r["row_id"]]["y_pred"]
    report = {r["label"]: r for r in model_jobs.train_and_evaluate(spark, tables).collect()}
    row = model_jobs.holdout_accuracy(spark, tables).first()
    assert (row["test_rows"], row["correct"]) == (len(held), sum(right[True]))
    assert report["accuracy"]["support"] == len(held)
    assert abs(report["accuracy"]["precision"] - row["accuracy"]) < 1e-12
    assert abs(report["weighted avg"]["recall"] - row["accuracy"]) < 1e-12


def test_tree_description_and_train_vocabulary(spark):
    small = data_dir("sf0.001")
    slots = model_jobs.tree_fit(spark, small).collect()
    assert [r["slot"] for r in slots] == list(range(len(slots))) and abs(sum(r["importance"] for r in slots) - 1) < 1e-9
    report = {r["label"]: r for r in model_jobs.train_and_evaluate_train_vocab(spark, small).collect()}
    assert report["accuracy"]["support"] == report["yes"]["support"] + report["no"]["support"]
    assert abs(report["accuracy"]["recall"] - report["weighted avg"]["recall"]) < 1e-12


def test_a_loaded_model_uses_the_saved_encoder(spark, fitted, tmp_path):
    save_classifier(fitted[2], str(tmp_path / "model"), policy="error")
    loaded = load_classifier(spark, str(tmp_path / "model"))
    assert loaded.predict(fitted[0], keep=("booking",)).count() == N
    with pytest.raises(ValueError, match="saved with"):
        loaded.pipeline("ignore")
    stage = next((tmp_path / "model" / "pipeline" / "stages").glob("0_*")) / "data"
    for f in [*stage.glob("part-*"), *stage.glob(".part-*")]:
        f.write_bytes(b"damaged for the test")
    with pytest.raises(Exception):
        load_classifier(spark, str(tmp_path / "model"))


def test_continuous_tree_accuracy_floor(spark, tables):
    row = model_jobs.tree_fit_continuous(spark, tables).first()
    assert row["accuracy"] >= 0.75 and row["correct"] <= row["test_rows"]


def test_strict_scoring_fails_on_unseen_values(spark, tables):
    with pytest.raises(ValueError, match="does not know|holds null"):
        model_jobs.score_new_records_strict(spark, tables)


def test_saved_model_predicts_the_same(spark):
    rows = model_jobs.save_and_reload_model(spark, data_dir("sf0.001")).collect()
    assert rows and all(r["y_pred_fitted"] == r["y_pred_loaded"] in ("yes", "no") for r in rows)


def test_discrete_tree_follows_training_majority(spark, tables):
    from callsift.plans.common import labelled
    out = {r["row_id"]: r for r in model_jobs.discrete_tree_predict(spark, tables).collect()}
    combos = {r["row_id"]: (r["contact"], r["poutcome"], r["month"])
              for r in labelled(spark, tables).select("row_id", "contact", "poutcome", "month").collect()}
    assert set(out) == set(combos)
    train: dict[tuple, Counter] = {}
    for k, r in out.items():
        if not r["is_test"]:
            train.setdefault(combos[k], Counter())[r["y"]] += 1
    for k, r in out.items():
        counts = train.get(combos[k])
        if counts is None:
            assert r["y_pred"] in ("yes", "no")
        else:
            assert r["y_pred"] == ("yes" if counts["yes"] > counts["no"] else "no"), (combos[k], counts)


def test_first_prediction_is_the_smallest_key(spark, tables):
    from callsift.plans.common import labelled
    first = model_jobs.first_prediction(spark, tables).collect()
    smallest = labelled(spark, tables).agg(F.min("row_id")).first()[0]
    assert len(first) == 1 and first[0]["row_id"] == smallest and first[0]["y_pred"] in ("yes", "no")


def test_pending_records_are_scored_consistently(spark, tables):
    from callsift.plans.common import clean
    from callsift.spec import FEATURES
    preds = model_jobs.predict_pending_contacts(spark, tables)
    pending = clean(spark, tables).filter(F.col("y").isNull())
    assert sorted(r[0] for r in preds.select("row_id").collect()) == \
        sorted(r[0] for r in pending.select("row_id").collect())
    seen: dict[tuple, str] = {}
    for r in pending.join(preds, "row_id").collect():
        feats = tuple(r[c] for c in FEATURES)
        assert seen.setdefault(feats, r["y_pred"]) == r["y_pred"]


def test_feature_importance_covers_every_feature_once(spark, tables):
    from callsift.spec import FEATURES
    rows = model_jobs.feature_importance(spark, tables).collect()
    assert sorted(r["column_name"] for r in rows) == sorted(FEATURES)
    assert [r["rank"] for r in rows] == list(range(1, len(FEATURES) + 1))
    assert abs(sum(r["importance"] for r in rows) - 1.0) < 1e-4
    assert all(a["importance"] >= b["importance"] for a, b in zip(rows, rows[1:]))


def test_campaign_confusion_adds_up_to_the_holdout_matrix(spark, tables):
    per_campaign = model_jobs.holdout_confusion_by_campaign(spark, tables)
    total = {(r["y"], r["y_pred"]): r["records"]
             for r in model_jobs.holdout_confusion_matrix(spark, tables).collect()}
    summed = {(r["y"], r["y_pred"]): r["s"]
              for r in per_campaign.groupBy("y", "y_pred").agg(F.sum("records").alias("s")).collect()}
    assert {k: v for k, v in summed.items() if v} == {k: v for k, v in total.items() if v}
    sizes = per_campaign.groupBy("campaign_code").count().collect()
    assert all(math.isqrt(r["count"]) ** 2 == r["count"] for r in sizes)
