"""Model jobs on the account features: encode, split, weight, train, score,
compare and inspect tree classifiers for the high-CASA label."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import hash_bucket, is_held_out
from ..ml.features import (KEY, NUMERIC_FEATURES, LABEL, Prepared, class_weights, fit_one_hot, prepare,
                           score_frame, training_set, with_class_weights, with_split)
from ..ml.metrics import accuracy, class_report, confusion, summary_metrics
from ..ml.models import MODEL_NAMES, TreeSettings, estimator, fit, importances, predictions, spread_over_cores, tree_nodes
from ..ml.order_features import ORDER_FEATURES, order_features
from ..ml.thresholds import best_thresholds
from ..ml.tree_rules import tree_rules
from ..operators.rules import WINNER_COLUMN, apply_rules
from ..session import fresh_path, materialize
from ..sources.config_table import rules_from_table
from ..sources.writers import save_table
from ..tables import load


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "account_features")


def prepared(spark: SparkSession, data_dir: str, persist: bool = True) -> Prepared:
    """The encoded training set; written once to the shared folder so every
    model reads the same split without recomputing it."""
    p = prepare(_features(spark, data_dir))
    if not persist:
        return p
    return Prepared(materialize(p.frame, spark, "training-set"), p.features, p.encoder)


def _train(p: Prepared) -> DataFrame:
    return with_class_weights(p.frame.where(~F.col("is_test")), "label")


def _test(p: Prepared) -> DataFrame:
    return p.frame.where(F.col("is_test"))


def ml_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """customer_segment as drop-first 0/1 flags, fitted on the train rows and
    applied to every account row (duplicates kept)."""
    feats = _features(spark, data_dir)
    train = with_split(training_set(feats)).where(~F.col("is_test"))
    enc = fit_one_hot(train)
    return enc.transform(feats.select(KEY, enc.column)).select(KEY, *enc.flag_columns)


def ml_assemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per training-set row: customer_id, the seven features as doubles in
    order, and the label; id and label are never features."""
    p = prepared(spark, data_dir, persist=False)
    return p.frame.select(KEY, vector_to_array("features").alias("features"), "label")


def ml_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per training-set row: customer_id and is_test (seeded, ~30% test)."""
    return with_split(training_set(_features(spark, data_dir))).select(KEY, "is_test")


def ml_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label over the train rows: rows and weight n / (2 x rows)."""
    train = with_split(training_set(_features(spark, data_dir))).where(~F.col("is_test"))
    return class_weights(train, LABEL).select(F.col(LABEL).alias("label"), "rows", "weight")


def _fit_predict(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    p = prepared(spark, data_dir)
    model, _ = fit(name, _train(p))
    return predictions(model, _test(p)).select(KEY, "label", "prediction")


def ml_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of a Gini decision tree (depth at most 5)."""
    return _fit_predict(spark, data_dir, "decision_tree")


def ml_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of a class-balanced forest of 100 trees."""
    return _fit_predict(spark, data_dir, "random_forest")


def ml_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of 100 rounds of logistic-loss boosted trees."""
    return _fit_predict(spark, data_dir, "boosted_trees")


def ml_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows labelled by the decision tree, with the class-1 probability."""
    p = prepared(spark, data_dir)
    model, _ = fit("decision_tree", _train(p))
    return predictions(model, _test(p)).select(KEY, "prediction", "probability_1")


def _rule_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fixed rule as the predictor: 1 when product_holdings >= 2."""
    feats = _features(spark, data_dir).dropDuplicates()
    return feats.select(F.col(LABEL).alias("label"),
                        (F.col("product_holdings") >= 2).cast("bigint").alias("prediction"))


def ml_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the holdings rule against the label, with the pair count."""
    return accuracy(_rule_pairs(spark, data_dir))


def ml_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the holdings rule by (label, prediction), zero cells included."""
    return confusion(_rule_pairs(spark, data_dir), [0, 1])


def ml_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of the holdings rule."""
    return class_report(_rule_pairs(spark, data_dir), [0, 1])


def fit_all(train: DataFrame, settings: TreeSettings = TreeSettings(), parallelism: int = 1) -> dict:
    """Fit every model on the same training rows; returns ``{name: (model, seconds)}``.

    They are fitted one after another, so that their times can be compared. With a greater
    ``parallelism`` they run side by side and compete for the cores.
    """
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = {name: pool.submit(fit, name, train, settings) for name in MODEL_NAMES}
        return {name: f.result() for name, f in futures.items()}


def compare_models(spark: SparkSession, p: Prepared, settings: TreeSettings = TreeSettings()):
    """Fit every model on one split; returns ``(models, metric rows)``."""
    train, test = _train(p), _test(p)
    fitted = fit_all(train, settings)
    models, rows = {}, []
    for name in MODEL_NAMES:
        model, secs = fitted[name]
        models[name] = model
        pairs = predictions(model, test).select("label", "prediction")
        m = summary_metrics(spark, pairs, [0.0, 1.0])
        rows.append((name, m["accuracy"], m["precision_macro"], m["recall_macro"], m["f1_macro"],
                     m["f1_weighted"], float(secs)))
    return models, rows


COMPARISON_SCHEMA = ("model string, accuracy double, precision_macro double, recall_macro double, "
                     "f1_macro double, f1_weighted double, train_seconds double")


def casa_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision tree, forest and boosted trees trained on one split and compared
    on its test rows (metrics and fit seconds per model)."""
    _, rows = compare_models(spark, prepared(spark, data_dir))
    return spark.createDataFrame(rows, COMPARISON_SCHEMA)


def ml_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature importances of each compared model, ranked within the model."""
    p = prepared(spark, data_dir)
    models = {n: m for n, (m, _) in fit_all(_train(p), parallelism=3).items()}
    return importances(spark, models, p.features)


def ml_tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The decision tree's nodes down to depth 2."""
    p = prepared(spark, data_dir)
    model, _ = fit("decision_tree", _train(p))
    return tree_nodes(spark, model, p.features, 2)


def casa_scoring(spark: SparkSession, data_dir: str, table: str = "rowlabel_casa_scores") -> DataFrame:
    """Score every account with the most accurate compared model (retrained on
    the train rows) and save one prediction per customer to a table."""
    p = prepared(spark, data_dir)
    models, rows = compare_models(spark, p)
    best = max(rows, key=lambda r: r[1])[0]
    scored = predictions(models[best], score_frame(_features(spark, data_dir), p.encoder), keep=(KEY,))
    save_table(scored.select(KEY, "prediction", "probability_1"), table, "parquet", fresh_path(spark, "casa_scores"))
    return spark.table(table)


def rule_threshold_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each account measure, the rule ``measure >= t`` that best picks out the high-CASA customers."""
    return best_thresholds(_features(spark, data_dir).dropDuplicates(), NUMERIC_FEATURES, F.col(LABEL) == 1)


def lapse_prediction_job(spark: SparkSession, data_dir: str, cutoff: str = "2024-05-11", end: str = "2024-11-11",
                         table: str = "rowlabel_lapse_scores") -> DataFrame:
    """Predict which customers stop ordering, from their orders up to a date.

    A forest learns from customers active in the year before ``cutoff``; one who has no order
    after it, up to ``end``, has lapsed. Today's customers, those active in the year before
    ``end``, are scored with features as of ``end`` and saved to a table. Returns the
    predictions for the held-out customers.
    """
    latest = load(spark, data_dir, "purchase_orders").withColumn("order_date", F.to_date("order_ts")).groupBy("order_id").agg(
        *[F.max_by(c, "ingested_at").alias(c) for c in ("customer_id", "order_date", "amount")])
    orders = materialize(latest.join(load(spark, data_dir, "customer_master").select("customer_id"), "customer_id", "left_semi"),
                         spark, "lapse-orders")
    vectors = VectorAssembler(inputCols=list(ORDER_FEATURES), outputCol="features")
    stayed = orders.where(F.col("order_date").between(F.date_add(F.lit(cutoff).cast("date"), 1), F.lit(end).cast("date")))
    stayed = stayed.select("customer_id", F.lit(0.0).alias("stayed")).distinct()
    known = order_features(orders, cutoff).join(stayed, "customer_id", "left").withColumn("label", F.coalesce("stayed", F.lit(1.0)))
    known = materialize(vectors.transform(known).select(KEY, "label", "features", is_held_out(KEY).alias("is_test")), spark, "lapse-training")
    model, _ = fit("random_forest", with_class_weights(known.where("NOT is_test"), "label"))
    today = predictions(model, vectors.transform(order_features(orders, end)), keep=(KEY,))
    save_table(today, table, path=fresh_path(spark, "lapse-scores"))
    return predictions(model, known.where("is_test")).select(KEY, F.col("label").alias("lapsed"), "prediction", "probability_1")


def ml_forest_tuning(spark: SparkSession, data_dir: str, folds: int = 3) -> DataFrame:
    """Forest size and depth chosen by 3-fold cross-validated accuracy on the
    train rows (folds by customer id); ties go to fewer trees, then lower depth."""
    p = prepared(spark, data_dir)
    train = _train(p).withColumn("fold", hash_bucket(KEY, "fold", folds).cast("int"))
    rf = estimator("random_forest")
    grid = (ParamGridBuilder().addGrid(rf.numTrees, [50, 100]).addGrid(rf.maxDepth, [5, 10]).build())
    cv = CrossValidator(estimator=rf, estimatorParamMaps=grid, foldCol="fold", parallelism=4,
                        evaluator=MulticlassClassificationEvaluator(metricName="accuracy"))
    with spread_over_cores(train.select("features", "label", "weight", "fold")) as rows:
        fitted = cv.fit(rows)
    rows = [(int(pm[rf.numTrees]), int(pm[rf.maxDepth]), float(m)) for pm, m in zip(grid, fitted.avgMetrics)]
    best = sorted(rows, key=lambda r: (-r[2], r[0], r[1]))[0]
    out = [(t, d, m, (t, d) == best[:2]) for t, d, m in rows]
    return spark.createDataFrame(out, "num_trees int, max_depth int, mean_accuracy double, chosen boolean")


RULE_TABLE_SCHEMA = ("scenario string, rule_id string, name string, priority int, condition string, classification string, "
                     "output_columns array<string>")


def tree_to_rules_job(spark: SparkSession, data_dir: str, scenario: str = "casa_tree", rule_table: str = "rowlabel_tree_rules",
                      label_table: str = "rowlabel_tree_labels") -> DataFrame:
    """The decision tree as labelling rules, with how often each is right on accounts kept from training.

    The rules are stored as a rule definition table. All accounts are then labelled with the
    stored rules, as any other scenario would be, and the labels saved as a table.
    """
    p = prepared(spark, data_dir)
    model, _ = fit("decision_tree", _train(p))
    names = {1: "High CASA", 0: "Not High CASA"}
    rules = tree_rules(spark, model, p.features, p.encoder, names, "CASA")
    rows = [(scenario, r.rule_id, r.rule_id, r.priority, r.condition, r.classification, None) for r in rules]
    save_table(spark.createDataFrame(rows, RULE_TABLE_SCHEMA).coalesce(1), rule_table, path=fresh_path(spark, "tree-rules"))

    stored = spark.table(rule_table).where(F.col("scenario") == scenario)
    accounts = with_split(_features(spark, data_dir).dropDuplicates())
    labelled = apply_rules(accounts, rules_from_table(stored, scenario), strict=True, trace=True).frame
    is_complete = F.forall(F.array(*NUMERIC_FEATURES), lambda v: v.isNotNull())
    save_table(labelled.select(KEY, "classification", F.col(WINNER_COLUMN).alias("rule_id"), LABEL, (F.col("is_test") & is_complete).alias("is_test")),
               label_table, path=fresh_path(spark, "tree-labels"))
    is_right = F.col("classification") == F.when(F.col(LABEL) == 1, names[1]).otherwise(names[0])
    tested = spark.table(label_table).where("is_test").groupBy("rule_id").agg(F.count("*").alias("matched"), F.count_if(is_right).alias("correct"))
    return stored.select("rule_id", "condition", "classification").join(tested, "rule_id", "left").fillna(0, ["matched", "correct"])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the steps with an exact result.

_TRAINING_SET = """
SELECT DISTINCT * FROM account_features
WHERE transaction_frequency IS NOT NULL AND average_balance IS NOT NULL AND interaction_score IS NOT NULL
  AND account_age_months IS NOT NULL AND product_holdings IS NOT NULL
"""
_IS_TEST = "(CAST('0x' || substr(md5('42:' || CAST(customer_id AS VARCHAR)), 1, 8) AS BIGINT) % 100 < 30)"

ML_SPLIT_SQL = f"SELECT customer_id, {_IS_TEST} AS is_test FROM ({_TRAINING_SET})"
ML_ONE_HOT_SQL = """
SELECT customer_id, CAST(COALESCE(customer_segment = 'B', false) AS INTEGER) AS customer_segment_B,
       CAST(COALESCE(customer_segment = 'C', false) AS INTEGER) AS customer_segment_C
FROM account_features
"""
ML_ASSEMBLE_SQL = f"""
SELECT customer_id,
       [CAST(account_age_months AS DOUBLE), CAST(transaction_frequency AS DOUBLE), CAST(average_balance AS DOUBLE),
        CAST(product_holdings AS DOUBLE), CAST(interaction_score AS DOUBLE),
        CAST(COALESCE(customer_segment = 'B', false) AS DOUBLE),
        CAST(COALESCE(customer_segment = 'C', false) AS DOUBLE)] AS features,
       CAST(high_casa_customer AS DOUBLE) AS label
FROM ({_TRAINING_SET})
"""
ML_CLASS_WEIGHTS_SQL = f"""
WITH t AS (SELECT * FROM ({_TRAINING_SET}) WHERE NOT {_IS_TEST}),
c AS (SELECT high_casa_customer AS label, CAST(count(*) AS BIGINT) AS rows FROM t GROUP BY 1)
SELECT label, rows, CAST((SELECT sum(rows) FROM c) AS DOUBLE) / (2 * rows) AS weight FROM c
"""
_PAIRS = """
(SELECT high_casa_customer AS label, CAST(product_holdings >= 2 AS BIGINT) AS prediction
 FROM (SELECT DISTINCT * FROM account_features))
"""
ML_ACCURACY_SQL = f"""
SELECT avg(CAST(label = prediction AS DOUBLE)) AS accuracy, CAST(count(*) AS BIGINT) AS rows FROM {_PAIRS}
"""
ML_CONFUSION_SQL = f"""
WITH g AS (SELECT l.v AS label, p.v AS prediction FROM (VALUES (0), (1)) l(v), (VALUES (0), (1)) p(v))
SELECT CAST(g.label AS BIGINT) AS label, CAST(g.prediction AS BIGINT) AS prediction,
       CAST(count(x.label) AS BIGINT) AS count
FROM g LEFT JOIN {_PAIRS} x ON x.label = g.label AND x.prediction = g.prediction
GROUP BY g.label, g.prediction
"""
ML_CLASS_REPORT_SQL = f"""
WITH x AS {_PAIRS},
per AS (
  SELECT c AS cls,
         CAST(count(*) FILTER (WHERE label = c AND prediction = c) AS DOUBLE) AS tp,
         CAST(count(*) FILTER (WHERE prediction = c) AS DOUBLE) AS pred,
         CAST(count(*) FILTER (WHERE label = c) AS DOUBLE) AS act
  FROM x, (VALUES (0), (1)) k(c) GROUP BY c),
m AS (SELECT cls, CASE WHEN pred = 0 THEN 0 ELSE tp / pred END AS p,
             CASE WHEN act = 0 THEN 0 ELSE tp / act END AS r, act FROM per),
f AS (SELECT CAST(cls AS VARCHAR) AS row_name, p AS precision, r AS recall,
             CASE WHEN p + r = 0 THEN 0 ELSE 2 * p * r / (p + r) END AS f1, CAST(act AS BIGINT) AS support FROM m)
SELECT * FROM f
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), CAST(sum(support) AS BIGINT) FROM f
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f1 * support) / sum(support), CAST(sum(support) AS BIGINT) FROM f
"""

#: every value of every measure tried as a threshold
RULE_THRESHOLD_SEARCH_SQL = """
WITH rows AS (SELECT DISTINCT * FROM account_features),
held AS (
  UNPIVOT (SELECT high_casa_customer AS label, account_age_months, transaction_frequency, average_balance, product_holdings, interaction_score FROM rows)
  ON account_age_months, transaction_frequency, average_balance, product_holdings, interaction_score INTO NAME measure VALUE threshold),
counted AS (SELECT measure, threshold, count(*) AS n, count(*) FILTER (label = 1) AS of_them FROM held GROUP BY ALL),
tried AS (SELECT measure, threshold, CAST(sum(n) OVER w AS BIGINT) AS matched, sum(of_them) OVER w AS hits,
                 (SELECT count(*) FROM rows WHERE high_casa_customer = 1) AS positives
          FROM counted WINDOW w AS (PARTITION BY measure ORDER BY threshold DESC))
SELECT measure, threshold, matched, hits / matched AS precision, CASE WHEN positives > 0 THEN hits / positives ELSE 0 END AS recall,
       2 * hits / (matched + positives) AS f1
FROM tried QUALIFY row_number() OVER (PARTITION BY measure ORDER BY f1 DESC, threshold) = 1
"""
