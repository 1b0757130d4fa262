"""Telling data, header, blank, trailer and malformed lines apart.

Reviewers label a small random share of lines. A decision tree (Spark MLlib,
JVM-side) learns the kinds from features computed with built-in expressions:
emptiness, the trailer pattern, how many of the target's column names the
line holds as words or substrings, the field count against the target's
data columns, position (first non-empty line), length and character mix.

Reviewed labels are few, and some kinds are rare, so the training set also
holds rule-labelled lines (weak labels from the same features, with a lower
weight): the tree learns where reviewers and rules agree and where the
reviewers correct the rules. Held-out quality comes from k-fold training:
each reviewed line is predicted by the model whose training fold excluded
it; every other line by a model trained on all reviewed lines.
"""

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.functions.fields import field_count
from lakeload.operators.headers import names_as_words
from lakeload.operators.records import clean_lines, first_nonempty_numbers
from lakeload.operators.charsets import decode_lines, detect_charsets
from lakeload.sources.catalog import data_column_counts, header_names
from lakeload.sources.landing import deliveries

KINDS = ("data", "header", "blank", "trailer", "malformed")
TRAILER = r"^TOTAL REGISTROS:\s*[0-9]+\z"
FEATURES = ("blank", "trailer", "word_hits", "substring_hits", "field_diff", "is_first",
            "has_header", "length", "digit_share", "letter_share", "upper_share")
FOLDS = 5
WEAK_WEIGHT = 0.2
WEAK_DATA_ROWS = 20_000


@dataclass
class LineKinds:
    predictions: DataFrame  # file_id, line_no, kind
    quality: DataFrame      # kind, n_labeled, n_correct, recall (plus an "all" row)


def line_features(lines: DataFrame, feeds: DataFrame, landed_files: DataFrame, columns: DataFrame) -> DataFrame:
    """Feature columns per line (``FEATURES``) and the rule kind ``weak_kind``."""
    dl = deliveries(feeds, landed_files)
    names = header_names(columns).withColumnRenamed("table_name", "target_table")
    counts = data_column_counts(columns).withColumnRenamed("table_name", "target_table")
    meta = dl.join(F.broadcast(names), "target_table", "left").join(F.broadcast(counts), "target_table", "left")
    meta = meta.select("file_id", "delimiter", "has_header", "names", "n_data_columns")
    cleaned = clean_lines(decode_lines(lines, detect_charsets(lines, landed_files)))
    firsts = first_nonempty_numbers(cleaned)
    # What is known of each file goes to its lines, so that a large file does not gather in one task.
    df = cleaned.join(F.broadcast(meta), "file_id", "left").join(F.broadcast(firsts), "file_id", "left")
    line = F.col("line")
    found = F.filter("names", lambda n: F.instr(F.upper(line), n) > 0)
    length = F.greatest(F.length(line), F.lit(1))
    feats = df.select(
        "file_id", "line_no",
        line.rlike(r"^\s*\z").cast("double").alias("blank"),
        F.trim(line).rlike(TRAILER).cast("double").alias("trailer"),
        F.coalesce(F.size(names_as_words(line, found)), F.lit(0)).cast("double").alias("word_hits"),
        F.coalesce(F.size(found), F.lit(0)).cast("double").alias("substring_hits"),
        F.coalesce(field_count(line, F.col("delimiter")) - F.col("n_data_columns"), F.lit(0)).cast("double").alias("field_diff"),
        (F.col("line_no") == F.col("first_line_no")).cast("double").alias("is_first"),
        F.coalesce(F.col("has_header").cast("double"), F.lit(0.0)).alias("has_header"),
        F.length(line).cast("double").alias("length"),
        (F.length(F.regexp_replace(line, r"[^0-9]+", "")) / length).alias("digit_share"),
        (F.length(F.regexp_replace(line, r"[^\p{L}]+", "")) / length).alias("letter_share"),
        (F.length(F.regexp_replace(line, r"[^\p{Lu}]+", "")) / length).alias("upper_share"),
    ).fillna(0.0, subset=list(FEATURES))
    weak = (
        F.when(F.col("blank") > 0, "blank").when(F.col("trailer") > 0, "trailer")
        .when(F.col("word_hits") >= 2, "header").when(F.col("field_diff") != 0, "malformed")
        .otherwise("data")
    )
    return feats.withColumn("weak_kind", weak)


def _pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexerModel.from_labels(sorted(KINDS), "kind", "label"),  # the same numbers whichever kinds occur
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        DecisionTreeClassifier(labelCol="label", featuresCol="features", weightCol="weight",
                               maxDepth=8, minInstancesPerNode=1, seed=7),
    ])


def _weak_rows(feats: DataFrame, labeled: DataFrame) -> DataFrame:
    """Rule-labelled lines: all rare-kind lines and a bounded share of data lines."""
    unl = feats.join(labeled.select("file_id", "line_no"), ["file_id", "line_no"], "left_anti")
    rare = unl.filter(F.col("weak_kind") != "data")
    n_data = unl.filter(F.col("weak_kind") == "data").count()
    frac = min(1.0, WEAK_DATA_ROWS / max(n_data, 1))
    data = unl.filter(F.col("weak_kind") == "data").sample(fraction=frac, seed=11)
    return rare.unionByName(data).withColumn("kind", F.col("weak_kind")).withColumn("weight", F.lit(WEAK_WEIGHT))


def classify_lines(lines: DataFrame, feeds: DataFrame, landed_files: DataFrame, columns: DataFrame,
                   labels: DataFrame) -> LineKinds:
    """Predicted kind of every line, and held-out agreement with the reviewers."""
    from lakeload.workspace import materialise

    feats = materialise(line_features(lines, feeds, landed_files, columns), "line-features")
    lab = labels.select("file_id", "line_no", "kind").dropDuplicates(["file_id", "line_no"])
    labeled = feats.join(lab, ["file_id", "line_no"]).withColumn("weight", F.lit(1.0)).withColumn(
        "fold", F.pmod(F.xxhash64("file_id", "line_no"), F.lit(FOLDS)))
    weak = materialise(_weak_rows(feats, labeled), "line-weak")
    to_kind = IndexToString(inputCol="prediction", outputCol="kind_pred",
                            labels=sorted(set(KINDS)))
    held_out = []
    for k in range(FOLDS):
        train = labeled.filter(F.col("fold") != k).drop("fold").unionByName(weak)
        model = _pipeline().fit(train)
        pred = to_kind.transform(model.transform(labeled.filter(F.col("fold") == k)))
        held_out.append(pred.select("file_id", "line_no", "kind", F.col("kind_pred")))
    held = held_out[0]
    for h in held_out[1:]:
        held = held.unionByName(h)
    held = materialise(held, "line-heldout")
    full = _pipeline().fit(labeled.drop("fold").unionByName(weak))
    rest = feats.join(lab.select("file_id", "line_no"), ["file_id", "line_no"], "left_anti")
    rest_pred = to_kind.transform(full.transform(rest.withColumn("kind", F.lit("data")).withColumn("weight", F.lit(1.0))))
    predictions = held.select("file_id", "line_no", F.col("kind_pred").alias("kind")).unionByName(
        rest_pred.select("file_id", "line_no", F.col("kind_pred").alias("kind")))
    per_kind = held.groupBy("kind").agg(
        F.count(F.lit(1)).alias("n_labeled"), F.count_if(F.col("kind") == F.col("kind_pred")).alias("n_correct"))
    overall = held.agg(F.lit("all").alias("kind"), F.count(F.lit(1)).alias("n_labeled"),
                       F.count_if(F.col("kind") == F.col("kind_pred")).alias("n_correct"))
    quality = per_kind.unionByName(overall).withColumn("recall", F.col("n_correct") / F.col("n_labeled"))
    return LineKinds(predictions=predictions, quality=quality)
