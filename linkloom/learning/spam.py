"""Link spam detection using only link-based features (based on Becchetti et al., 2008)."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.link_counts import count_mutual_links
from linkloom.operators.network import Network, symmetrize_edges
from linkloom.operators.triangles import count_network_triangles
from linkloom.runtime.ordering import with_position
from linkloom.runtime.scratch import Scratch
from linkloom.runtime.skew import salted_join

# Per-page features. Each is also averaged over the page's in-neighbours and its out-neighbours.
BASE_FEATURE_EXPRS = {
    "out_size": "log1p(out_links)",
    "in_size": "log1p(in_links)",
    "returned": "coalesce(returned_share, 0)",
    "clustering": "clustering",
    "triangle_size": "log1p(triangles)",
}
FEATURES = [
    f"{prefix}{name}"
    for prefix in ("", "source_", "target_")
    for name in BASE_FEATURE_EXPRS
]

DEFAULT_SPAM_SCORE = 0.5


def build_link_features(pairs: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` per node. Link farms appear as dense mutual links among low-degree pages."""
    with Network.from_pairs(pairs) as network:
        triangle_counts = count_network_triangles(network)
        base_features = network.scratch.save(
            triangle_counts.join(
                count_mutual_links(network.edges, node="id"), "id"
            ).selectExpr(
                "id",
                "title",
                *(f"{expr} AS {name}" for name, expr in BASE_FEATURE_EXPRS.items()),
            )
        )
        edge_features = salted_join(
            symmetrize_edges(network.links_between_pages(), "forward"),
            base_features.selectExpr("id AS src", *BASE_FEATURE_EXPRS),
            "src",
        )
        direction_filters = {"source": "forward", "target": "NOT forward"}
        # Unlike ``avg``, these means share one count per direction, which keeps shuffled rows small.
        mean_exprs = (
            F.expr(
                f"try_divide(sum(if({condition}, {name}, 0)), count_if({condition})) AS {prefix}_{name}"
            )
            for prefix, condition in direction_filters.items()
            for name in BASE_FEATURE_EXPRS
        )
        neighbour_features = edge_features.groupBy(F.col("dst").alias("id")).agg(
            *mean_exprs
        )
        features = base_features.join(neighbour_features, "id", "left").select(
            "title", *FEATURES
        )
        return network.scratch.keep(features.fillna(0.0))


def train_spam_model(features: DataFrame, labels: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression on the training split. Return ``None`` if either class is missing."""
    train_split = labels.filter("NOT held_out AND is_spam IS NOT NULL")
    train_labels = train_split.selectExpr("title", "double(is_spam) AS label")
    with Scratch(features.sparkSession) as scratch:
        examples = scratch.save(features.join(train_labels, "title"))
        if examples.select("label").distinct().count() < 2:
            return None
        stages = [
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            LogisticRegression(regParam=0.01, maxIter=30),
        ]
        return Pipeline(stages=stages).fit(examples)


def score_spam(features: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Return each node's ``spam_score`` in [0, 1], or ``DEFAULT_SPAM_SCORE`` if there is no model."""
    if model is None:
        return features.select("title", F.lit(DEFAULT_SPAM_SCORE).alias("spam_score"))
    spam_probability = F.round(vector_to_array(F.col("probability"))[1], 6)
    return model.transform(features).select(
        "title", spam_probability.alias("spam_score")
    )


def evaluate_spam_scores(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row with the held-out class counts and ROC AUC. Tied scores get half credit."""
    held_out_scores = scores.join(
        labels.filter("held_out AND is_spam IS NOT NULL"), "title"
    )
    score_groups = (
        with_position(
            held_out_scores.select("spam_score", "title", "is_spam"),
            ["spam_score", "title"],
        )
        .groupBy("spam_score")
        .agg(
            F.avg("position").alias("place"),
            F.count_if("is_spam").alias("spam"),
            F.count_if(~F.col("is_spam")).alias("sound"),
        )
    )
    totals = score_groups.selectExpr(
        "sum(spam) AS spam_pages",
        "sum(sound) AS sound_pages",
        "sum(place * spam) AS places",
    )
    mann_whitney_u = "places - spam_pages * (spam_pages + 1d) / 2"
    return totals.selectExpr(
        "spam_pages",
        "sound_pages",
        f"try_divide({mann_whitney_u}, double(spam_pages) * sound_pages) AS auc",
    )


def train_and_score_spam(
    pairs: DataFrame, labels: DataFrame, output_path: str
) -> DataFrame:
    """Train and score all nodes, saving the ``model`` and held-out ``quality`` to ``output_path``."""
    with Scratch(pairs.sparkSession) as scratch:
        features = build_link_features(pairs)
        model = train_spam_model(features, labels)
        if model is not None:
            model.write().overwrite().save(f"{output_path}/model")
        scores = scratch.keep(score_spam(features, model))
        evaluate_spam_scores(scores, labels).write.mode("overwrite").json(
            f"{output_path}/quality"
        )
        return scores


def score_with_saved_model(pairs: DataFrame, output_path: str) -> DataFrame:
    """Score any link table with the model saved by ``train_and_score_spam``. Requires no labels."""
    model = PipelineModel.load(f"{output_path}/model")
    return score_spam(build_link_features(pairs), model)
