"""Page subject classification by label propagation over the link graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.ranks import DAMPING
from linkloom.operators.matrix import BOTH_WAYS
from linkloom.operators.network import Network
from linkloom.operators.rank_variants import ranks_per_group
from linkloom.operators.ranking import validate_settings


def propagate_subject_labels(
    pairs: DataFrame, labels: DataFrame, iterations: int = 5, damping: float = DAMPING
) -> DataFrame:
    """Predict each node's ``subject`` with a ``confidence`` score.

    Uses label spreading (Zhou et al., 2004): one random walk per subject restarts at the pages
    labelled with that subject and follows links in both directions. Each node is assigned its
    highest-scoring subject, and the confidence is that subject's share of the node's total score.
    Nodes that no walk reaches default to the most frequent subject, with confidence 0.
    """
    validate_settings(iterations, damping)
    with Network.from_pairs(pairs) as network:
        scratch = network.scratch
        train_labels = labels.filter("NOT held_out AND subject IS NOT NULL").select(
            "title", "subject"
        )
        seeds = scratch.save(
            network.identify(train_labels).withColumn("rank", F.lit(1.0))
        )
        linked_pairs = network.couples()
        # Compare at single precision so that ties don't depend on summation order.
        rank_desc_key = F.struct(-F.col("rank").cast("float"), "subject")
        predictions = (
            ranks_per_group(
                network.nodes,
                linked_pairs,
                seeds,
                "subject",
                iterations,
                damping,
                BOTH_WAYS,
            )
            .groupBy("id")
            .agg(
                F.min_by("subject", rank_desc_key).alias("subject"),
                F.round(F.try_divide(F.max("rank"), F.sum("rank")), 6).alias(
                    "confidence"
                ),
            )
        )
        default_subject = seeds.agg(F.mode("subject", deterministic=True)).first()[0]
        return scratch.keep(
            network.titled(predictions, "left").select(
                "title",
                F.coalesce("subject", F.lit(default_subject)).alias("subject"),
                F.coalesce("confidence", F.lit(0.0)).alias("confidence"),
            )
        )


def evaluate_subjects(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row with the number of held-out pages and the prediction accuracy on them."""
    held_out = labels.filter("held_out AND subject IS NOT NULL")
    return predictions.join(
        held_out.selectExpr("title", "subject AS truth"), "title"
    ).selectExpr("count(*) AS held_out_pages", "avg(int(subject = truth)) AS accuracy")


def predict_and_evaluate_subjects(
    pairs: DataFrame, labels: DataFrame, output_path: str
) -> DataFrame:
    """Predict each node's subject and write held-out ``quality`` metrics under ``output_path``."""
    predictions = propagate_subject_labels(pairs, labels)
    evaluate_subjects(predictions, labels).write.mode("overwrite").json(
        f"{output_path}/quality"
    )
    return predictions
