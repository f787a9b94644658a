"""Toxicity scoring using gradient-boosted trees over dense features, with isotonic calibration.

The features are densities of offensive words, their proximity to second-person pronouns, and the rates
of capitals, punctuation and obfuscated spellings. A small English lexicon is built in, and a larger,
language-agnostic lexicon of words and stems is learnt from the labels. Training features are computed
out of fold: each document uses a lexicon learnt without its fold, which limits target leakage and
keeps the trees from relying on terms that do not generalise.
"""

import json
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from meterlake.llm.tasks import annotate, map_batches, scratch_tables
from meterlake.llm.toxic_features import (
    FOLDS,
    Lexicon,
    count_terms,
    out_of_fold_features,
    text_features,
)
from meterlake.llm.training import labelled_sample
from meterlake.operators.frames import fresh_name
from meterlake.sources.files import Location

THRESHOLD = 0.5
MAX_TRAINING_ROWS = 20_000
MAX_LEXICON_TERMS = 50_000


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. If trained on a single class, it has no trees and always predicts ``prior``."""

    prior: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``toxicity`` score from 0 to 1, based only on the text. Null text is scored as empty."""
        return self._scored(docs, "toxicity")

    def keep_harmless(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        score_col = fresh_name("toxicity")
        return (
            self._scored(docs, score_col)
            .filter(col(score_col) < threshold)
            .drop(score_col)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory. Metadata is written last so a partial save cannot be loaded."""
        metadata = {"prior": self.prior}
        if self.trees is not None:
            self.trees.save(f"{path}/trees")
            self.calibration.save(f"{path}/calibration")
            metadata |= {
                "terms": self.lexicon.terms.tolist(),
                "strengths": self.lexicon.strengths.tolist(),
            }
        Location(spark, f"{path}/model.json").publish_text(json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        metadata = json.loads(Location(spark, f"{path}/model.json").read_text())
        if "terms" not in metadata:
            return cls(metadata["prior"])
        lexicon = Lexicon(
            np.array(metadata["terms"], np.uint64),
            np.array(metadata["strengths"], np.int8),
        )
        trees = GBTClassificationModel.load(f"{path}/trees")
        return cls(
            metadata["prior"],
            lexicon,
            trees,
            IsotonicRegressionModel.load(f"{path}/calibration"),
        )

    def _scored(self, docs: DataFrame, name: str) -> DataFrame:
        if self.trees is None:
            return docs.withColumn(name, lit(self.prior))
        features_col, raw_col, calibrated_col = map(
            fresh_name, ("features", "raw", "calibrated")
        )
        featurise = partial(text_features, lexicon=self.lexicon, name=features_col)
        df = _with_tree_score(
            annotate(docs, featurise, f"{features_col} array<double>"),
            self.trees,
            features_col,
            raw_col,
        )
        params = {
            self.calibration.featuresCol: raw_col,
            self.calibration.predictionCol: calibrated_col,
        }
        scored_df = self.calibration.transform(df, params)
        return scored_df.withColumn(name, col(calibrated_col)).drop(
            features_col, raw_col, calibrated_col
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_lexicon_terms: int = MAX_LEXICON_TERMS,
    n_trees: int = 12,
    max_depth: int = 3,
    seed: int = 42,
) -> ToxicityModel:
    """Fit a model on at most ``max_training_rows`` rows of ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    One fold is held out for calibration and the trees are trained on the rest. Duplicate texts share a
    fold. Null labels are ignored; if there are no labels, every text scores 0.
    """
    with scratch_tables() as checkpoint:
        df = labelled_sample(docs, labels, "toxic", max_training_rows)
        df = checkpoint(
            df.selectExpr(
                "text", "int(label > 0) AS label", f"pmod(hash(text), {FOLDS}) AS fold"
            )
        )
        n_docs = np.zeros((FOLDS, 2))
        for fold, label, count in df.groupBy("fold", "label").count().collect():
            n_docs[fold, label] = count
        prior = float(n_docs[:, 1].sum() / max(n_docs.sum(), 1))
        if not n_docs[1:].sum(axis=0).all():
            return ToxicityModel(prior)

        terms, counts = _select_toxic_terms(df, prior, max_lexicon_terms)
        lexicons = [
            Lexicon.learn(
                terms, counts.sum(1) - counts[:, k], n_docs.sum(0) - n_docs[k]
            )
            for k in range(FOLDS)
        ]
        featurise = partial(out_of_fold_features, lexicons=lexicons)
        features_df = map_batches(
            df, featurise, "fold int, label int, features array<double>"
        )
        features_df = checkpoint(
            features_df.repartition(FOLDS, "fold").sortWithinPartitions(
                "features", "label"
            )
        )

        gbt = GBTClassifier(
            maxIter=n_trees,
            maxDepth=max_depth,
            stepSize=0.3,
            minInstancesPerNode=2,
            seed=seed,
        )
        trees = gbt.fit(
            features_df.filter("fold > 0").select(
                "label", array_to_vector("features").alias("features")
            )
        )
        holdout_df = _with_tree_score(
            features_df.filter("fold = 0"), trees, "features", "raw"
        ).select("raw", "label")
        # Add points on y = x so calibration stays close to the raw score where holdout data is sparse.
        identity_df = docs.sparkSession.range(0, 11, numPartitions=1).selectExpr(
            "id / 10", "id / 10"
        )
        calibration = IsotonicRegression(featuresCol="raw").fit(
            holdout_df.union(identity_df)
        )
        return ToxicityModel(
            prior,
            Lexicon.learn(terms, counts.sum(1), n_docs.sum(0)),
            trees,
            calibration,
        )


def _select_toxic_terms(
    sample_df: DataFrame, prior: float, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``max_terms`` terms overrepresented in toxic documents, with counts by fold and label."""
    count_cols = [
        f"{label}_{fold}" for fold in range(FOLDS) for label in ("clean", "toxic")
    ]
    counts_df = map_batches(
        sample_df,
        partial(count_terms, cells=count_cols),
        f"term long, {' int, '.join(count_cols)} int",
    )
    toxic_count = sum(map(col, count_cols[1::2]))
    total_count = sum(map(col, count_cols))
    top_terms = (
        counts_df.groupBy("term")
        .agg(*(F.sum(column).alias(column) for column in count_cols))
        .filter(
            (toxic_count >= 2)
            & (toxic_count >= (prior + (1 - prior) / 4) * total_count)
        )
        .orderBy(toxic_count.desc(), "term")
        .limit(max_terms)
        .toArrow()
    )
    counts = np.stack(
        [top_terms[column].to_numpy() for column in count_cols], axis=1
    ).reshape(-1, FOLDS, 2)
    return top_terms["term"].to_numpy().view(np.uint64), counts


def _with_tree_score(
    df: DataFrame, trees: GBTClassificationModel, features_col: str, name: str
) -> DataFrame:
    vector_col = fresh_name("vector")
    probability_col = fresh_name("probability")
    params = {trees.featuresCol: vector_col, trees.probabilityCol: probability_col}
    params |= {trees.rawPredictionCol: "", trees.predictionCol: ""}
    scored_df = trees.transform(
        df.withColumn(vector_col, array_to_vector(features_col)), params
    )
    return scored_df.withColumn(name, vector_to_array(probability_col)[1]).drop(
        vector_col, probability_col
    )
