"""A toxicity classifier: gradient-boosted trees on dense features, calibrated by isotonic regression."""

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolag.llm.examples import sample_examples
from metrolag.llm.rows import deduplicate_by_key, temp_column_names, text_or_empty
from metrolag.llm.toxicity_features import Lexicon
from metrolag.sources import folders
from metrolag.workspace import Scratch

MIN_SCORE = 0.5

# One in this many examples is held out from tree training for calibration.
_CALIBRATION_SHARE = 5

# Target feature rows per boosting task, since every level of every tree runs as a separate Spark job.
_ROWS_PER_TASK = 10_000


def _with_tree_score(
    df: DataFrame, trees: GBTClassificationModel, features_col: str, output_col: str
) -> DataFrame:
    params = {trees.featuresCol: features_col, trees.probabilityCol: output_col}
    predictions = trees.transform(
        df, params | {trees.rawPredictionCol: "", trees.predictionCol: ""}
    )
    return predictions.withColumn(output_col, vector_to_array(F.col(output_col))[1])


def _fit_calibration(
    examples: DataFrame, trees: GBTClassificationModel
) -> IsotonicRegressionModel:
    """Fit a mapping from tree scores to observed toxic rates. Two fixed endpoints ensure it always covers 0 to 1."""
    observed = _with_tree_score(examples, trees, "features", "raw").select(
        "raw", "label"
    )
    endpoints = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id)", "double(id)"
    )
    return IsotonicRegression(featuresCol="raw").fit(observed.union(endpoints))


@dataclass(frozen=True)
class ToxicityClassifier:
    """The learned lexicon, tree model and calibration model. The models are None unless training saw both classes."""

    lexicon: Lexicon
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 30_000,
        trees: int = 25,
        max_depth: int = 3,
    ) -> "ToxicityClassifier":
        """Train on a sample of up to ``max_examples`` rows of ``labels`` (``doc_id`` and ``label``, 1 for toxic).

        Texts are deduplicated first; otherwise every rare word in a repeated text would look predictive.
        """
        with Scratch() as scratch:
            sampled = sample_examples(docs, labels, max_examples).withColumn(
                "text_hash", F.xxhash64("text")
            )
            examples = scratch.store(deduplicate_by_key(sampled, "text_hash"))
            lexicon = Lexicon.learn(examples)
            features = array_to_vector(
                lexicon.features(docs.sparkSession, F.col("text"), F.col("label"))
            )
            features_df = scratch.store(
                examples.select("lot", "label", features.alias("features"))
            )
            features_df = features_df.coalesce(
                features_df.count() // _ROWS_PER_TASK + 1
            ).sortWithinPartitions("lot")
            is_holdout = F.col("lot") % _CALIBRATION_SHARE == 0
            train_df = features_df.filter(~is_holdout)
            if train_df.select("label").distinct().count() < 2:
                return cls(lexicon)
            model = GBTClassifier(
                maxIter=trees, maxDepth=max_depth, maxBins=128, stepSize=0.2, seed=0
            ).fit(train_df)
            return cls(
                lexicon, model, _fit_calibration(features_df.filter(is_holdout), model)
            )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the lexicon and any fitted models to a new directory."""
        spark.createDataFrame(self.lexicon.counts).write.parquet(f"{path}/lexicon")
        folders.write_metadata(
            spark, f"{path}/lexicon.json", {"base_rate": self.lexicon.base_rate}
        )
        if self.trees is not None:
            self.trees.save(f"{path}/trees")
            self.calibration.save(f"{path}/calibration")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityClassifier":
        base_rate = folders.read_metadata(spark, f"{path}/lexicon.json")["base_rate"]
        lexicon = Lexicon(spark.read.parquet(f"{path}/lexicon").toArrow(), base_rate)
        if not folders.exists(spark, f"{path}/trees"):
            return cls(lexicon)
        trees = GBTClassificationModel.load(f"{path}/trees")
        return cls(lexicon, trees, IsotonicRegressionModel.load(f"{path}/calibration"))

    def score(self, docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
        """Add ``score``, the probability that a text is toxic, and ``predicted``, 1 if ``score >= min_score``.

        Scores depend only on the full text, so duplicate rows get identical results. Texts that are null or have no
        words are scored on all-zero features. Without a tree model, every text gets the base rate, which is 0 if
        there were no examples. All rows and other columns are preserved, output columns overwrite existing columns
        of the same name, and empty input returns no rows.
        """
        if self.trees is None:
            scored = docs.withColumn("score", F.lit(self.lexicon.base_rate))
        else:
            features_col, raw_col, calibrated_col = temp_column_names(docs, 3)
            features_df = docs.withColumn(
                features_col,
                array_to_vector(
                    self.lexicon.features(docs.sparkSession, text_or_empty())
                ),
            )
            params = {
                self.calibration.featuresCol: raw_col,
                self.calibration.predictionCol: calibrated_col,
            }
            calibrated = self.calibration.transform(
                _with_tree_score(features_df, self.trees, features_col, raw_col), params
            )
            scored = calibrated.withColumn("score", F.col(calibrated_col)).drop(
                features_col, raw_col, calibrated_col
            )
        return scored.withColumn("predicted", (F.col("score") >= min_score).cast("int"))
