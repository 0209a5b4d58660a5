"""A text classifier that learns the logger categories from messages the rules already match.

Messages are reduced to their shape (digit runs masked), tokenised on
non-word characters, expanded with word pairs, hashed into a sparse count
vector and fed to multinomial naive Bayes.  Training and scoring are Spark ML
stages, so both scale with the number of messages.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, NGram, RegexTokenizer, SQLTransformer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_FEATURES = 1 << 18


def _pipeline(label_col: str, text_col: str) -> Pipeline:
    shape = SQLTransformer(statement=f"SELECT *, regexp_replace(lower({text_col}), '[0-9]+', '0') AS _shape FROM __THIS__")
    tok = RegexTokenizer(inputCol="_shape", outputCol="_words", pattern="[^a-z0-9]+", minTokenLength=1)
    pairs = NGram(n=2, inputCol="_words", outputCol="_pairs")
    tf_words = HashingTF(inputCol="_words", outputCol="_tf_words", numFeatures=NUM_FEATURES)
    tf_pairs = HashingTF(inputCol="_pairs", outputCol="_tf_pairs", numFeatures=NUM_FEATURES)
    from pyspark.ml.feature import VectorAssembler

    features = VectorAssembler(inputCols=["_tf_words", "_tf_pairs"], outputCol="_features")
    index = StringIndexer(inputCol=label_col, outputCol="_label", handleInvalid="keep")
    nb = NaiveBayes(featuresCol="_features", labelCol="_label", predictionCol="_prediction", smoothing=0.1, modelType="multinomial")
    return Pipeline(stages=[shape, tok, pairs, tf_words, tf_pairs, features, index, nb])


def fit(train: DataFrame, label_col: str = "category", text_col: str = "message") -> PipelineModel:
    return _pipeline(label_col, text_col).fit(train)


def predict(model: PipelineModel, df: DataFrame, out: str = "predicted") -> DataFrame:
    """Add ``out``: the predicted category of each row's message."""
    labels = model.stages[-2].labels
    scored = model.transform(df)
    back = IndexToString(inputCol="_prediction", outputCol=out, labels=labels)
    res = back.transform(scored)
    return res.drop(*[c for c in res.columns if c.startswith("_")])
