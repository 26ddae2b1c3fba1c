"""Text classifier for complaint severity."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, SQLTransformer, StringIndexer
from pyspark.sql import DataFrame

from wardlens.models.candidates import ANSWER, LABEL
from wardlens.models.encoding import FEATURES

# Uppercase before lowercasing so letters such as sharp s and final sigma match their capitals.
_TOKENIZE_SQL = r"""
SELECT *, array_append(
    regexp_extract_all(lower(upper(coalesce(description, ''))), r'(?U)\w+', 0),
    concat('category=', coalesce(category, ''))
) AS _terms
FROM __THIS__
"""


def fit_text_model(df: DataFrame) -> PipelineModel:
    """Fit a ``severity`` classifier on ``category`` and the words of the full ``description``.

    Feature hashing needs no vocabulary and naive Bayes trains in one pass, so the model size
    and cost per row are independent of the corpus size.
    """
    label_indexer = StringIndexer(inputCol="severity", outputCol=LABEL).fit(df)
    if not label_indexer.labels:
        raise ValueError("there are no graded complaints to learn from")
    stages = [
        SQLTransformer(statement=_TOKENIZE_SQL),
        HashingTF(
            inputCol="_terms", outputCol=FEATURES, numFeatures=2**16, binary=True
        ),
        NaiveBayes(featuresCol=FEATURES, labelCol=LABEL, smoothing=0.1),
        IndexToString(
            inputCol="prediction", outputCol=ANSWER, labels=label_indexer.labels
        ),
    ]
    return Pipeline(stages=stages).fit(label_indexer.transform(df))
