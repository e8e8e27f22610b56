"""Predict an endpoint's profile from its MAC address, hostname and probe data."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    col,
    concat,
    decode,
    flatten,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    substring,
    transform,
    when,
)

from portledger.functions import mac
from portledger.plans.endpoints.listings import UNKNOWN_POLICY

# Labelled endpoints whose MAC address ends in one of these are held out of training to evaluate accuracy.
HOLDOUT_SUFFIXES = ("0", "1", "2")


def feature_tokens() -> Column:
    """Return the classifier's input tokens: the vendor OUI, hostname words and probe attributes."""
    vendor = when(mac.is_randomized("mac_address"), "random").otherwise(
        mac.oui(mac.normalize("mac_address"))
    )
    hostname_words = regexp_extract_all(
        lower("hostname"), lit(r"(?<![\p{L}0-9])\p{L}+(?![\p{L}0-9])"), 0
    )
    # Every byte is a character in Latin-1, so probe data that is not valid UTF-8 still decodes.
    probe_attributes = F.split(decode("probe_data", "ISO-8859-1"), ";")
    token_arrays = [
        array(concat(lit("maker:"), vendor)),
        transform(hostname_words, lambda word: concat(lit("host:"), word)),
    ]
    return flatten(array_compact(array(*token_arrays, probe_attributes)))


def predict_profiles(
    endpoints: DataFrame, num_features: int = 2**13, smoothing: float = 0.01
) -> DataFrame:
    """Return a `predicted` profile and its `confidence` for each unknown or held-out (`test`) endpoint.

    The model is naive Bayes over hashed tokens. It trains in one aggregation, and its size is `num_features` times
    the number of profiles, regardless of the number of endpoints.
    """
    tokenized_df = endpoints.select(
        "mac_address",
        nullif("endpoint_policy", lit(UNKNOWN_POLICY)).alias("actual"),
        feature_tokens().alias("clues"),
    )
    is_training = col("actual").isNotNull() & ~substring("mac_address", -1, 1).isin(
        *HOLDOUT_SUFFIXES
    )
    train_df = tokenized_df.where(is_training)
    inference_df = tokenized_df.where(~is_training)
    if train_df.isEmpty():
        predictions = train_df.withColumns(
            {"predicted": col("actual"), "confidence": lit(0.0)}
        )
    else:
        label_indexer = StringIndexer(
            inputCol="actual", outputCol="label", stringOrderType="alphabetAsc"
        ).fit(train_df)
        stages = [
            HashingTF(
                inputCol="clues",
                outputCol="features",
                numFeatures=num_features,
                binary=True,
            ),
            NaiveBayes(smoothing=smoothing),
            IndexToString(
                inputCol="prediction",
                outputCol="predicted",
                labels=label_indexer.labelsArray[0],
            ),
        ]
        predictions = (
            Pipeline(stages=stages)
            .fit(label_indexer.transform(train_df))
            .transform(inference_df)
        )
        predictions = predictions.withColumn(
            "confidence", array_max(vector_to_array(col("probability")))
        )
    split = when(col("actual").isNull(), "unknown").otherwise("test")
    return predictions.select(
        "mac_address", split.alias("split"), "actual", "predicted", "confidence"
    )
