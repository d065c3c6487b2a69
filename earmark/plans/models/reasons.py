"""Suggest a commitment's reason code by classifying its note text."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earmark.functions.dates import utc_midnight
from earmark.operators.versions import get_latest_records
from earmark.plans.models.windows import get_training_cutoff
from earmark.plans.report.commitments import note_is_well_formed, note_piece
from earmark.scope import DEFAULT_SCOPE, Scope
from earmark.sources.scratch import materialize
from earmark.sources.warehouse import Warehouse

# Feature hashing fixes the number of weights per reason code, regardless of vocabulary size.
NUM_HASH_FEATURES = 2**15


def note_reason_suggestion(
    spark: SparkSession, source: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Suggest a reason code for each recent or uncoded commitment, using naive Bayes on its note's free text.

    A missing or wrong code drops a commitment from the report or matches it at the wrong level.
    """
    notes = HashingTF(
        inputCol="words",
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    ).transform(materialize(_tokenize_notes(Warehouse(spark, source, scope)), "notes"))
    training = notes.filter("is_training")
    scored = notes.filter("NOT is_training")
    reason_codes = sorted(
        code for (code,) in training.select("reason_code").distinct().collect()
    )
    if reason_codes:
        label = F.array_position(F.lit(reason_codes), F.col("reason_code")) - 1
        scored = NaiveBayes().fit(training.withColumn("label", label)).transform(scored)
        suggestion = F.lit(reason_codes)[F.col("prediction").cast("int")]
        confidence = F.array_max(vector_to_array(F.col("probability")))
    else:
        suggestion = F.lit(None).cast("int")
        confidence = F.lit(None).cast("double")
    return scored.select(
        "order_guid",
        "reason_code",
        suggestion.alias("suggested_reason_code"),
        confidence.alias("confidence"),
    )


def _tokenize_notes(warehouse: Warehouse) -> DataFrame:
    latest = get_latest_records(
        warehouse.table("commitments"),
        ["order_guid"],
        "loaded_at",
        filed_at=F.min("loaded_at"),
    )
    is_before_cutoff = F.col("filed_at") < F.lit(
        utc_midnight(get_training_cutoff(warehouse.scope))
    )
    return latest.filter(note_is_well_formed()).select(
        "order_guid",
        "reason_code",
        F.regexp_extract_all(F.lower(note_piece(1)), F.lit(r"\p{L}+"), 0).alias(
            "words"
        ),
        (is_before_cutoff & F.col("reason_code").isNotNull()).alias("is_training"),
    )
