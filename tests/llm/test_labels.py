import pytest
from pyspark.sql import functions as F

from tillroll.llm.labels import labelled_sample


def test_long_texts_do_not_end_the_sample(spark):
    docs = spark.range(10).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), F.when(F.col("id") < 5, 150).otherwise(20)).alias("text"))
    labels = docs.select("doc_id", F.lit(1).alias("toxic"))
    assert labelled_sample(docs, labels, "toxic", F.lit(True), characters=100) == (["x" * 20] * 5, [])
    with pytest.raises(ValueError):
        labelled_sample(docs, labels, "toxic", F.lit(True), characters=10)
