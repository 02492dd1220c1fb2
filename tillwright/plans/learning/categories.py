"""Predict product categories with naive Bayes on the words in product names.

The model is a table of counts, trained by aggregation and applied with a join, so it scales to any vocabulary size.
Products are split into folds and predicted out-of-fold, so a product's own label never leaks into its prediction.
A prediction that differs from the label flags the product for review.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwright.operators.ranking import least_per_group
from tillwright.operators.skew import lookup_join
from tillwright.workspace import materialize

NUM_FOLDS = 5
# Pseudo-count added to each word, distributed across categories according to their priors.
SMOOTHING = 5.0


def predict_categories(products: DataFrame) -> DataFrame:
    """Return each product's stored ``categoria``, its ``predicted`` category and the model's ``confidence``."""
    with_folds = products.select(
        "codigo",
        "categoria",
        "nombre",
        F.pmod(F.hash("codigo"), F.lit(NUM_FOLDS)).alias("fold"),
    )
    name_tokens = F.array_distinct(
        F.regexp_extract_all(
            F.lower(F.upper("nombre")), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
        )
    )
    # Add an empty sentinel token to every product. Its counts give the category sizes.
    words = with_folds.select(
        "codigo",
        "categoria",
        "fold",
        F.explode(F.array_append(name_tokens, "")).alias("word"),
    )

    scores = (
        lookup_join(
            words.drop("categoria"),
            materialize(_compute_word_weights(words)),
            ["fold", "word"],
        )
        .groupBy("codigo", "predicted", "prior")
        .agg((F.log("prior") + F.sum("evidence")).alias("score"))
        .withColumn("best", F.max("score").over(Window.partitionBy("codigo")))
    )
    # Categories that share no word with a product keep their prior and contribute to the normalising constant.
    unmatched_mass = F.greatest(1 - F.sum("prior"), F.lit(0.0)) * F.exp(-F.max("best"))
    predictions = scores.groupBy("codigo").agg(
        F.min_by("predicted", F.struct(-F.round("score", 9), "predicted")).alias(
            "predicted"
        ),
        F.round(
            1 / (F.sum(F.exp(F.col("score") - F.col("best"))) + unmatched_mass), 9
        ).alias("confidence"),
    )
    return products.select("codigo", "categoria").join(predictions, "codigo", "left")


def _compute_word_weights(words: DataFrame) -> DataFrame:
    """Compute the weight of each observed word-category pair for each fold, training on the other folds."""
    other_folds = F.array_remove(F.lit(list(range(NUM_FOLDS))), F.col("fold"))
    counts = materialize(
        words.filter(F.isnotnull("categoria"))
        .groupBy("fold", "word", "categoria")
        .count()
        .withColumn("fold", F.explode(other_folds))
        .groupBy("fold", "word", F.col("categoria").alias("predicted"))
        .agg(F.sum("count").alias("seen"))
    )
    category_sizes = counts.filter(F.col("word") == "")
    priors = lookup_join(
        category_sizes,
        category_sizes.groupBy("fold").agg(F.sum("seen").alias("labelled")),
        "fold",
    ).selectExpr("fold", "predicted", "seen / labelled AS prior")
    # Weight each word by the probability that two products containing it share a category.
    # This downweights uninformative words such as pack sizes.
    word_count = F.col("seen").cast("double")
    word_window = Window.partitionBy("fold", "word")
    word_total = F.sum(word_count).over(word_window)
    agreement = (F.sum(word_count * (word_count - 1)).over(word_window) + 1) / (
        word_total * (word_total - 1) + 2
    )
    weight = agreement * F.log1p(word_count / (SMOOTHING * F.col("prior")))
    counts_with_priors = lookup_join(
        counts.filter(F.col("word") != ""), priors, ["fold", "predicted"]
    )
    word_weights = counts_with_priors.select(
        "fold", "word", "predicted", "prior", weight.alias("evidence")
    )
    majority_class = least_per_group(priors, ["fold"], [-F.col("prior"), "predicted"])
    return word_weights.unionByName(
        majority_class.withColumns({"word": F.lit(""), "evidence": F.lit(0.0)})
    )
