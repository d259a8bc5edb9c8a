"""Text models for complaint narratives: product classification and theme clustering."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    IDF,
    HashingTF,
    IndexToString,
    Normalizer,
    StopWordsRemover,
    StringIndexer,
)
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    row_number,
    sort_array,
    struct,
    trim,
)

from tillstone.functions.calendar import year_month
from tillstone.functions.parsing import parse_date
from tillstone.operators.joins import lookup_join
from tillstone.sources.scratch import materialize, materialize_with_metrics
from tillstone.sources.tables import empty_table

_NUM_HASH_FEATURES = 1 << 16
_TERMS_PER_THEME = 6


def _tokenize_narrative() -> Column:
    """Split the full narrative into distinct lowercase tokens."""
    tokens = regexp_extract_all(lower("narrative"), lit(r"\p{L}{2,}"), 0)
    return array_distinct(tokens)


def product_label() -> Column:
    """Trim and lowercase the product, since case and whitespace vary in the exports."""
    return lower(trim("product"))


def with_predicted_product(training: DataFrame, complaints: DataFrame) -> DataFrame:
    """Add `predicted_product` using a naive Bayes classifier fitted on the training narratives.

    The prediction depends only on the narrative, and is null if there are no usable training rows.
    """
    examples = training.select(
        _tokenize_narrative().alias("words"), product_label().alias("product")
    ).dropna()
    if examples.isEmpty():
        return complaints.withColumn("predicted_product", lit(None).cast("string"))
    model = Pipeline(
        stages=[
            StringIndexer(inputCol="product", outputCol="label"),
            HashingTF(
                inputCol="words", outputCol="features", numFeatures=_NUM_HASH_FEATURES
            ),
            NaiveBayes(smoothing=0.01),
        ]
    ).fit(examples)
    indexer, hasher, classifier = model.stages
    decoder = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=indexer.labels
    )
    predictions = classifier.transform(
        hasher.transform(complaints.withColumn("words", _tokenize_narrative()))
    )
    return decoder.transform(predictions).select(
        *complaints.columns, col("predicted").alias("predicted_product")
    )


def with_themes(
    complaints: DataFrame, themes: int = 20, max_doc_freq: float = 0.15
) -> DataFrame:
    """Replace each narrative with its `theme_no` and that theme's distinctive `theme_terms`.

    Themes are k-means clusters of L2-normalised TF-IDF vectors. Feature hashing lets every
    recurring term contribute regardless of vocabulary size. Terms are ignored if they occur in only
    one narrative, or in a fraction of narratives above `max_doc_freq` (boilerplate). A narrative
    with no remaining terms has a null theme.
    """
    passthrough_cols = complaints.drop("narrative").columns
    remover = StopWordsRemover(inputCol="words", outputCol="terms", locale="en_US")
    documents, metrics = materialize_with_metrics(
        remover.transform(complaints.withColumn("words", _tokenize_narrative())).select(
            *passthrough_cols, "terms", monotonically_increasing_id().alias("document")
        ),
        narratives=count("*"),
    )
    doc_terms = documents.select("document", explode("terms").alias("term"))
    in_doc_freq_range = col("count").between(
        2, max(2, max_doc_freq * metrics["narratives"])
    )
    vocabulary = materialize(
        doc_terms.groupBy("term").count().filter(in_doc_freq_range)
    )
    filtered_docs, metrics = materialize_with_metrics(
        lookup_join(doc_terms, vocabulary, ["term"], "left_semi")
        .groupBy("document")
        .agg(collect_list("term").alias("terms")),
        narratives=count("*"),
    )
    if not metrics["narratives"]:
        empty_themes = empty_table(
            complaints.sparkSession, "theme_no int, theme_terms string"
        )
        return documents.select(*passthrough_cols).unionByName(
            empty_themes, allowMissingColumns=True
        )

    model = Pipeline(
        stages=[
            HashingTF(
                inputCol="terms", outputCol="counts", numFeatures=_NUM_HASH_FEATURES
            ),
            IDF(inputCol="counts", outputCol="weights"),
            Normalizer(inputCol="weights", outputCol="features"),
            KMeans(k=themes, seed=0, tol=1e-3, solver="row", predictionCol="theme_no"),
        ]
    ).fit(filtered_docs)
    clustered = materialize(
        model.transform(filtered_docs).select("document", "terms", "theme_no")
    )
    top_terms = materialize(_theme_terms(clustered, vocabulary, metrics["narratives"]))
    doc_themes = lookup_join(clustered.drop("terms"), top_terms, ["theme_no"])
    return documents.join(doc_themes, "document", "left").select(
        *passthrough_cols, "theme_no", "theme_terms"
    )


def _theme_terms(
    clustered: DataFrame, vocabulary: DataFrame, num_docs: int
) -> DataFrame:
    """Return each theme's top terms, by relative document frequency inside minus outside it."""
    sizes = materialize(clustered.groupBy("theme_no").agg(count("*").alias("size")))
    doc_terms = clustered.select("theme_no", explode("terms").alias("term"))
    counts = doc_terms.groupBy("theme_no", "term").agg(count("*").alias("own"))
    term_count, size = col("own"), col("size")
    score = term_count / size - (col("count") - term_count) / greatest(
        num_docs - size, lit(1)
    )
    rank = row_number().over(
        Window.partitionBy("theme_no").orderBy(score.desc(), "term")
    )
    ranked_terms = sort_array(collect_list(struct("place", "term")))["term"]
    return (
        lookup_join(
            counts.join(vocabulary, "term"), sizes, ["theme_no"], key_source=doc_terms
        )
        .withColumn("place", rank)
        .filter(col("place") <= _TERMS_PER_THEME)
        .groupBy("theme_no")
        .agg(array_join(ranked_terms, ", ").alias("theme_terms"))
    )


def monthly_themes(complaints: DataFrame) -> DataFrame:
    """Count narratives by theme, product and month. Unparseable dates get a null month."""
    with_month = complaints.select(
        product_label().alias("product"),
        year_month(parse_date(col("date_received"))).alias("year_month"),
        "narrative",
    )
    return (
        with_themes(with_month)
        .groupBy("theme_no", "theme_terms", "product", "year_month")
        .agg(count("*").alias("complaint_count"))
    )
