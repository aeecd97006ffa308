"""Sampling a corpus so that its tokens follow given shares of sources, languages and topics.

The tokens of each combination of the three are raked: their weights are scaled
to one dimension's target shares after another until all of them hold. A
document's expected number of copies is its combination's factor times a scale,
so that the expected tokens have the target shares. The scale is set so that the
sample holds a given share of the corpus; documents of rare combinations, which
would need more than one copy for that, are repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.row_keys import keyed, row_key
from barflow.session import shared_root

DIMENSIONS = ("source", "lang", "topic")

#: Kinds of content by surface form; the first that applies names the topic.
TOPICS = [
    ("legal", r"(?i)\blicen[cs]ed? |\bcopyright\b|all rights reserved"),
    ("contact", r"[\w.]+@[\w.]+\.\w+|\+\d+ \(\d+\)"),
    ("technical", r"(?i)\b(password|token|key|secret) ?= ?\S"),
    ("table", r"(\|[^|]*){8}"),
]


def topic_of(text: Column) -> Column:
    """The first of TOPICS that the text shows, else ``prose``; ``none`` without text."""
    topic = F.when(F.coalesce(F.trim(text), F.lit("")) == "", "none")
    for name, pattern in TOPICS:
        topic = topic.when(text.rlike(pattern), name)
    return topic.otherwise("prose")


def token_count(text: Column) -> Column:
    """Tokens estimated as a quarter of the characters, rounded up; 0 for null."""
    return F.coalesce(F.ceil(F.length(text) / 4), F.lit(0))


def tempered_shares(cells: DataFrame, dimension: str, power: float) -> DataFrame:
    """(value, share): each value's tokens to the given power, so that small ones gain; the shares add up to 1."""
    sizes = cells.groupBy(F.col(dimension).alias("value")).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("size"))
    return sizes.select("value", (F.col("size") / sizes.agg(F.sum("size")).first()[0]).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 1e-3, rounds: int = 50) -> DataFrame:
    """``cells`` with the column weight, whose sums follow the targets' shares in every dimension.

    Each target is (value, share). A value without a target gets no weight; null
    is a value like any other. Rounds end when no share changes by more than
    ``tolerance`` of itself, or after ``rounds`` if the targets contradict each
    other; the last dimension then holds exactly.
    """
    weights = cells.withColumn("weight", F.col("tokens").cast("double"))
    for _ in range(rounds):
        weights = weights.withColumn("before", F.col("weight"))
        for dimension, shares in targets.items():
            sums = weights.groupBy(F.col(dimension).alias("value")).agg(F.sum("weight").alias("sum"))
            factors = sums.join(shares, sums["value"].eqNullSafe(shares["value"]), "left").select(sums["value"], F.expr("if(sum > 0, coalesce(share, 0) / sum, 0)").alias("factor"))
            weights = weights.join(factors, weights[dimension].eqNullSafe(factors["value"])).withColumn("weight", F.col("weight") * F.col("factor")).drop("value", "factor")
        weights = weights.checkpoint()
        moved = weights.agg(F.max(F.abs(F.try_divide("weight", "before") - 1))).first()[0]
        weights = weights.drop("before")
        if moved is None or moved <= tolerance:
            break
    return weights


def scale_for(factors: DataFrame, kept: float) -> float:
    """The scale at which sampling each of ``factors`` (tokens, factor) with the chance min(1, scale * factor) keeps the share ``kept`` of the tokens.

    Tokens with factor 0 are in no sample and do not count. Each step solves for
    the scale with the chances that were cut to 1 so far; it never overshoots,
    so the search ends when no further one is cut.
    """
    some = factors.filter("factor > 0")
    total = some.agg(F.sum("tokens")).first()[0] or 0
    scale, whole = 0.0, -1
    while True:
        cut = F.col("factor") * F.lit(scale) >= 1
        n, full, rest = some.agg(F.count_if(cut), F.sum(F.when(cut, F.col("tokens"))), F.sum(F.when(~cut, F.col("tokens") * F.col("factor")))).first()
        if n == whole or not rest:
            return scale
        scale, whole = max(scale, (kept * total - (full or 0)) / rest), n


def mix(docs: DataFrame, power: float = 0.7, targets: dict[str, DataFrame] | None = None, seed: int = 0, kept: float = 0.9) -> DataFrame:
    """(doc_id, source, lang, topic, tokens, weight, probability, sampled, repeats) for every row.

    weight is the document's share of the raked token weights. The sample is
    expected to hold the share ``kept`` of the tokens, however rare the rarest
    source, language or topic is. repeats is how often to use the document, 0 if
    it is not sampled; with it, the expected tokens have the target shares. Without
    ``targets``, each dimension's shares are its tokens to ``power``. A draw
    depends on doc_id, text and seed alone: equal rows are sampled together,
    and a repeated run samples the same documents. Documents without text have
    no tokens and probability 0. Null sources and languages are values of their
    own.
    """
    shared_root(docs.sparkSession)
    text = F.col("text")
    rows = docs.select("doc_id", "source", "lang", topic_of(text).alias("topic"), token_count(text).alias("tokens"), F.xxhash64("doc_id", "text", F.lit(seed)).alias("draw")).checkpoint()
    cells = rows.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens")).filter("tokens > 0").checkpoint()
    weights = rake(cells, targets or {name: tempered_shares(cells, name, power) for name in DIMENSIONS})
    factors = weights.select(*(F.col(name).alias(f"cell_{name}") for name in DIMENSIONS), "tokens", (F.col("weight") / F.col("tokens")).alias("factor"))
    scale = scale_for(factors, kept)
    same = [rows[name].eqNullSafe(factors[f"cell_{name}"]) for name in DIMENSIONS]
    copies = F.coalesce(F.when(F.col("tokens") > 0, F.col("factor") * F.lit(scale)), F.lit(0.0))
    drawn = F.shiftrightunsigned("draw", 11) / F.lit(float(2**53))
    rows = rows.join(factors.drop("tokens"), same, "left").withColumn("copies", copies)
    repeats = F.floor("copies") + (drawn < F.col("copies") - F.floor("copies")).cast("long")
    weight = F.coalesce(F.col("factor") * F.col("tokens"), F.lit(0.0))
    return rows.select("doc_id", *DIMENSIONS, "tokens", weight.alias("weight"), F.least("copies", F.lit(1.0)).alias("probability"), (repeats > 0).alias("sampled"), repeats.alias("repeats"))


def mixture_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's calibrated chance and draw for a mixture that favours small sources, languages and topics."""
    return mix(spark.read.parquet(f"{data_dir}/documents.parquet"))


def sampled_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, text, lang, source, n_chars, weight, repeats) of the documents drawn for the mixture; rows sharing a doc_id go together, as do equal texts without one."""
    drawn = mix(keyed(docs)).groupBy("doc_id").agg(F.max("repeats").alias("repeats"), F.first("weight").alias("weight")).filter("repeats > 0")
    return docs.drop("weight", "repeats").join(drawn.withColumnRenamed("doc_id", "drawn_key"), row_key(docs) == F.col("drawn_key")).drop("drawn_key")
