"""Text quality by a sparse ensemble of rules.

1. Statistics of each text (length, shares of signs and capitals, repetition) are column
   expressions.
2. Small decision trees are grown on labelled documents.  Every path from a root to a node is
   a rule: a conjunction of limits on statistics.
3. A logistic model with a lasso penalty weighs the rules and sets most weights to zero.
4. The rules left become one column expression, so scoring runs inside the scan of the text
   and needs neither Python nor a model server.

Fitting uses at most ``SAMPLE`` labelled documents, chosen by a hash of their id; more would
not change rules of this size.  Scoring reads every document in full.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopaudit.llm.staging import staged

SAMPLE = 20_000
TREES, DEPTH = 16, 3
LASSO = 0.001
THRESHOLD = 0.7
_SIGNS = r"[!#$%&*+<=>@^_`{|}~\\/]+"


def with_statistics(docs: DataFrame, text_col: str) -> DataFrame:
    """``docs`` with a struct ``__stats``; the text is split into words once for all of them."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    stats = statistics(F.col("__text"), F.col("__words"))
    return (docs.withColumns({"__text": text, "__words": F.split(text, " ")})
            .withColumn("__stats", F.struct(*(c.alias(n) for n, c in stats.items())))
            .drop("__text", "__words"))


def statistics(text: Column, words: Column) -> dict[str, Column]:
    """What the rules may ask about a text."""
    size = F.greatest(F.length(text), F.lit(1)).cast("double")
    count = F.size(words).cast("double")

    def share(rest: Column) -> Column:
        return 1.0 - (F.length(rest) + F.when(F.length(text) == 0, 1).otherwise(0)) / size

    pairs = F.zip_with(words, F.slice(words, F.lit(2), F.size(words)), lambda a, b: a == b)
    return {
        "words": F.when(F.length(text) > 0, count).otherwise(0.0),
        "word_length": F.length(text) / count,
        "signs": share(F.regexp_replace(text, _SIGNS, "")),
        "bars": share(F.replace(text, F.lit("|"), F.lit(""))),
        "digits": share(F.regexp_replace(text, "[0-9]+", "")),
        "stops": share(F.regexp_replace(text, "[.,]+", "")),
        "capitals": share(F.regexp_replace(text, r"\p{Lu}+", "")),
        "distinct": F.size(F.array_distinct(words)) / count,
        "repeated": F.size(F.filter(pairs, lambda same: same)) / count,
    }


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; a rule holds limits ``(statistic, is_upper_limit, value)``."""

    rules: tuple[tuple[tuple[str, bool, float], ...], ...]
    weights: tuple[float, ...]
    intercept: float

    def score(self, stats: str) -> Column:
        """Probability of good quality, from the struct column ``stats``."""
        total = F.lit(self.intercept)
        for rule, weight in zip(self.rules, self.weights):
            total = total + F.when(rule_column(rule, stats), F.lit(weight)).otherwise(F.lit(0.0))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))


def rule_column(rule: tuple[tuple[str, bool, float], ...], stats: str) -> Column:
    holds = F.lit(True)
    for name, upper, limit in rule:
        value = F.col(f"{stats}.{name}")
        holds = holds & (value <= F.lit(limit) if upper else value > F.lit(limit))
    return holds


def _paths(node, names: list[str], limits: dict[tuple[str, bool], float]) -> set[tuple]:
    """Rules of all nodes under ``node``; repeated limits on a statistic keep the tighter."""
    found = {tuple(sorted((n, up, v) for (n, up), v in limits.items()))} if limits else set()
    if node.subtreeDepth() > 0:
        name, value = names[node.split().featureIndex()], node.split().threshold()
        for child, upper in ((node.leftChild(), True), (node.rightChild(), False)):
            old = limits.get((name, upper), value)
            found |= _paths(child, names, limits | {(name, upper): (min if upper else max)(old, value)})
    return found


def fit_rules(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              label_col: str = "quality", sample: int = SAMPLE) -> RuleModel:
    """Learn from ``labels`` (id and 0/1 label; rows with a null in either are ignored).

    Without labels every text scores 0.5; with labels of one kind only, their value.
    """
    chosen = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
              .select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    names = list(statistics(F.col("text"), F.array()))
    # The sample has a fixed size, so it can be sent to wherever the texts are.
    rows = staged(with_statistics(texts.join(F.broadcast(chosen), "doc_id"), "text")
                  .select("doc_id", "label", "__stats.*"), "labelled-texts")
    # A fixed order makes the same table give the same rules.
    rows = staged(rows.repartitionByRange(4, "doc_id").sortWithinPartitions("doc_id", "label", *names), "labelled-order")
    count, mean = rows.agg(F.count(F.lit(1)), F.avg("label")).first()
    if not count or mean in (0.0, 1.0):
        return RuleModel((), (), {0.0: -20.0, 1.0: 20.0}.get(mean, 0.0))
    forest = RandomForestClassifier(
        numTrees=TREES, maxDepth=DEPTH, maxBins=64, minInstancesPerNode=5, seed=11,
        featureSubsetStrategy="0.5").fit(VectorAssembler(inputCols=names, outputCol="features").transform(rows))
    rules = sorted(set().union(*(_paths(t._call_java("rootNode"), names, {}) for t in forest.trees)))
    if not rules:
        return RuleModel((), (), 0.0)
    holds = F.array(*(rule_column(r, "stats").cast("double") for r in rules))
    matrix = staged(rows.select("label", F.struct(*names).alias("stats")).select("label", holds.alias("rules")),
                    "rule-matrix").select("label", array_to_vector("rules").alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=LASSO, maxIter=30, tol=1e-3,
                               standardization=False).fit(matrix.coalesce(4))
    used = [(r, float(w)) for r, w in zip(rules, lasso.coefficients) if w]
    return RuleModel(tuple(r for r, _ in used), tuple(w for _, w in used), float(lasso.intercept))


def score_quality(docs: DataFrame, model: RuleModel, text_col: str = "text",
                  score_col: str = "score") -> DataFrame:
    """``docs`` with the score in a new column; null and empty texts are scored alike."""
    return (with_statistics(docs, text_col)
            .withColumn(score_col, model.score("__stats")).drop("__stats"))
