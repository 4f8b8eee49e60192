"""Mix sources to target weights by hierarchical budget allocation.

A token budget is allocated top-down over a hierarchy such as domain, language, source. Each node splits its budget
among its children by weight. A child's shortfall is redistributed to its siblings first, and to its parent's siblings
only once those are exhausted. Each leaf then samples its documents in seeded random epochs until its budget is met.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from porchlight.llm.tokens import word_count
from porchlight.operators.skew import broadcast_if_small, join_lookup, running
from porchlight.sources.folders import stage

ANY = "*"


@dataclass(frozen=True)
class MixtureConfig:
    """The token budget and source weights of a mixture.

    ``weights`` maps the path of a node to its weight among its siblings, as in ``("web",): 3`` or
    ``(ANY, "en"): 2``. The last matching entry takes precedence, and unmatched nodes get ``default_weight``. A weight
    of 0 excludes a branch even if the others cannot fill the budget. The budget is ``total_tokens`` if set, otherwise
    ``corpus_share`` times the corpus token count. No document is sampled more than ``max_epochs`` times.
    """

    weights: Mapping[tuple[str | None, ...], float] = field(default_factory=dict)
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 4
    default_weight: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        values = [
            *self.weights.values(),
            self.default_weight,
            self.corpus_share,
            self.total_tokens or 0,
        ]
        if self.max_epochs < 1 or not all(
            0 <= value < float("inf") for value in values
        ):
            raise ValueError(
                "Weights and budgets must be finite and not negative, and max_epochs at least 1"
            )

    def weight(self, path: Column, depth: int) -> Column:
        """Return the weight of the node identified by the first ``depth`` labels of ``path``."""
        weight = F.lit(float(self.default_weight))
        for labels, value in self.weights.items():
            if len(labels) == depth:
                conditions = (
                    path[level].eqNullSafe(label)
                    for level, label in enumerate(labels)
                    if label != ANY
                )
                weight = F.when(
                    reduce(and_, conditions, F.lit(True)), float(value)
                ).otherwise(weight)
        return weight


@dataclass(frozen=True)
class Mixture:
    """``rows`` holds the sampled rows. ``leaves`` holds each leaf's ``path``, ``tokens`` and allocated ``budget``."""

    rows: DataFrame
    leaves: DataFrame


def mix_sources(
    docs: DataFrame,
    config: MixtureConfig,
    levels: Sequence[str | Column] = ("domain", "lang", "source"),
    tokens: Column | None = None,
    key: str = "doc_id",
    with_epochs: bool = True,
) -> Mixture:
    """Sample a mixture with one row per selected document and ``epoch``; ``epoch_order`` is its sort key in that epoch.

    If ``with_epochs`` is false, the rows have only the input columns. ``tokens`` is a document's length and defaults to
    the word count of ``text``. Each leaf contributes full epochs plus the prefix of the next that comes closest to its
    budget. Documents are never truncated. If the corpus cannot fill the budget, everything available is sampled.

    Null is a valid label. Null and negative lengths count as 0; such rows are sampled like any other, unless their
    leaf has no tokens at all. Rows of one leaf with the same key, including null, are sampled together.
    Only labels, keys and lengths are shuffled, unless there are too many leaves to broadcast, and running totals
    for a large leaf are computed in blocks.
    """
    path = F.array(
        *(
            (F.col(level) if isinstance(level, str) else level).cast("string")
            for level in levels
        )
    )
    id_cols = [
        path.alias("path"),
        F.xxhash64(F.lit(config.seed), key).alias("identity"),
    ]
    length = F.greatest(
        (word_count(F.col("text")) if tokens is None else tokens).cast("long"), F.lit(0)
    )
    sizes = stage(docs.select(*id_cols, length.alias("tokens")), "mixture-sizes")
    totals = sizes.groupBy("path").agg(
        F.sum("tokens").alias("tokens"), F.count("*").alias("documents")
    )
    leaves = stage(
        _allocate_leaf_budgets(stage(totals, "mixture-leaves"), config, len(levels)),
        "mixture-budgets",
    )
    plan = stage(
        leaves.join(_last_epoch_cutoffs(sizes, leaves), "path", "left"), "mixture-plan"
    )

    joined = join_lookup(
        docs.select(F.struct("*").alias("doc"), *id_cols),
        broadcast_if_small(plan),
        ["path"],
    )
    in_last_epoch = F.coalesce(
        _epoch_sort_key("whole_epochs") <= F.col("cutoff"), F.lit(False)
    )
    copies = (F.col("whole_epochs") + in_last_epoch.cast("int")).cast("int")
    sampled = joined.select(
        "doc",
        "identity",
        F.posexplode(F.array_repeat(F.lit(True), copies)).alias("epoch", "taken"),
    )
    doc = F.col("doc")
    if with_epochs:
        doc = doc.withField("epoch", F.col("epoch")).withField(
            "epoch_order", _epoch_sort_key("epoch")
        )
    return Mixture(
        sampled.select(doc.alias("doc")).select("doc.*"),
        leaves.select("path", "tokens", "budget"),
    )


def _epoch_sort_key(epoch_col: str) -> Column:
    return F.xxhash64("identity", F.col(epoch_col).cast("int"))


def _allocate_leaf_budgets(
    totals: DataFrame, config: MixtureConfig, depth: int
) -> DataFrame:
    """Allocate the budget level by level to the leaves with a positive token count and weight."""
    path, depths = F.col("path"), range(1, depth + 1)
    root_budget = (
        F.sum("tokens") * config.corpus_share
        if config.total_tokens is None
        else F.lit(config.total_tokens)
    )
    budgets = totals.groupBy(F.slice(path, 1, 0).alias("path")).agg(
        root_budget.cast("double").alias("budget")
    )
    leaves = totals.filter(
        reduce(
            and_,
            (config.weight(path, level) > 0 for level in depths),
            F.col("tokens") > 0,
        )
    )
    for level in depths:
        supply = (F.sum("tokens") * config.max_epochs).alias("supply")
        nodes = leaves.groupBy(F.slice(path, 1, level).alias("path")).agg(supply)
        nodes = nodes.withColumns(
            {
                "weight": config.weight(path, level),
                "parent": F.slice(path, 1, level - 1),
            }
        )
        budgets = _allocate_sibling_budgets(
            nodes, budgets.withColumnRenamed("path", "parent")
        )
    leaf_budgets = leaves.join(budgets, "path").withColumn(
        "budget", F.round("budget").cast("long")
    )
    return leaf_budgets.withColumns(
        {"whole_epochs": F.expr("budget DIV tokens"), "rest": F.expr("budget % tokens")}
    )


def _allocate_sibling_budgets(nodes: DataFrame, parents: DataFrame) -> DataFrame:
    """Split each parent's budget by water-filling: siblings get equal tokens per unit of weight, up to their supply.

    Each candidate split assumes that some nodes are saturated and the others share the remaining budget. Its rate never
    exceeds the true rate, and equals it when exactly the right nodes, those with the least supply per unit of weight,
    are saturated. The maximum over the candidates is therefore used.
    """
    weight_per_token = F.col("weight") / F.col("supply")
    sums = {"sharing_supply": F.col("supply"), "sharing_weight": F.col("weight")}
    splits = running(
        nodes,
        ["parent"],
        [weight_per_token, "path"],
        F.floor(F.log2(weight_per_token) * 64),
        sums=sums,
    )
    saturated_supply = F.col("sharing_supply_total") - F.col("sharing_supply")
    rate = F.max((F.col("budget") - saturated_supply) / F.col("sharing_weight")).alias(
        "rate"
    )
    rates = join_lookup(splits, parents, ["parent"]).groupBy("parent").agg(rate)
    allocation = F.least(F.col("supply"), F.col("rate") * F.col("weight"))
    return join_lookup(nodes, rates, ["parent"]).select(
        "path", allocation.alias("budget")
    )


def _last_epoch_cutoffs(sizes: DataFrame, leaves: DataFrame) -> DataFrame:
    """For each leaf's partial epoch, return the sort key of the last document that fits at least half in the budget."""
    partial_leaves = broadcast_if_small(leaves.filter(F.col("rest") > 0).drop("tokens"))
    candidates = join_lookup(sizes, partial_leaves, ["path"]).withColumn(
        "place", _epoch_sort_key("whole_epochs")
    )
    candidates = candidates.groupBy("path", "place", "documents", "rest").agg(
        F.sum("tokens").alias("tokens")
    )
    block = F.floor(F.col("place") / 2.0**64 * F.sqrt("documents"))
    running_totals = running(
        candidates, ["path"], ["place"], block, sums={"reached": F.col("tokens")}
    )
    within_budget = running_totals.filter(
        2 * F.col("reached") - F.col("tokens") <= 2 * F.col("rest")
    )
    return within_budget.groupBy("path").agg(F.max("place").alias("cutoff"))
