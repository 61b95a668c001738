"""Mixing sources to target weights by min-cost flow, with seeded choice of documents.

Documents are grouped by the set of sources they belong to.  Each such pattern can give its
words up to three times, and every further repetition costs more; each source asks for its
target.  The cheapest flow from patterns to sources says how many words each pattern gives, so
overlapping sources share documents before anything is repeated.  Within a pattern all documents
are taken equally often, and a seeded choice of them once more.

Only one number per pattern reaches the driver: patterns are combinations of named sources and do
not grow with the documents.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.storage import read_corpus, stored

MOST_REPEATS = 3
WEIGHTS = (5, 2, 1)
_STEPS = 1024
Pattern = tuple[str | None, ...]


def source_order(sources: Iterable[str | None]) -> list[str | None]:
    """Sources by code point, the unnamed one last."""
    return sorted(set(sources), key=lambda s: (s is None, s or ""))


def capped_targets(sizes: dict[str | None, int], weights: dict[str | None, float], most: int = MOST_REPEATS) -> dict[str | None, float]:
    """Share the sum of all sizes by weight, no source above ``most`` times its size.

    What a source cannot take is shared again among the others until none is above its limit.
    """
    left, open_ = float(sum(sizes.values())), set(sizes)
    out = dict.fromkeys(sizes, 0.0)
    while open_:
        total = sum(weights[s] for s in source_order(open_))
        above = [s for s in source_order(open_) if left * weights[s] / total > most * sizes[s]]
        if not above:
            return out | {s: left * weights[s] / total for s in open_}
        for s in above:
            out[s] = float(most * sizes[s])
        left -= sum(out[s] for s in above)
        open_ -= set(above)
    return out


def routed(sizes: dict[Pattern, int], targets: dict[str | None, float], most: int = MOST_REPEATS) -> dict[Pattern, int]:
    """Words that each pattern gives in the cheapest flow that fills the targets as far as possible.

    The ``k``-th use of a pattern costs ``k`` a word.  Successive cheapest paths, found by
    relaxing edges, keep every step optimal.
    """
    patterns = sorted(sizes, key=lambda p: [(s is None, s or "") for s in p])
    sources = source_order(targets)
    node = {("s", s): 2 + i for i, s in enumerate(sources)} | {("p", p): 2 + len(sources) + i for i, p in enumerate(patterns)}
    edges: list[list] = []  # to, room, cost; an edge's opposite has the number next to it
    near: list[list[int]] = [[] for _ in range(2 + len(node))]

    def edge(a: int, b: int, room: int, cost: int) -> None:
        near[a].append(len(edges))
        near[b].append(len(edges) + 1)
        edges.extend([[b, room, cost], [a, 0, -cost]])

    for p in patterns:
        for k in range(1, most + 1):
            edge(0, node["p", p], sizes[p], k)
        for s in p:
            edge(node["p", p], node["s", s], most * sizes[p], 0)
    for s in sources:
        edge(node["s", s], 1, round(targets[s]), 0)
    while True:
        cost, via, queue, queued = {0: 0}, {}, deque([0]), {0}
        while queue:
            a = queue.popleft()
            queued.discard(a)
            for e in near[a]:
                b, room, price = edges[e]
                if room > 0 and cost[a] + price < cost.get(b, 1 << 60):
                    cost[b], via[b] = cost[a] + price, e
                    if b not in queued:
                        queue.append(b)
                        queued.add(b)
        if 1 not in cost:
            break
        path, at = [], 1
        while at:
            path.append(via[at])
            at = edges[via[at] ^ 1][0]
        flow = min(edges[e][1] for e in path)
        for e in path:
            edges[e][1] -= flow
            edges[e ^ 1][1] += flow
    return {p: _given(near, edges, node["p", p]) for p in patterns}


def _given(near: list[list[int]], edges: list[list], pattern: int) -> int:
    """Flow into a pattern: the room of the edges that lead back to the start."""
    return sum(edges[e][1] for e in near[pattern] if edges[e][0] == 0)


def _steps(group: pd.DataFrame) -> pd.DataFrame:
    """For each size class of a pattern, the hash step below which a document counts once more.

    Large documents are settled first; what they miss or exceed is made up for by smaller ones.
    """
    out, owed = [], 0.0
    extra = float(group["extra"].iloc[0])
    for size_class, rows in sorted(group.groupby("size_class"), key=lambda x: -x[0]):
        rows = rows.sort_values("step")
        sums = [0.0, *rows["words"].cumsum()]
        want = extra * sums[-1] + owed
        best = min(range(len(sums)), key=lambda i: abs(sums[i] - want))
        owed = want - sums[best]
        out.append((group["pattern"].iloc[0], size_class, int(rows["step"].iloc[best - 1]) + 1 if best else 0))
    return pd.DataFrame(out, columns=["pattern", "size_class", "below"])


def _facts(docs: DataFrame, key: str, seed: int) -> dict[str, F.Column]:
    """What decides on a row: its sources, its number of words and their size class, a seeded step."""
    several = docs.schema["source"].dataType.typeName() == "array"
    unnamed = F.array(F.lit(None).cast("string"))
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    return {
        "mix_sources": F.when(F.size("source") > 0, F.array_sort(F.array_distinct("source"))).otherwise(unnamed) if several else F.array("source"),
        "mix_size": words,
        "mix_step": F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(_STEPS)).cast("int"),
    }


def plan_mix(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = 1, key: str = "doc_id"
) -> tuple[DataFrame, dict[str | None, float], dict[str | None, int]]:
    """How often to take documents of each pattern and size class, and each source's target and size.

    The plan has one row for each pattern and power of two in size, whatever the number of
    documents.
    """
    spark = docs.sparkSession
    rows = docs.select(*[c.alias(n) for n, c in _facts(docs, key, seed).items()]).withColumn("size_class", F.length(F.bin("mix_size")))
    counts = rows.groupBy("mix_sources", "size_class", F.col("mix_step").alias("step")).agg(F.sum("mix_size").alias("words"))
    counts = stored(counts, "mix")
    sizes = {tuple(r[0]): r[1] for r in counts.groupBy("mix_sources").agg(F.sum("words")).collect()}
    by_source: dict[str | None, int] = {}
    for pattern, n in sizes.items():
        for s in pattern:
            by_source[s] = by_source.get(s, 0) + n
    targets = capped_targets(by_source, {s: weights[i % len(weights)] for i, s in enumerate(source_order(by_source))})
    given = routed(sizes, targets)
    shares = [(i, list(p), *divmod(given[p] / max(n, 1), 1)) for i, (p, n) in enumerate(sizes.items())]
    shares = spark.createDataFrame(
        [(i, p, int(whole), float(extra)) for i, p, whole, extra in shares], "pattern int, mix_sources array<string>, whole int, extra double"
    )
    shared = counts.join(F.broadcast(shares), counts["mix_sources"].eqNullSafe(shares["mix_sources"]))
    shared = shared.select("pattern", "extra", "size_class", "step", "words")
    steps = shared.groupBy("pattern").applyInPandas(_steps, "pattern int, size_class int, below int")
    return steps.join(F.broadcast(shares), "pattern").drop("pattern", "extra"), targets, by_source


def with_copies(docs: DataFrame, plan: DataFrame, seed: int = 1, key: str = "doc_id") -> DataFrame:
    """Every row of ``docs`` as the struct ``row``, with ``mix_sources``, ``mix_size`` (words) and ``mix_copies``.

    A null text has no words; a null or empty list of sources counts as the unnamed source.  No row
    is taken more than three times, and equal rows share one fate.
    """
    rows = docs.select(F.struct("*").alias("row"), *[c.alias(n) for n, c in _facts(docs, key, seed).items()])
    same = rows["mix_sources"].eqNullSafe(plan["mix_sources"]) & (F.length(F.bin(rows["mix_size"])) == plan["size_class"])
    copies = F.col("whole") + (F.col("mix_step") < F.col("below")).cast("int")
    return rows.join(F.broadcast(plan), same).select("row", rows["mix_sources"], "mix_size", copies.alias("mix_copies"))


def mixed(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = 1, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it."""
    plan, _, _ = plan_mix(docs, weights, seed, key)
    repeated = with_copies(docs, plan, seed, key).select("row", F.explode(F.array_repeat(F.lit(1), F.col("mix_copies"))))
    return repeated.select("row.*")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document its size, its source's size and target, and the words the mix takes of it."""
    docs = read_corpus(spark, tables_dir).select("doc_id", "text", "source")
    plan, targets, sizes = plan_mix(docs)
    facts = spark.createDataFrame([(s, sizes[s], targets[s]) for s in sizes], "name string, source_size long, target double")
    return with_copies(docs, plan).join(F.broadcast(facts), F.col("row.source").eqNullSafe(F.col("name"))).select(
        "row.doc_id", F.col("mix_size").alias("size"), "source_size", "target", (F.col("mix_size") * F.col("mix_copies")).alias("taken")
    )
