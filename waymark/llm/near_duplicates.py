"""Near-duplicate document detection using MinHash LSH with tensored banding.

1. Documents with identical shingle sets are collapsed into one node, so exact duplicates cost one row each.
2. Half keys unique to one node cannot match in any hash table and are dropped. The rest are paired into bucket keys.
3. All pairs of nodes in a small bucket become candidates.
4. Oversized buckets are never expanded into pairs. Their nodes are matched exactly by prefix filtering on their
   rarest shingles: first against one hub per shingle and size class, which connects large duplicate clusters in
   linear work, and then across the remaining components. Hub selection affects only the cost, never the result.
5. Each candidate pair is verified against the full shingle sets, and the edges are grouped into connected components.

Aggregates are materialized before being joined back, since only then can Spark split a skewed group that is too
small to be salted.
"""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    get,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from waymark.llm.corpus import (
    KEY_COLUMNS,
    key_to_doc_id,
    key_columns,
    select_keyed_texts,
    split_by_candidate_keys,
    with_struct_fields,
    exclude_documents,
)
from waymark.llm.minhash import SKETCH_SCHEMA, MinHash
from waymark.llm.tasks import map_texts
from waymark.operators.graphs import connected_components
from waymark.operators.selection import first_per_key
from waymark.operators.skew import KeyProfile, find_hot_keys, lookup_join
from waymark.sources.scratch import materialize

# Approximate size of one shingle set, measured in typical rows.
_ROWS_PER_SET = 100
# Set sizes within a class differ by less than 10%, so a longer text that quotes some duplicates is not their only hub.
_SIZE_CLASSES_PER_DOUBLING = 8


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), crowd: int = 6
) -> DataFrame:
    """Return the ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag for each row.

    Text is split on ASCII whitespace and ASCII letters are lowercased. The component id is the smallest document id
    in the component, and that document is kept. The false negative rate per pair is at most ``minhash.miss_chance``,
    about 1 in 80,000 at exactly the default threshold. Buckets with more than ``crowd`` nodes count as oversized.

    Null texts and texts without words have an empty shingle set and match nothing. Null ids sort first. Rows that
    share an id are each matched on their own text, and all of them are kept if that id is their component id.
    """
    components = _assign_components(docs, minhash, crowd)
    return components.select(
        key_to_doc_id("doc_key").alias("doc_id"),
        col("size").alias("n_shingles"),
        key_to_doc_id("first_key").alias("component_id"),
        (col("doc_key") == col("first_key")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), crowd: int = 6
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, with their original columns.

    Kept rows that contain words are also deduplicated by id and text.
    """
    key_counts = (
        _assign_components(docs, minhash, crowd)
        .filter("size > 0")
        .groupBy(*KEY_COLUMNS, "first_key")
        .count()
    )
    duplicate_keys = materialize(key_counts.filter("doc_key != first_key OR count > 1"))
    unique_docs = exclude_documents(docs, duplicate_keys)
    repeated_keys = duplicate_keys.filter("doc_key = first_key")
    if repeated_keys.isEmpty():
        return unique_docs
    repeated_rows = docs.select(*key_columns(), struct("*").alias("row")).join(
        repeated_keys, KEY_COLUMNS, "left_semi"
    )
    return unique_docs.union(
        first_per_key(repeated_rows, KEY_COLUMNS, [to_json("row")]).select("row.*")
    )


def _assign_components(docs: DataFrame, minhash: MinHash, crowd: int) -> DataFrame:
    """Return each row's ``KEY_COLUMNS``, set ``size`` and ``first_key``, the smallest document key in its component."""
    spark = docs.sparkSession
    texts = select_keyed_texts(docs)
    text_bytes = col("text").cast("binary")
    sketches = materialize(
        with_struct_fields(
            texts, map_texts(spark, minhash.sketch, SKETCH_SCHEMA, text_bytes)
        ).drop("text")
    )
    # Materialize the generated node ids so they stay stable across task retries.
    nodes = first_per_key(sketches.filter("size > 0"), ["fingerprint"], KEY_COLUMNS)
    nodes = materialize(nodes.withColumn("node", monotonically_increasing_id()))

    pairs, candidates = _find_lsh_candidates(nodes, crowd)
    candidate_nodes = materialize(nodes.drop("halves").join(candidates, "node"))
    texts, _ = split_by_candidate_keys(texts, candidate_nodes)
    shingles = map_texts(spark, minhash.shingles, "array<bigint>", text_bytes).alias(
        "shingles"
    )
    sets = materialize(
        texts.join(candidate_nodes, KEY_COLUMNS)
        .dropDuplicates(KEY_COLUMNS)
        .select("node", "size", "crowded", shingles)
    )

    crowded_sets = sets.filter("crowded")
    prefix_shingles, shingle_profile = _select_prefix_shingles(
        crowded_sets, minhash.percent
    )
    hub_pairs = prefix_shingles.select("node", explode("hubs").alias("hub")).filter(
        "node != hub"
    )
    labels = connected_components(
        _confirm(pairs.union(hub_pairs), sets, minhash.percent)
    )
    cross_edges = _confirm(
        _find_cross_component_pairs(prefix_shingles, labels, shingle_profile),
        crowded_sets,
        minhash.percent,
    )
    labels = connected_components(labels.union(cross_edges))

    members = candidate_nodes.select("node", "fingerprint", "doc_key").join(
        labels, "node"
    )
    component_keys = materialize(
        members.groupBy("component").agg(F.min("doc_key").alias("first_key"))
    )
    member_keys = lookup_join(
        members, component_keys, ["component"], "inner", labels
    ).select("fingerprint", "first_key")
    canonical_keys = (
        member_keys.union(nodes.select("fingerprint", "doc_key"))
        .groupBy("fingerprint")
        .agg(F.min("first_key"))
    )
    labeled_docs = lookup_join(
        sketches.drop("halves"),
        materialize(canonical_keys.toDF(*member_keys.columns)),
        ["fingerprint"],
    )
    return labeled_docs.select(
        *KEY_COLUMNS, "size", coalesce("first_key", "doc_key").alias("first_key")
    )


def _find_lsh_candidates(nodes: DataFrame, crowd: int) -> tuple[DataFrame, DataFrame]:
    """Return the candidate pairs from small buckets, and every ``node`` that shares a bucket with another.

    The ``crowded`` flag marks nodes that belong to an oversized bucket.
    """
    # Find the half keys unique to one node without a join, so frequent half keys cause no skew.
    unique_halves = (
        nodes.select("node", posexplode("halves").alias("collection", "half"))
        .groupBy("collection", "half")
        .agg(F.min("node").alias("node"), count("*").alias("nodes"))
        .filter("nodes = 1")
        .groupBy("node")
        .agg(collect_list("collection").alias("private"))
    )
    shared_halves = F.filter(
        "halves",
        lambda _, collection: ~array_contains("private", collection).eqNullSafe(True),
    )
    pruned_nodes = nodes.join(unique_halves, "node", "left").select(
        "node", shared_halves.alias("halves")
    )
    node_buckets = (
        materialize(pruned_nodes.filter("size(halves) > 1"))
        .select("node", "halves", explode("halves").alias("one"))
        .select("node", "one", explode("halves").alias("other"))
        .filter("one < other")
        .select("node", xxhash64("one", "other").alias("bucket"))
    )
    # crowd + 1 nodes are enough to detect an oversized bucket, and Spark drops the rest before the shuffle.
    row_number = F.row_number().over(Window.partitionBy("bucket").orderBy("node"))
    capped_buckets = node_buckets.withColumn("number", row_number).filter(
        col("number") <= crowd + 1
    )
    buckets = capped_buckets.groupBy("bucket").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    buckets = materialize(buckets.filter("size(nodes) > 1"))

    small_buckets, oversized_buckets = (
        buckets.filter(f"size(nodes) {op} {crowd}") for op in ("<=", ">")
    )
    members = [get("nodes", index) for index in range(crowd + 1)]
    pair_structs = (
        struct(larger.alias("a"), smaller.alias("b"))
        for smaller, larger in combinations(members, 2)
    )
    crowded_nodes = lookup_join(
        node_buckets, oversized_buckets.select("bucket"), ["bucket"], "left_semi"
    ).selectExpr("node", "true AS crowded")
    colliding_nodes = crowded_nodes.union(
        small_buckets.select(explode("nodes"), lit(False))
    )
    candidates = colliding_nodes.groupBy("node").agg(F.max("crowded").alias("crowded"))
    return small_buckets.select(inline(array(*pair_structs))).dropna(), candidates


def _select_prefix_shingles(
    sets: DataFrame, percent: int
) -> tuple[DataFrame, KeyProfile]:
    """Return the shingles that pass prefix filtering, each with the ``hubs`` that are size-compatible with its set.

    With every set sorted by ascending shingle frequency, the overlap of two similar sets starts at their first shared
    shingle. That shingle's position gives an upper bound, ``reach``, on the size of the other set. Boilerplate shared
    by many documents sorts last, where no set satisfies the bound unless the document is almost all boilerplate.
    Each shingle has one hub per size class: the set with the largest ``reach``.
    Also returns the key profile of the prefix shingles, which become hot keys in large near-duplicate clusters.
    """
    shingles = sets.select("node", "size", explode("shingles").alias("shingle"))
    frequencies = materialize(shingles.groupBy("shingle").count().filter("count > 1"))
    remaining = F.row_number().over(
        Window.partitionBy("node").orderBy(desc("count"), desc("shingle"))
    )
    ranked = lookup_join(shingles, frequencies, ["shingle"], "inner").withColumn(
        "remaining", remaining.cast("bigint")
    )
    prefix_shingles = materialize(
        ranked.filter(f"100 * remaining >= {percent} * size").selectExpr(
            "shingle",
            "node",
            "size",
            f"remaining * {100 + percent} DIV {percent} - size AS reach",
        )
    )
    size_class = floor(log2("size") * _SIZE_CLASSES_PER_DOUBLING)
    hub = F.max(struct("reach", "size", "node")).alias("hub")
    bounds = (
        prefix_shingles.groupBy("shingle", size_class)
        .agg(hub, F.min("size").alias("smallest"), count("*").alias("sets"))
        .groupBy("shingle")
        .agg(
            collect_list(struct("hub.*", "smallest")).alias("hubs"),
            F.sum("sets").alias("sets"),
        )
    )
    shingle_profile = KeyProfile(prefix_shingles.select("shingle"))
    with_bounds = lookup_join(
        prefix_shingles,
        materialize(bounds.filter("sets > 1")),
        ["shingle"],
        "inner",
        shingle_profile,
    )
    # A matching set is at least as large as the smallest set in its class, and its reach is at most the hub's.
    candidates = with_bounds.filter(
        "exists(hubs, hub -> hub.smallest <= reach AND size <= hub.reach)"
    )
    hubs = expr("filter(hubs, hub -> hub.size <= reach AND size <= hub.reach)")[
        "node"
    ].alias("hubs")
    return (
        materialize(candidates.select("shingle", "node", "size", "reach", hubs)),
        shingle_profile,
    )


def _find_cross_component_pairs(
    prefix_shingles: DataFrame, labels: DataFrame, shingle_profile: KeyProfile
) -> DataFrame:
    """Return size-compatible node pairs that share a prefix shingle but belong to different components.

    Nodes are joined to per-component bounds first and to individual members second, so no pairs are generated within
    a component.
    """
    labeled = prefix_shingles.drop("hubs").join(labels, "node", "left")
    labeled = materialize(
        labeled.withColumn("component", coalesce("component", "node"))
    )
    component_bounds = labeled.groupBy("shingle", col("component").alias("host")).agg(
        F.min("size").alias("smallest"), F.max("reach").alias("furthest")
    )
    probes = (
        lookup_join(
            labeled,
            materialize(component_bounds),
            ["shingle"],
            "inner",
            shingle_profile,
        )
        .filter("component > host AND smallest <= reach AND size <= furthest")
        .select(
            "shingle",
            col("host").alias("component"),
            struct("node", "size", "reach").alias("other"),
        )
    )
    candidates = lookup_join(
        labeled, materialize(probes), ["shingle", "component"], "inner"
    )
    return candidates.filter("size <= other.reach AND other.size <= reach").select(
        "node", "other.node"
    )


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the node pairs whose exact Jaccard similarity meets the threshold. Either node may be a hot key."""
    pairs, sets = materialize(pairs.toDF("a", "b").distinct()), sets.select(
        "node", "size", "shingles"
    )
    profiles = {
        side: KeyProfile(pairs.select(side), weight=_ROWS_PER_SET)
        for side in ("a", "b")
    }
    find_hot_keys(*profiles.values())
    for side, profile in profiles.items():
        pairs = lookup_join(
            pairs,
            sets.toDF(side, f"size_{side}", f"set_{side}"),
            [side],
            "inner",
            profile,
        )
    overlap = size(array_intersect("set_a", "set_b")).cast("bigint")
    return pairs.filter(
        overlap * (100 + percent) >= (col("size_a") + col("size_b")) * percent
    ).select("a", "b")
