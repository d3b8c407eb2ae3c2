"""Link prediction model trained on local graph structure.

Two patterns predict a link from A to C: reciprocity (C already links to A) and a common neighbour B. A logistic
regression estimates the probability of the direct link from the clicks along such a path and the degrees of its
pages. The log-odds of a path through B are the sum of a first-hop term and a second-hop term.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    col,
    concat,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)

from pagetrail.operators.cleaning import filter_edges_with_clicks
from pagetrail.operators.graph.links import to_keyed_edges
from pagetrail.operators.joins import HotKeys, join_lookup
from pagetrail.operators.ranking import with_row_number
from pagetrail.sources.scratch import ScratchTable, materialise

PATHS_PER_NEIGHBOUR = 2
# Feature expressions for each role of a neighbour pair: first hop, second hop or reciprocal link.
_FEATURES = {
    "first_leg": ["log1p(sent)", "log1p(received)", "log1p(source_out)"],
    "second_leg": [
        "log1p(sent)",
        "log1p(received)",
        "log1p(source_out + source_in)",
        "log1p(target_in)",
    ],
    "returned": [
        "1D",
        "log1p(received)",
        "log1p(source_out)",
        "log1p(source_in)",
        "log1p(target_out)",
        "log1p(target_in)",
    ],
}


def build_neighbour_pairs(edges: DataFrame) -> DataFrame:
    """Return both directions of each linked pair, with clicks ``sent`` and ``received`` and endpoint degrees."""
    directed = to_keyed_edges(
        filter_edges_with_clicks(edges).filter("prev_id != curr_id"), "clicks"
    ).selectExpr(
        "stack(2, source, target, clicks, 0, target, source, 0, clicks) AS (source, target, sent, received)"
    )
    pairs = materialise(
        directed.groupBy("source", "target").agg(
            F.sum("sent").alias("sent"), F.sum("received").alias("received")
        )
    )
    degrees = pairs.groupBy("source").agg(
        expr("count_if(sent > 0)"), expr("count_if(received > 0)"), F.count("*")
    )
    hubs = HotKeys(pairs, "source")
    for endpoint in ("source", "target"):
        pairs = join_lookup(
            pairs,
            degrees.toDF(
                endpoint, f"{endpoint}_out", f"{endpoint}_in", f"{endpoint}_ties"
            ),
            endpoint,
            hot=hubs,
        )
    return materialise(pairs)


def with_hop_scores(
    pairs: DataFrame, routes_per_tie: int = PATHS_PER_NEIGHBOUR
) -> DataFrame:
    """Train the model and add ``first_leg``, ``second_leg`` and ``returned`` scores to each neighbour pair.

    The number of paths through a hub is quadratic in its degree, so training samples ``routes_per_tie`` per pair.
    """
    if routes_per_tie < 1:
        raise ValueError(f"routes_per_tie must be at least 1, not {routes_per_tie}")
    coefficients, intercept = _fit_link_model(
        _build_training_examples(pairs, routes_per_tie)
    )
    coefficient_iter = iter(coefficients)
    scores = {
        role: sum(next(coefficient_iter) * expr(term) for term in terms)
        for role, terms in _FEATURES.items()
    }
    # Every path starts with one of these two roles, so the intercept is added exactly once.
    return pairs.withColumns(
        {
            **scores,
            **{role: scores[role] + intercept for role in ("first_leg", "returned")},
        }
    )


def _fit_link_model(examples: DataFrame) -> tuple[list[float], float]:
    """Return the fitted coefficients and intercept, or zeros if all examples have the same label."""
    example_table = ScratchTable(examples, linked=count_if("label"))
    if example_table.metrics["linked"] in (0, example_table.count):
        return [0.0] * sum(map(len, _FEATURES.values())), 0.0
    training_df = example_table.rows.withColumns(
        {"features": array_to_vector(col("features")), "label": expr("int(label)")}
    )
    # With so few features, Newton's method needs far fewer iterations than LogisticRegression's solver.
    model = GeneralizedLinearRegression(family="binomial", regParam=1e-4, tol=1e-5).fit(
        training_df
    )
    example_table.discard()
    return model.coefficients.tolist(), model.intercept


def _build_training_examples(pairs: DataFrame, routes_per_tie: int) -> DataFrame:
    """Build two-hop and reciprocal examples; ``label`` is true if the source links directly to the target."""
    links = pairs.filter("sent > 0").selectExpr("source", "target", "true AS linked")
    paths = _sample_two_hop_paths(pairs, routes_per_tie).join(
        links, ["source", "target"], "left"
    )
    two_hop_examples = (
        _label_without_leakage(paths, isnotnull("linked"))
        .withColumn("first", _feature_array("first_leg"))
        .select("label", "first", "target_in", "second.*")
        .select(
            concat(
                "first", _feature_array("second_leg"), _zero_feature_array("returned")
            ).alias("features"),
            "label",
        )
    )
    reciprocal_examples = _label_without_leakage(
        pairs.filter("received > 0"), col("sent") > 0
    ).select(
        concat(
            _zero_feature_array("first_leg"),
            _zero_feature_array("second_leg"),
            _feature_array("returned"),
        ).alias("features"),
        "label",
    )
    return two_hop_examples.unionByName(reciprocal_examples)


def _sample_two_hop_paths(pairs: DataFrame, count: int) -> DataFrame:
    """Sample up to ``count`` second hops per pair; ``target`` and ``target_in`` refer to the path's last page."""
    second_hops = with_row_number(pairs, "source", ["target"]).selectExpr(
        "source AS via",
        "position",
        "target",
        "target_in",
        "struct(sent, received, source_out, source_in) AS second",
    )
    sampled_positions = [
        pmod(xxhash64("source", "target", lit(seed)), "target_ties") + 1
        for seed in range(count)
    ]
    first_hops = pairs.withColumn(
        "position", explode(array_distinct(array(*sampled_positions)))
    ).selectExpr(
        "source", "target AS via", "position", "sent", "received", "source_out"
    )
    return first_hops.join(second_hops, ["via", "position"]).filter("source != target")


def _label_without_leakage(pairs: DataFrame, is_linked: Column) -> DataFrame:
    """Label each pair and subtract its own link from the endpoint degrees to prevent label leakage."""
    link_indicator = is_linked.cast("int")
    return pairs.withColumns(
        {
            "label": is_linked,
            **{
                name: col(name) - link_indicator for name in ("source_out", "target_in")
            },
        }
    )


def _feature_array(role: str) -> Column:
    return array(*map(expr, _FEATURES[role]))


def _zero_feature_array(role: str) -> Column:
    return array_repeat(lit(0.0), len(_FEATURES[role]))
