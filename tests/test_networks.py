"""Compare graph and matrix algorithms with reference solutions on small inputs."""

from itertools import combinations, pairwise
from random import Random

import numpy as np
import pandas as pd
import pytest

from lastleg.operators.components import connected_components
from lastleg.operators.pagerank import pagerank
from lastleg.plans import areas, lifecycle, partners
from lastleg.settings import BLOCK_LINKS, HOT_KEY_ROWS
from tests.builders import event, make_df, write_dataset
from tests.compare import assert_same_rows, run_reference_sql


@pytest.mark.parametrize("block_links", [1000, 15])
def test_long_chains_and_hubs_each_form_one_component(spark, configure, block_links):
    configure(BLOCK_LINKS.key, block_links)
    chain = Random(0).sample(range(40), 40)
    edges = [
        *pairwise(chain),
        *((199, leaf) for leaf in range(100, 120)),
        (300, 301),
        (301, 300),
    ]
    expected = (
        dict.fromkeys(chain, 0)
        | dict.fromkeys([199, *range(100, 120)], 100)
        | {300: 300, 301: 300}
    )
    assert_same_rows(
        connected_components(make_df(spark, edges, "a int, b int")).collect(),
        list(expected.items()),
    )


def test_failure_rings_distinguish_ids_that_differ_only_after_nul_byte(spark, tmp_path):
    pairs = [("R\0a", "P1"), ("R\0b", "P2")]
    log = [
        event(order, "DeliveryFailed", 0, partner, requestor)
        for requestor, partner in pairs
        for order in ("O1", "O2")
    ]
    expected = [
        (*member, pair[0], 1, 1)
        for pair in pairs
        for member in zip(("requestor", "partner"), pair)
    ]
    assert_same_rows(
        partners.failure_rings(spark, write_dataset(tmp_path, log)).collect(), expected
    )


def solve_pagerank(edges, damping):
    nodes = sorted({node for edge in edges for node in edge})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target in edges:
        adjacency[nodes.index(target), nodes.index(source)] += 1
    out_degree = adjacency.sum(axis=0)
    in_degree = adjacency.sum(axis=1)
    transition = np.where(
        out_degree > 0, adjacency / np.maximum(out_degree, 1), 1 / len(nodes)
    )
    ranks = np.linalg.solve(
        np.eye(len(nodes)) - damping * transition,
        np.full(len(nodes), (1 - damping) / len(nodes)),
    )
    return list(
        zip(nodes, map(int, out_degree), map(int, in_degree), map(float, ranks))
    )


def test_partner_handover_rank_matches_exact_pagerank(spark, messy_dir):
    handovers = run_reference_sql("partner_handovers", messy_dir)
    edges = list(zip(handovers.from_partner_id, handovers.to_partner_id))
    assert_same_rows(
        partners.partner_handover_rank(spark, messy_dir).collect(),
        solve_pagerank(edges, 0.85),
    )


def test_pagerank_converges_with_dangling_nodes_and_closed_cycle(spark):
    rng = Random(0)
    edges = [(f"n{rng.randrange(12)}", f"n{rng.randrange(20)}") for _ in range(40)]
    edges += [("n1", "x\0a"), ("x\0a", "x\0b"), ("x\0b", "x\0a")]
    edges_df = make_df(
        spark,
        [(*edge, 1) for edge in edges],
        "source string, target string, weight int",
    )
    assert_same_rows(pagerank(edges_df).collect(), solve_pagerank(edges, 0.85))


def test_adjusted_pace_matches_closed_form_ridge_regression(spark, messy_dir):
    stages = run_reference_sql("completed_stages", messy_dir).dropna()
    rides = stages[
        (stages.stage_type == "DOORSTEP") & (stages.partner_id.str.strip(" ") != "")
    ]
    minutes = rides.seconds / 60
    design = pd.get_dummies(rides[["partner_id", "pin_code"]].astype(str)).astype(float)
    effects = np.linalg.solve(
        design.T @ design + 20 * np.eye(design.shape[1]),
        design.T @ (minutes - minutes.mean()),
    )
    effects = dict(zip(design.columns, effects))
    expected = [
        (
            partner,
            len(group),
            float(group.mean()),
            float(minutes.mean() + effects[f"partner_id_{partner}"]),
        )
        for partner, group in minutes.groupby(rides.partner_id)
    ]
    assert_same_rows(
        partners.partner_adjusted_pace(spark, messy_dir).collect(), expected
    )


@pytest.mark.parametrize("hot_rows", [60, 100_000])
def test_outcome_odds_match_markov_absorption_probabilities(
    spark, messy_dir, configure, hot_rows
):
    configure(HOT_KEY_ROWS.key, hot_rows)
    pins = run_reference_sql("event_scan", messy_dir).groupby("order_id").pin_code.min()
    transitions = {}
    for order_id, steps in (
        run_reference_sql("order_steps", messy_dir)
        .sort_values("step_no")
        .groupby("order_id")
    ):
        pin = None if pd.isna(pins[order_id]) else int(pins[order_id])
        for step in steps[~steps.is_final.cummax()].itertuples():
            transitions.setdefault((pin, step.status_name), []).append(step.next_status)

    def compute_absorption_probabilities(final_status):
        probs = {}
        for _ in range(2000):
            for (pin, status), targets in transitions.items():
                probs[pin, status] = sum(
                    probs.get((pin, dst), dst == final_status) for dst in targets
                ) / len(targets)
        return probs

    p_delivered = compute_absorption_probabilities("Delivered")
    p_cancelled = compute_absorption_probabilities("Cancelled")
    expected = [
        (*key, len(targets), p_delivered[key], p_cancelled[key])
        for key, targets in transitions.items()
    ]
    result = lifecycle.order_outcome_odds(spark, messy_dir).collect()
    assert_same_rows(result, expected)
    assert all(
        (row.p_delivered == 0) == (p_delivered[row.pin_code, row.status_name] == 0)
        for row in result
    )


@pytest.mark.parametrize("cities", [1, 3])
def test_territory_modularity_is_locally_optimal_and_no_worse_than_zones(
    spark, tmp_path, configure, cities
):
    rng, pins = Random(cities), range(61)
    served_pins = {
        f"P{n}": {(n % 15 * 4 + rng.randrange(5)) % 60 for _ in range(3)}
        for n in range(225)
    } | {"lone": {60}}
    log = [
        event(f"O{n}", "Delivered", None, partner, pin=pin)
        for partner in served_pins
        for pin in served_pins[partner]
        for n in (1, 2)
    ]
    log += [event("O1", "Delivered", 0, "passing by", pin=pin) for pin in pins] * 2
    area_rows = [
        (pin, f"Z{pin // 3}" if pin % 7 else None, f"C{pin // 21 % cities}")
        for pin in pins
        if pin != 5
    ]
    data_dir = write_dataset(tmp_path, log, areas=area_rows)
    result = areas.service_territories(spark, data_dir).orderBy("pin_code").toPandas()
    if cities > 1:
        configure(BLOCK_LINKS.key, 10)
        assert (
            areas.service_territories(spark, data_dir)
            .orderBy("pin_code")
            .toPandas()
            .equals(result)
        )

    weights = np.zeros((len(pins), len(pins)))
    for pin_a, pin_b in (
        pair
        for partner_pins in served_pins.values()
        for pair in combinations(partner_pins, 2)
    ):
        weights[[pin_a, pin_b], [pin_b, pin_a]] += 1
    degrees = weights.sum(axis=0)

    def modularity(labels):
        same_community = np.equal.outer(labels, labels)
        return (
            (weights - 4 * np.outer(degrees, degrees) / degrees.sum()) * same_community
        ).sum() / degrees.sum()

    labels = result.territory_id.to_numpy()
    assert list(result.link_weight) == list(degrees)
    assert list(result.partners) == [
        sum(pin in partner_pins for partner_pins in served_pins.values())
        for pin in pins
    ]
    assert list(labels) == list(
        result.groupby("territory_id").pin_code.transform("min")
    )
    assert list(labels).count(60) == 1
    assert modularity(labels) >= modularity(
        [100 + pin // 3 if pin % 7 and pin != 5 else pin for pin in pins]
    )
    for pin in pins:
        reassignments = (
            np.where(result.pin_code == pin, label, labels) for label in {*labels, -1}
        )
        assert max(map(modularity, reassignments)) <= modularity(labels) + 1e-9


@pytest.mark.parametrize(
    "plan",
    [
        partners.partner_handover_rank,
        partners.partner_adjusted_pace,
        areas.service_territories,
    ],
)
def test_empty_log_returns_no_rows(spark, empty_dir, plan):
    assert plan(spark, empty_dir).collect() == []
