import random
from itertools import count

import pytest

from rowferry.frames import create_small_df
from rowferry.operators.ancestry import find_nearest_marked_ancestor, with_ancestors
from rowferry.operators.dependencies import find_cascaded_tables, compute_load_levels
from tests.support import assert_rows


def make_dependency_graphs():
    """Return a graph per database that maps each table to the tables it references."""
    rng = random.Random(5)
    graphs = {
        "chain": {n: [n - 1] for n in range(70)},
        "ring": {**{n: [(n + 1) % 5] for n in range(5)}, 5: [4, 7], 6: [5], 7: [7]},
        "diamond": {0: [], 1: [0, 0], 2: [1], 3: [0, 2, 99]},
    }
    for i in range(12):
        graphs[f"random{i}"] = {
            n: [rng.randrange(n + 3) for _ in range(rng.randrange(4))]
            for n in range(14)
        }
    return graphs


def make_catalog_df(spark, graphs):
    rows = [
        (
            db,
            "source",
            "dbo",
            f"t{table}",
            [{"ref_table": f"t{ref}"} for ref in refs] + [None],
        )
        for db, tables in graphs.items()
        for table, refs in tables.items()
    ]
    rows += [
        ("diamond", "source", "other", "t99", None),
        ("diamond", "target", "dbo", "t99", None),
    ]
    return create_small_df(
        spark,
        rows,
        "db_name string, side string, table_schema string, table_name string, "
        "key_usage array<struct<ref_table: string>>",
    )


def get_parent_tables(tables):
    return {table: set(refs) & set(tables) - {table} for table, refs in tables.items()}


def test_load_levels_match_topological_sort(spark):
    expected = []
    for db, tables in make_dependency_graphs().items():
        parents, levels = get_parent_tables(tables), {}
        for level in range(1, len(tables) + 1):
            ready = [
                t for t in parents if t not in levels and parents[t] <= set(levels)
            ]
            levels.update(dict.fromkeys(ready, level))
        expected += [
            (db, f"t{t}", len(parents[t]), levels.get(t), t not in levels)
            for t in tables
        ]
    assert_rows(
        compute_load_levels(make_catalog_df(spark, make_dependency_graphs())), expected
    )


def test_load_levels_do_not_overflow_on_deep_graph_with_cycles(spark):
    deep_dag = {n: [n // 2 * 2 - 2, n // 2 * 2 - 1] for n in range(140)}
    cycles = {200: [201], 201: [200], 300: [301], 301: [302], 302: [300]}
    levels_df = compute_load_levels(make_catalog_df(spark, {"db": deep_dag | cycles}))
    expected = [(f"t{n}", n // 2 + 1) for n in deep_dag] + [
        (f"t{n}", None) for n in cycles
    ]
    assert_rows(levels_df.select("table_name", "load_level"), expected)


def test_cascaded_tables_match_breadth_first_search(spark, monkeypatch):
    monkeypatch.setattr("rowferry.operators.dependencies.PATHS_PER_GROUP", 2)
    expected = []
    for db, tables in make_dependency_graphs().items():
        parents = get_parent_tables(tables)
        for start in tables:
            visited = {start}
            for distance in range(1, len(tables)):
                children = {t for t in tables if parents[t] & visited} - visited
                expected += [
                    (db, f"t{start}", f"t{child}", distance) for child in children
                ]
                visited |= children
    assert_rows(
        find_cascaded_tables(make_catalog_df(spark, make_dependency_graphs())), expected
    )


def make_parent_map():
    """Return a node-to-parent map with a long chain, two cycles, a self-loop and a skewed random tree."""
    rng = random.Random(9)
    parents = {
        0: None,
        **{n: n - 1 for n in range(1, 40)},
        40: 41,
        41: 42,
        42: 40,
        43: 42,
    }
    parents |= {50: 51, 51: 50, 52: 51, 60: 60, 61: 999}
    return parents | {
        n: rng.choice([20, None, rng.randrange(n)]) for n in range(100, 300)
    }


def get_ancestor_chain(node, parents):
    chain = []
    while node is not None and node not in chain:
        chain.append(node)
        node = parents.get(node)
    return chain


@pytest.mark.parametrize("marked", [set(), {0, 35, 50}, {7, 60, 150}])
def test_finds_nearest_marked_ancestor_for_each_row(spark, marked, join_strategy):
    parents = make_parent_map()
    rows = [(node, parent, node in marked) for node, parent in parents.items()]
    expected = []
    for node in parents:
        hits = [
            (node, *hit)
            for hit in zip(count(), get_ancestor_chain(node, parents))
            if hit[1] in marked
        ]
        expected += hits[:1]
    nodes_df = create_small_df(
        spark, rows, "id bigint, parent_id bigint, broken boolean"
    )
    assert_rows(find_nearest_marked_ancestor(nodes_df, "broken"), expected)


@pytest.mark.parametrize("starts", [[], [39, 39, 43, 60, 61], [16, 17, 299]])
def test_with_ancestors_includes_all_ancestors(spark, starts):
    parents = make_parent_map()
    nodes_df = create_small_df(spark, parents.items(), "id bigint, parent_id bigint")
    result_df = with_ancestors(
        create_small_df(spark, [(n,) for n in starts], "id bigint"), nodes_df
    )
    assert_rows(
        result_df,
        {(n,) for start in starts for n in get_ancestor_chain(start, parents)},
    )
