import random

from classlens.operators.components import components, merging_steps


def test_chains_in_any_order_take_few_passes(spark):
    n = 800
    orders = [list(range(n)), list(range(n, 0, -1)), random.Random(2).sample(range(n), n)]
    chains = [[10_000 * i + x for x in order] for i, order in enumerate(orders)]
    links = [pair for chain in chains for pair in zip(chain, chain[1:])]
    star = [(50_000, 50_000 + i) for i in range(1, 300)]
    df = spark.createDataFrame([*links, *star, (7, 7), (60_000, 60_000), links[0]], "a bigint, b bigint").coalesce(2)
    assert len(merging_steps(df)) <= 8
    want = {x: min(chain) for chain in [*chains, range(50_000, 50_300), [60_000]] for x in chain}
    got = components(df).collect()
    assert len(got) == len(want) and {r.node: r.comp for r in got} == want


def test_no_links(spark):
    assert components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0
