"""Components of chains, stars and cycles."""

import random

import pytest

from rentscope.llm.components import connected_components


@pytest.mark.parametrize("split_hot", [False, True])
def test_components_of_mixed_shapes(spark, split_hot):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(500, i) for i in range(501, 560)]
    cycle = [(900 + i, 900 + (i + 1) % 9) for i in range(9)]
    links = chain + star + cycle + [(7, 7), (None, 8), (500, 501)]
    random.Random(1).shuffle(links)
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "u long, v long"), split_hot).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 500 for i in range(500, 560)}, **{i: 900 for i in range(900, 909)}}


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "u long, v long")).count() == 0
