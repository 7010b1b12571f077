"""Connected components against a walk over the links."""

import random

from keyfold.llm.components import components
from keyfold.llm.frames import staged
from keyfold.sources.workspace import list_children, shared_folder, transient_scope


def _walked(links):
    root = {}
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    for node in sorted(near):
        todo = [node]
        while todo:
            at = todo.pop()
            if at not in root:
                root[at] = node
                todo += near[at]
    return root


def test_chains_hubs_and_repeated_links(spark):
    pick = random.Random(3)
    links = [(i, i + 1) for i in range(60)]  # a chain
    links += [(500, 501 + i) for i in range(300)] + [(900 + i, 2000) for i in range(300)]  # hubs at either end
    links += [tuple(sorted(pick.sample(range(3000, 3400), 2))) for _ in range(250)]
    links += links[:20]
    table = spark.createDataFrame(links, "a long, b long")
    assert dict(components(table).collect()) == _walked(links)
    assert components(table.where("a < 0")).collect() == []


def test_copies_go_with_their_scope(spark):
    work = f"{shared_folder(spark)}/keyfold-work"
    before = set(list_children(spark, work))
    with transient_scope(spark):
        links = staged(spark.createDataFrame([(1, 2), (2, 3)], "a long, b long"), "test-links")
        assert dict(components(links).collect()) == {1: 1, 2: 1, 3: 1}
    assert set(list_children(spark, work)) <= before
