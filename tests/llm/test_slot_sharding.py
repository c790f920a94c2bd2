"""Shards hold nearly equal bytes, places have no gaps, and rebalancing moves few slots."""

from __future__ import annotations

import random
from collections import defaultdict

from fxpanes.llm.slot_sharding import first_map, rebalanced, sharded


def test_places_and_balance(spark):
    rng = random.Random(2)
    rows = [(i, rng.randrange(1, 5000), "x", 9) for i in range(3000)] + [(5000, 20000, None, 1), (5001, None, "y", 1)]
    rows += [(7, 10, "same key", 1), (None, 3, "no key", 1)]
    records = spark.createDataFrame(rows, "doc_id long, size long, shard string, place int")
    result = sharded(records, 8).collect()
    assert len(result) == len(rows)
    shards = defaultdict(list)
    for row in result:
        shards[row.shard].append(row)
        assert row.map_version == 2
    totals = [sum(r.size or 0 for r in own) for own in shards.values()]
    assert len(shards) == 8 and max(totals) - min(totals) < 0.01 * sum(totals) / 8
    for own in shards.values():
        assert sorted(r.place for r in own) == list(range(len(own)))
    assert len({r.shard for r in result if r.doc_id == 7}) == 1


def test_an_edit_moves_only_what_it_must():
    sizes = {slot: 100 for slot in range(4096)} | {0: 1000}
    second = rebalanced(first_map(16), sizes, 16)
    assert sum(a != b for a, b in zip(first_map(16).shards, second.shards)) <= 10
    assert rebalanced(second, sizes, 16).shards == second.shards
    grown = rebalanced(second, sizes, 17)
    moved = [slot for slot in range(4096) if grown.shards[slot] != second.shards[slot]]
    assert 200 < len(moved) < 300 and {grown.shards[s] for s in moved} == {16}


def test_a_later_run_starts_from_the_stored_map(spark, tmp_path):
    rng = random.Random(5)
    rows = [(i, rng.randrange(1, 5000)) for i in range(6000)]
    folder = str(tmp_path / "slot-map")

    def dealt(count, shards):
        records = spark.createDataFrame(rows[:count], "doc_id long, size long")
        return {r.doc_id: (r.shard, r.map_version) for r in sharded(records, shards, map_folder=folder).collect()}

    first = dealt(5900, 8)
    assert dealt(5900, 8) == first
    larger = dealt(6000, 8)
    assert {version for _, version in larger.values()} == {3}
    assert sum(larger[i][0] != first[i][0] for i in first) < 0.03 * len(first)
    fewer = dealt(6000, 7)
    assert {shard for shard, _ in fewer.values()} == set(range(7))
    assert sum(fewer[i][0] != larger[i][0] for i in larger if larger[i][0] < 7) < 0.05 * len(larger)
    totals = [sum(size for i, size in rows if fewer[i][0] == shard) for shard in range(7)]
    assert max(totals) - min(totals) < 0.01 * sum(totals) / 7


def test_empty_table(spark):
    assert sharded(spark.createDataFrame([], "doc_id long, size long"), 4).count() == 0
