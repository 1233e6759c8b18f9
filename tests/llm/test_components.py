import random
from collections import Counter
from itertools import combinations, pairwise, product

import pyarrow as pa

from tallyhouse.llm import components, tiles
from tallyhouse.llm.frames import deduplicate_by_key
from tests.llm.support import TEXT_SCHEMA, reference_connected_components
from tests.support.frames import collect_sorted


def test_connected_components_resolves_path_and_star_in_small_batches(
    frame, as_if_large, set_conf, monkeypatch
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    monkeypatch.setattr(components, "LINKS_AT_ONCE", 1)
    path = random.Random(0).sample(range(-12, 12), 24)
    edges = [
        *pairwise(path),
        *((999, leaf) for leaf in range(100, 200)),
        (500, 501),
        (501, 500),
        (600, 600),
    ]
    edges_df = frame(components.EDGE_SCHEMA, [*edges, (700, None)])
    actual = dict(components.connected_components(edges_df).collect())
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_each_pair_in_bucket_is_compared_once_in_bounded_tiles(
    frame, set_conf, monkeypatch
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    monkeypatch.setattr(tiles, "MATRIX_CELLS", 50)
    buckets = [range(60), range(58, 63), range(70, 72), (73, 75), (80,)]
    band_counts = [6, 1, 1, 5, 2]
    rows = [
        (bucket, band_counts[bucket], node)
        for bucket, nodes in enumerate(buckets)
        for node in nodes
    ]

    def emit_pairs(batch, slice_pairs):
        nodes = batch["node"].to_pylist()
        indices = range(len(batch))
        for left_slice, right_slice in slice_pairs:
            for left, right in product(indices[left_slice], indices[right_slice]):
                if left < right:
                    yield pa.record_batch(
                        {
                            "a": [nodes[left]],
                            "b": [nodes[right]],
                            "width": [len(nodes[right_slice])],
                        }
                    )

    members_df = frame("bucket bigint, bands bigint, node bigint", rows)
    actual = tiles.compare_in_tiles(
        members_df, emit_pairs, "a bigint, b bigint, width bigint"
    ).collect()
    expected = Counter(pair for nodes in buckets for pair in combinations(nodes, 2))
    assert Counter((min(a, b), max(a, b)) for a, b, _ in actual) == expected
    assert max(row.width for row in actual) < 20


def test_deduplicate_by_key_drops_null_keys_and_duplicates(frame):
    df = frame(
        TEXT_SCHEMA, [(1, None), (1, "a"), (1, "b"), (2, None), (2, None), (None, "c")]
    )
    assert collect_sorted(deduplicate_by_key(df, "doc_id", "text")) == [
        (1, "b"),
        (2, None),
    ]
