"""Vectorized graph operations that run within a task on bounded chunks of edges.

The ``local_*`` functions act as map-side combiners: each is valid on any subset of a graph's edges.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCH_ROWS = 65_536


def local_leaders(
    batches: Iterator[pa.RecordBatch], chunk_rows: int
) -> Iterator[pa.RecordBatch]:
    """Map each vertex to the lowest-ranked vertex of its connected component within the chunk."""
    for chunk in chunks(batches, chunk_rows):
        vertices, endpoints = _index_vertices(chunk)
        ranks = np.empty(len(vertices), np.int64)
        ranks[endpoints[0]], ranks[endpoints[1]] = (
            chunk["src_rank"].to_numpy(),
            chunk["dst_rank"].to_numpy(),
        )
        rank_order = np.argsort(ranks, kind="stable")
        positions = np.empty_like(rank_order)
        positions[rank_order] = np.arange(len(rank_order))
        leaders = rank_order[
            compute_component_labels(len(vertices), positions[endpoints])[positions]
        ]
        yield pa.record_batch(
            {"vertex": vertices, "leader": vertices[leaders], "rank": ranks[leaders]}
        )


def local_forest(
    batches: Iterator[pa.RecordBatch], chunk_rows: int
) -> Iterator[pa.RecordBatch]:
    """Reduce each chunk to its minimum spanning forest (Boruvka), weighted by ``line_id``."""
    for chunk in chunks(batches, chunk_rows):
        chunk = chunk.sort_by("line_id")
        vertices, endpoints = _index_vertices(chunk)
        forest_mask = np.zeros(chunk.num_rows, bool)
        while len(crossing_edges := np.flatnonzero(endpoints[0] != endpoints[1])):
            min_edges = np.full(len(vertices), chunk.num_rows)
            for component_ids in endpoints:
                np.minimum.at(min_edges, component_ids[crossing_edges], crossing_edges)
            selected_edges = min_edges[min_edges < chunk.num_rows]
            forest_mask[selected_edges] = True
            endpoints = compute_component_labels(
                len(vertices), endpoints[:, selected_edges]
            )[endpoints]
        yield from chunk.filter(forest_mask).to_batches()


def local_weights(
    batches: Iterator[pa.RecordBatch], chunk_rows: int
) -> Iterator[pa.RecordBatch]:
    """Sum ``weight`` by ``(item, other)`` per chunk, keeping each item's rows contiguous."""
    for chunk in chunks(batches, chunk_rows):
        sums = chunk.group_by(["item", "other"], use_threads=False).aggregate(
            [("weight", "sum")]
        )
        item_codes = sums["item"].combine_chunks().dictionary_encode().indices
        sums = sums.take(np.argsort(item_codes.to_numpy(), kind="stable"))
        columns = [sums["item"], sums["other"], sums["weight_sum"]]
        yield from pa.table(columns, ["item", "other", "weight"]).to_batches(
            _BATCH_ROWS
        )


def chunks(batches: Iterator[pa.RecordBatch], chunk_rows: int) -> Iterator[pa.Table]:
    """Regroup batches into tables of ``chunk_rows`` rows; only the last may be shorter."""
    buffer = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        buffer = table if buffer is None else pa.concat_tables([buffer, table])
        while buffer.num_rows >= chunk_rows:
            yield buffer.slice(0, chunk_rows)
            buffer = buffer.slice(chunk_rows)
    if buffer is not None and buffer.num_rows:
        yield buffer


def _index_vertices(chunk: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct vertices and each edge's endpoints as indices into that array."""
    endpoints = np.concatenate([chunk["src"].to_numpy(), chunk["dst"].to_numpy()])
    vertices, indices = np.unique(endpoints, return_inverse=True)
    return vertices, indices.reshape(2, -1)


def compute_component_labels(num_vertices: int, endpoints: np.ndarray) -> np.ndarray:
    """Label each vertex with its component's lowest index, using hooking and pointer jumping."""
    parents = np.arange(num_vertices)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
    return parents


def tour_sums(arcs: pa.Table) -> pa.Table:
    """Compute inclusive suffix sums of ``vertices`` and XORs of ``high`` and ``low`` along tours.

    Arcs are keyed by ``(src, dst)``. A tour ends when ``next`` matches no arc in the table.
    """
    num_arcs = arcs.num_rows
    row_indices = pa.array(np.arange(num_arcs))
    next_keys = pa.table(
        [*arcs["next"].flatten(), row_indices], ["src", "dst", "place"]
    )
    arc_keys = arcs.select(["src", "dst"]).append_column("ahead", row_indices)
    links = next_keys.join(
        arc_keys, ["src", "dst"], join_type="inner", use_threads=False
    )
    successors = np.full(num_arcs + 1, num_arcs)
    successors[links["place"].to_numpy()] = links["ahead"].to_numpy()

    reducers = {"vertices": np.add, "high": np.bitwise_xor, "low": np.bitwise_xor}
    sums = {name: np.append(arcs[name].to_numpy(), 0) for name in reducers}
    while (successors < num_arcs).any():
        sums = {
            name: reducers[name](values, values[successors])
            for name, values in sums.items()
        }
        successors = successors[successors]
    columns = [
        sums[name][:num_arcs] if name in sums else arcs[name]
        for name in arcs.column_names
    ]
    return pa.table(columns, schema=arcs.schema)
