"""The sequential allocation step of ``commitment_consumption``, which runs on the executors.

Events arrive sorted by group and date. An event with an ``order_guid`` opens a window in its pool; any
other event is a sale to allocate against the windows in its pools.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched, chain, groupby
from operator import attrgetter, itemgetter

import pandas as pd

_ROWS_PER_FRAME = 10_000


def replay_partition(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replay sorted events to produce one ``(order_guid, remaining_qty, exhausted_date)`` row per window."""
    events = chain.from_iterable(frame.itertuples(index=False) for frame in frames)
    balances = chain.from_iterable(
        _replay_events(group)
        for _, group in groupby(events, attrgetter("group", "material"))
    )
    for batch in batched(balances, _ROWS_PER_FRAME):
        yield pd.DataFrame(batch)


def _replay_events(events: Iterable) -> Iterator[tuple]:
    """Yield each window's final balance. Only pending windows are kept in memory; sales are streamed."""
    heaps_by_pool = defaultdict(list)
    for event in events:
        heaps = [heaps_by_pool[pool_id] for pool_id in event.pools]
        if event.order_guid is not None:
            heapq.heappush(heaps[0], (event.end_date, event.order_guid, event.quantity))
            continue
        unallocated_qty = event.quantity
        while unallocated_qty and any(heaps):
            heap = min(filter(None, heaps), key=itemgetter(0))
            end_date, order_guid, remaining_qty = heapq.heappop(heap)
            if end_date < event.doc_date:
                yield order_guid, remaining_qty, None
                continue
            allocated_qty = min(unallocated_qty, remaining_qty)
            unallocated_qty = unallocated_qty - allocated_qty
            remaining_qty = remaining_qty - allocated_qty
            if remaining_qty:
                heapq.heappush(heap, (end_date, order_guid, remaining_qty))
            else:
                yield order_guid, remaining_qty, event.doc_date
    for _, order_guid, remaining_qty in chain.from_iterable(heaps_by_pool.values()):
        yield order_guid, remaining_qty, None
