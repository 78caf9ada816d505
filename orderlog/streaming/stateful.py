"""Keyed stateful operators for live streams (``transformWithStateInPandas``).

* ``RunningTotals``: lifetime count and value per product, updated as each of its
  one-minute windows closes; the state is kept forever, never expired.
* ``BufferedEnrichment``: the arrival-order enrichment join.  The version held
  per product lives in state, and so do orders that arrived before their
  product's first version, until it arrives.

* ``FirstDeliveries``: passes each record of an at-least-once topic on once,
  remembering the positions seen as intervals.

All run on the executors, one key at a time, with Arrow batches in
and out; rows of a key are put in arrival order before they are applied, since
Spark does not keep row order through the shuffle.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from orderlog.streaming.bundles import unbundled

# The processors are sent to the Python workers by value, so executors need not
# have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RUNNING_TOTALS_SCHEMA = ("productId string, windowEnd bigint, productName string, orderCount bigint, "
                         "orderValue decimal(38,2)")
HELD_STATE = "held"
WAITING_STATE = "waiting"


def packed(frame: pd.DataFrame) -> bytes:
    """A frame as one value of the state, written and read in a single call whatever its rows."""
    batch = pa.RecordBatch.from_pandas(frame, preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpacked(value: bytes) -> pd.DataFrame:
    return pa.ipc.open_stream(value).read_pandas()


class RunningTotals(StatefulProcessor):
    """Adds each closed window's statistic to its product's lifetime totals and emits them.

    A state key serves many products, whose totals are read and written in one call.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.totals = handle.getValueState("totals", "products binary")

    def handleInputRows(self, key, rows, timerValues):
        windows = pd.concat(list(rows), ignore_index=True).sort_values("windowEnd", kind="stable")
        totals = {}
        if self.totals.exists():
            stored = unpacked(self.totals.get()[0])
            totals = {p: (n, Decimal(value), name) for p, n, value, name in stored.itertuples(index=False)}
        after = []
        for product, count, value, name in zip(windows["productId"], windows["orderCount"].tolist(), windows["orderValue"],
                                               windows["productName"]):
            n, total, name = totals.get(product, (0, Decimal(0), name))
            totals[product] = n + count, total + value, name
            after.append(totals[product])
        counts, values, names = zip(*after)
        self.totals.update((packed(pd.DataFrame(
            [(p, n, str(value), name) for p, (n, value, name) in totals.items()],
            columns=["productId", "orderCount", "orderValue", "productName"])),))
        yield pd.DataFrame({"productId": windows["productId"].to_numpy(), "windowEnd": windows["windowEnd"].to_numpy("int64"),
                            "productName": names, "orderCount": counts, "orderValue": values})

    def close(self) -> None:
        pass


class BufferedEnrichment(StatefulProcessor):
    """Joins each order to the version its product holds when it arrives.

    A state key serves many products, whose rows are joined together, so the
    calls to the state grow with the keys and not with the products.  Input rows come in
    bundles (``bundles``) and carry ``is_version``, ``productId``, the arrival-order columns ``order``, and
    ``ts``, ``text`` and ``cents``: an order's time, id and amount, or a version's time and name.

    The held version is the first version, replaced only by a version with a
    strictly greater time.  Orders arriving before any version wait in state and
    leave with the first version; they are emitted once and never revised.
    ``carry`` names the order columns copied to the output (its identity).
    With ``emit_column``, the output also tells the arrival position at which a
    row was emitted: its own, or that of the version that released it.
    """

    def __init__(self, order: Sequence[str] = ("seq",), carry: Sequence[str] = ("seq",),
                 emit_column: str | None = "emitSeq"):
        self.order = list(order)
        self.carry = list(carry)
        self.emit_column = emit_column

    def output_schema(self) -> str:
        carried = ", ".join(f"{c} {_CARRY_TYPES[c]}" for c in self.carry)
        extra = f", {self.emit_column} bigint" if self.emit_column else ""
        return f"{carried}, orderId string, productId string, productName string, cents bigint, orderTs bigint, productTs bigint{extra}"

    def init(self, handle: StatefulProcessorHandle) -> None:
        # The version held per product, and the number of entries with waiting orders.
        self.held = handle.getValueState(HELD_STATE, "versions binary, waiting int")
        self.waiting = handle.getMapState(WAITING_STATE, "n int", "orders binary")
        self.parked = handle.getMapState("parked", "n int", "orders binary")

    def _stored(self) -> tuple[pd.DataFrame, int]:
        if self.held.exists():
            versions, waiting = self.held.get()
            return unpacked(versions), waiting
        return pd.DataFrame({"productId": [], "ts": np.array([], "int64"), "text": []}), 0

    def handleInitialState(self, key, initialState, timerValues):
        """Take over the versions held and the orders waiting when another run stopped."""
        versions, waiting = self._stored()
        for frame in _frames([initialState]):
            is_version = frame["is_version"].to_numpy(bool)
            versions = pd.concat([versions, frame.loc[is_version, versions.columns]], ignore_index=True)
            waiting = self._wait([frame[~is_version]], waiting)
        self.held.update((packed(versions), waiting))

    def handleInputRows(self, key, rows, timerValues):
        versions, orders, size, parked = [], [], 0, 0
        for frame in _frames(rows):
            is_version = frame["is_version"].to_numpy(bool)
            versions.append(frame[is_version])
            orders.append(frame[~is_version])
            size += len(orders[-1])
            if size >= PARK_ROWS:
                # Which version an order takes is known only once all rows are read.
                self.parked.updateValue((parked,), (packed(pd.concat(orders, ignore_index=True)),))
                orders, size, parked = [], 0, parked + 1

        held, waiting = self._stored()
        before = waiting
        changes = self._changes(held, pd.concat(versions, ignore_index=True))
        products, starts = np.unique(changes["code"].to_numpy(), return_index=True)
        ids = pd.Index(changes["productId"].to_numpy()[starts], dtype=object)
        changed = bool(changes["new"].any())
        new_products = ids[changes["new"].to_numpy(bool)[starts]]
        if waiting and len(new_products):
            waiting = yield from self._release(waiting, new_products, changes.iloc[starts], ids)
        late = []
        for n in range(parked):
            yield from self._join(unpacked(self.parked.getValue((n,))[0]), changes, starts, ids, late)
            self.parked.removeKey((n,))
            waiting, late = self._wait(late, waiting), []
        if size:
            yield from self._join(pd.concat(orders, ignore_index=True), changes, starts, ids, late)
            waiting = self._wait(late, waiting)
        if changed or waiting != before:
            last = np.append(starts[1:], len(changes)) - 1 if len(products) else starts
            self.held.update((packed(changes.iloc[last][["productId", "ts", "text"]]), waiting))

    def _changes(self, held: pd.DataFrame, versions: pd.DataFrame) -> pd.DataFrame:
        """Per product, in arrival order, the version held before (if any) and each one that replaced it."""
        log = pd.concat([held.assign(new=0, **dict.fromkeys(self.order, 0)), versions.assign(new=1)], ignore_index=True)
        log["code"] = pd.factorize(log["productId"])[0]
        log = log.iloc[np.lexsort([*[log[c].to_numpy("int64") for c in reversed(self.order)], log["new"], log["code"]])]
        code, ts = log["code"].to_numpy(), log["ts"].astype("int64")
        highest = ts.groupby(code).cummax().to_numpy()
        first = np.append(True, code[1:] != code[:-1])[:len(code)]
        takes_over = first | (ts.to_numpy() > np.append(0, highest[:-1])[:len(code)])
        return log[takes_over]

    def _join(self, orders: pd.DataFrame, changes: pd.DataFrame, starts: np.ndarray, ids: pd.Index, late: list):
        """Orders with the version held at their arrival, or else their product's first; the others go to ``late``."""
        product = ids.get_indexer(orders["productId"])
        known = product >= 0
        if not known.all():
            late.append(orders[~known])
            orders, product = orders[known], product[known]
        if not len(orders):
            return
        n = len(changes)
        marks = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, n)))
        code = np.concatenate([marks, product])
        new = np.concatenate([changes["new"].to_numpy("int64"), np.ones(len(orders), "int64")])
        at = [np.concatenate([changes[c].to_numpy("int64"), orders[c].to_numpy("int64")]) for c in reversed(self.order)]
        log = np.lexsort([*at, new, code])
        is_order = log >= n
        taken = (np.cumsum(~is_order) - 1)[is_order]
        row = log[is_order] - n
        orders, product = orders.iloc[row], product[row]
        early = taken < starts[product]
        taken = np.where(early, starts[product], taken)
        yield self._enriched(orders, changes.iloc[taken], early)

    def _release(self, waiting: int, products: pd.Index, firsts: pd.DataFrame, ids: pd.Index):
        """Emit the waiting orders of products that got their first version; returns the number of entries left.

        Entries are read one by one, so a long wait list is never held in memory whole.
        """
        kept = 0
        for n in range(waiting):
            orders = unpacked(self.waiting.getValue((n,))[0])
            leaves = orders["productId"].isin(products).to_numpy()
            if leaves.any():
                out, orders = orders[leaves], orders[~leaves]
                yield self._enriched(out, firsts.iloc[ids.get_indexer(out["productId"])], np.ones(len(out), bool))
            if len(orders):
                if leaves.any() or kept < n:
                    self.waiting.updateValue((kept,), (packed(orders),))
                kept += 1
        for n in range(kept, waiting):
            self.waiting.removeKey((n,))
        return kept

    def _wait(self, orders: list[pd.DataFrame], waiting: int) -> int:
        """Add orders to the wait list, filling its last entry first; returns its number of entries."""
        if not sum(map(len, orders)):
            return waiting
        columns = [*dict.fromkeys([*self.order, *self.carry]), "productId", "ts", "text", "cents"]
        rows = pd.concat([o[columns] for o in orders], ignore_index=True)
        if waiting:
            last = unpacked(self.waiting.getValue((waiting - 1,))[0])
            if len(last) < WAIT_ROWS:
                rows, waiting = pd.concat([last, rows], ignore_index=True), waiting - 1
        for start in range(0, len(rows), WAIT_ROWS):
            self.waiting.updateValue((waiting,), (packed(rows.iloc[start:start + WAIT_ROWS]),))
            waiting += 1
        return waiting

    def _enriched(self, orders: pd.DataFrame, versions: pd.DataFrame, early: np.ndarray) -> pd.DataFrame:
        frame = {c: orders[c].to_numpy("int64") for c in self.carry}
        frame |= {"orderId": orders["text"].to_numpy(), "productId": orders["productId"].to_numpy(),
                  "productName": versions["text"].to_numpy(), "cents": orders["cents"].to_numpy("int64"),
                  "orderTs": orders["ts"].to_numpy("int64"), "productTs": versions["ts"].to_numpy("int64")}
        if self.emit_column:
            at = self.order[0]
            frame[self.emit_column] = np.where(early, versions[at].to_numpy("int64"), orders[at].to_numpy("int64"))
        return pd.DataFrame(frame)

    def close(self) -> None:
        pass


class FirstDeliveries(StatefulProcessor):
    """Passes on each position once.

    Positions (``place``) seen without a gap are one interval, so the state grows with
    the gaps between positions and not with their number.
    """

    def __init__(self, columns: Sequence[str]):
        self.columns = list(columns)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState("seen", "starts binary, ends binary")

    def handleInputRows(self, key, rows, timerValues):
        starts, ends = (np.frombuffer(b, "int64") for b in (self.seen.get() if self.seen.exists() else (b"", b"")))
        changed = False
        for table in unbundled(rows, READ_ROWS):
            places, row = np.unique(table["place"].to_numpy(), return_index=True)
            at = np.searchsorted(starts, places, side="right")
            new = places >= np.append(ends, np.iinfo("int64").min)[at - 1]
            if new.any():
                first = np.concatenate([starts, places[new]])
                order = np.argsort(first, kind="stable")
                first, last = first[order], np.concatenate([ends, places[new] + 1])[order]
                apart = first[1:] != last[:-1]
                starts, ends = first[np.append(True, apart)], last[np.append(apart, True)]
                changed = True
                # Arrow types keep whole numbers exact beside nulls.
                yield table.select(self.columns).take(np.sort(row[new])).to_pandas(types_mapper=pd.ArrowDtype)
        if changed:
            self.seen.update((starts.tobytes(), ends.tobytes()))

    def close(self) -> None:
        pass


def _frames(bundles: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return (table.to_pandas() for table in unbundled(bundles, PARK_ROWS))


# Records of one state key that are looked up together.
READ_ROWS = 500_000

# Orders of one state key that are joined together; more in one micro-batch are parked in state meanwhile.
PARK_ROWS = 50_000

# Waiting orders in one entry of the state.
WAIT_ROWS = 5_000

# Types of the order columns a processor may carry to its output.
_CARRY_TYPES = {"seq": "bigint", "src_partition": "int", "src_offset": "bigint"}
