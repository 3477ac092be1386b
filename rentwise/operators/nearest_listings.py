"""The first listings in ranking order for many floor plans and rents at once.

Spark brings together what belongs to one stretch of areas: its listings and the questions
about them. There, the listings are sorted once by area and price. A question then looks up
its rent among the prices and ranks only the few listings on either side of it.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# The functions below travel to the executors with their code.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LISTING = ["comp_id", "comp_property", "comp_sqft", "comp_price", "is_available"]
# Unit lines in one row of results at most, so that a floor plan with very many lines makes no giant row.
LINES_PER_ROW = 1000


class Listings:
    """Listings of equal bedrooms and bathrooms, in order of area, price and the remaining columns."""

    def __init__(self, table: pa.Table):
        table = table.take(pc.sort_indices(table, sort_keys=[(c, "ascending") for c in LISTING], null_placement="at_start"))
        area, price = (table[c].to_numpy() for c in ("comp_sqft", "comp_price"))
        # Prices that aren't numbers come last, as in Spark.
        order = np.lexsort((price, area))
        self.rows, self.tie = table.take(pa.array(order)), order
        self.area, self.price = area[order], price[order]
        names = self.rows["comp_property"].combine_chunks().dictionary_encode()
        self.property, self.names = names.indices.to_numpy(), {name: i for i, name in enumerate(names.dictionary.to_pylist())}
        self.areas, starts = np.unique(self.area, return_index=True)
        self.groups = np.split(np.arange(len(order)), starts[1:])
        from_top = np.lexsort((order, -np.nan_to_num(self.price, nan=np.inf, posinf=np.inf), self.area))
        self.falling = np.split(from_top, starts[1:])

    def _beside(self, group: np.ndarray, falling: np.ndarray, rents: np.ndarray, k: int) -> np.ndarray:
        """Per rent the ``k`` listings of ``group`` priced next below it and the ``k`` from it upwards; -1 for none.

        ``falling`` holds the same listings, highest price first.
        """
        price = np.nan_to_num(self.price[group], nan=np.inf, posinf=np.inf)
        from_rent = np.searchsorted(price, rents)
        sides = []
        for side, first in ((group, from_rent), (falling, len(group) - from_rent)):
            places = first[:, None] + np.arange(k)
            sides.append(np.where(places < len(group), side[np.minimum(places, len(group) - 1)], -1))
        return np.hstack(sides)

    def first(self, sqft: float, rents: np.ndarray, k: int, band: float, own: int | None, wanted: bool) -> np.ndarray:
        """Per rent the first ``k`` listings (all, if fewer) in ranking order, as row numbers.

        A rent of 0 stands for none. With ``own``, only listings of this property count, or only the others.
        """
        delta = np.abs(sqft - self.areas) / sqft
        near = np.flatnonzero(delta <= band)
        found, total, last = [], 0, None
        for area in near[np.argsort(delta[near], kind="stable")]:
            if total >= k and delta[area] != last:
                break
            group, falling = self.groups[area], self.falling[area]
            if own is not None:
                group, falling = (rows[(self.property[rows] == own) == wanted] for rows in (group, falling))
            if len(group) == 0:
                continue
            total, last = total + len(group), delta[area]
            if len(group) <= 3 * k:
                found.append(np.broadcast_to(group, (len(rents), len(group))))
            else:
                beside = self._beside(group, falling, rents, k)
                beside[rents == 0] = np.resize(group[np.argsort(self.tie[group])[:k]], 2 * k)
                beside[rents == 0, k:] = -1
                found.append(beside)
        if not found:
            return np.empty((len(rents), 0), dtype=np.int64)
        rows, rent = np.hstack(found), rents[:, None]
        with np.errstate(divide="ignore", invalid="ignore"):
            gap = np.where(rent > 0, np.abs((self.price[rows] - rent) / rent * 100), 0.0)
        area_gap = np.where(rows < 0, np.inf, np.abs(sqft - self.area[rows]) / sqft)
        ranked = np.lexsort((self.tie[rows], gap, area_gap), axis=-1)[:, :min(k, total)]
        return np.take_along_axis(rows, ranked, axis=1)

    def needed(self, rows: np.ndarray, k: int) -> np.ndarray:
        """Which of the ``rows`` in ranking order leave ``k`` to every property that passes over its own."""
        names = np.sort(self.property[rows], axis=1)
        most = np.ones(len(rows), dtype=np.int64)
        for n in range(1, min(k, names.shape[1] - 1) + 1):
            most += (names[:, n:] == names[:, :-n]).any(axis=1)
        return np.arange(rows.shape[1]) < (k + most)[:, None]


def _finite(rent: np.ndarray) -> np.ndarray:
    """Rents for the search: one without bounds has no price gap that tells listings apart."""
    return np.where(np.isfinite(rent), rent, 0.0)


def _answers(spots: pa.Table, listings: pa.Table, top_k: int, band: float) -> tuple[np.ndarray, pa.ListArray]:
    """Row numbers of the ``spots`` having listings, and these in ranking order."""
    empty = pa.array([], pa.int64())
    lines, rows, sizes = [empty.to_numpy()], [empty.to_numpy()], [empty.to_numpy()]
    if len(spots) and len(listings):
        known = Listings(listings)
        sqft, rent = spots["sqft"].to_numpy(), _finite(spots["rent"].to_numpy())
        names = spots["spot_property"].combine_chunks().dictionary_encode()
        name = names.indices.fill_null(-1).to_numpy()
        order = np.lexsort((name, sqft))
        changes = np.flatnonzero((np.diff(sqft[order]) != 0) | (np.diff(name[order]) != 0)) + 1
        for plan in np.split(order, changes):
            area, rents = float(sqft[plan[0]]), rent[plan]
            if name[plan[0]] < 0:
                first = known.first(area, rents, 2 * top_k, band, None, False)
                keep = known.needed(first, top_k)
            else:
                own = known.names.get(names.dictionary[name[plan[0]]].as_py(), -1)
                first = known.first(area, rents, top_k, band, own, False)
                if first.shape[1] < top_k:
                    first = np.hstack([first, known.first(area, rents, top_k - first.shape[1], band, own, True)])
                keep = np.ones(first.shape, dtype=bool)
            if first.shape[1]:
                lines.append(plan)
                rows.append(first[keep])
                sizes.append(keep.sum(axis=1))
        listings = known.rows
    ends = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int32)
    found = listings.select(LISTING).take(pa.array(np.concatenate(rows))).combine_chunks()
    structs = pa.StructArray.from_arrays(
        [c.combine_chunks() for c in found.columns], names=LISTING)
    return np.concatenate(lines), pa.ListArray.from_arrays(pa.array(ends), structs)


def first_listings(spots: pa.Table, listings: pa.Table, top_k: int, band: float) -> pa.Table:
    """``spots`` (``spot_property, bed, bath, sqft, rent``) having listings, with these as the array ``near``.

    ``near`` holds the first listings in ranking order: ``top_k`` for a named property, and otherwise
    as many as leave ``top_k`` to any property that passes over its own listings.
    """
    answered, near = _answers(spots, listings, top_k, band)
    return spots.select(["spot_property", "bed", "bath", "sqft", "rent"]).take(pa.array(answered)).append_column("near", near)


def lines_with_listings(lines: pa.Table, listings: pa.Table, top_k: int, band: float, columns: list[str]) -> pa.Table:
    """Unit lines beside the ``near`` of their spot (null without listings), gathered as the array ``lines``.

    Lines have the columns of a spot and further ones; ``columns`` are returned. Each spot is searched once.
    """
    n = len(lines)
    sqft, rent = lines["sqft"].to_numpy(), _finite(lines["rent"].to_numpy())
    name = lines["spot_property"].combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy()
    order = np.lexsort((rent, name, sqft))
    starts_spot = np.arange(n) == 0
    for values in (sqft[order], name[order], rent[order]):
        starts_spot[1:] |= values[1:] != values[:-1]
    rows = np.flatnonzero(starts_spot | (np.arange(n) % LINES_PER_ROW == 0))
    spot_of_row = (np.cumsum(starts_spot) - 1)[rows]
    spots = lines.take(pa.array(order[starts_spot]))
    answered, found = _answers(spots, listings, top_k, band)
    place = np.full(len(spots), -1)
    place[answered] = np.arange(len(answered))
    index = place[spot_of_row]
    gathered = lines.select(columns).take(pa.array(order)).combine_chunks()
    structs = pa.StructArray.from_arrays([c.combine_chunks() for c in gathered.columns], names=columns)
    return pa.table({"near": found.take(pa.array(index, mask=index < 0)),
                     "lines": pa.ListArray.from_arrays(pa.array(np.append(rows, n).astype(np.int32)), structs)})
