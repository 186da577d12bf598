"""The ridge regressions of one block of ratings, solved inside a task."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickloom.functions.matrices import MAX_TILE_ELEMENTS, to_list_array, to_matrix
from clickloom.functions.workers import freeze_gc_once

# One row per slice of a block: the opposite ids that it ``needs``, the ``popular`` ones among them
# with their own blocks, and its ratings in Arrow's own format, which every iteration can use
# without converting them number by number.
BLOCKS_SCHEMA = "block int, needs array<bigint>, popular array<bigint>, homes array<int>, content binary"

# ``onward`` lists the opposite side's blocks that need the vector. Where a row covers only a piece
# of an id's ratings, ``moments`` holds their normal equations, to be added up with the others.
# A row that ``is_sum`` is about a popular opposite id, and has such equations as its ``features``.
SOLUTIONS_SCHEMA = (
    "id bigint, pair_count bigint, features array<double>, squared_error double, loss double, "
    "onward array<int>, moments array<double>, is_sum boolean"
)

# Vectors, or sums of normal equations, that one task has for one block, as two packed arrays.
FACTOR_MESSAGES_SCHEMA = (
    "block int, ids binary, vectors binary, summed_ids binary, sums binary"
)

# Regressions are solved together if their sizes differ by less than a third of a doubling.
_SIZE_CLASSES_PER_DOUBLING = 3


def normal_equation_size(rank: int) -> int:
    """The numbers in one id's normal equations: a triangle of products, and the count of pairs."""
    return (rank + 1) * (rank + 2) // 2 + 1


def write_block(ratings: pa.Table) -> pa.Table:
    """Turn a slice's rows of ``block, id, is_piece, other, other_block, rating, sums`` into one.

    Where a row ``sums``, the other id gets normal equations from here instead of the vector.
    A row without ``other`` only names a block that needs the vector.
    """
    ids, firsts, owners = np.unique(
        ratings["id"], return_index=True, return_inverse=True
    )
    sums = ratings["sums"].to_numpy()
    other_blocks = ratings["other_block"].to_numpy()
    held = np.flatnonzero(ratings["other"].is_valid())
    held = held[np.argsort(owners[held], kind="stable")]
    counts = np.bincount(owners[held], minlength=len(ids))
    others = ratings["other"].take(held).to_numpy()
    routes = np.unique((owners << 32 | other_blocks)[~sums])
    rated = pa.table(
        {
            "id": ids,
            "is_piece": ratings["is_piece"].take(firsts),
            "others": to_list_array(others, counts),
            "ratings": to_list_array(ratings["rating"].take(held).to_numpy(), counts),
            "onward": to_list_array(
                routes.astype("i4"), np.bincount(routes >> 32, minlength=len(ids))
            ),
        }
    )
    content = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(content, rated.schema, options=options) as writer:
        writer.write_table(rated)
    popular, places = np.unique(
        ratings["other"].filter(sums).to_numpy(), return_index=True
    )
    return pa.table(
        {
            "block": ratings["block"][:1],
            "needs": [np.unique(others)],
            "popular": [popular],
            "homes": [other_blocks[sums][places]],
            "content": [content.getvalue().to_pybytes()],
        }
    )


def read_block(content: bytes | pa.Buffer) -> pa.Table:
    """A slice's ratings, as one row of ``id, is_piece, others, ratings, onward`` per id."""
    return pa.ipc.open_stream(content).read_all()


def _pack_rows(rows: np.ndarray, firsts: np.ndarray) -> pa.Array:
    """Runs of rows as binary values, without copying them."""
    offsets = pa.array(np.append(firsts, len(rows)) * rows[:1].nbytes, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(rows)]
    return pa.Array.from_buffers(pa.binary(), len(firsts), buffers)


def _unpack_values(values: pa.ChunkedArray, number_type: str) -> np.ndarray:
    """The numbers in all binary values of a column, read where they lie."""
    whole = values.chunk(0) if values.num_chunks == 1 else values.combine_chunks()
    if whole.null_count == len(whole):
        return np.empty(0, number_type)
    _, offsets, data = whole.buffers()
    offsets = np.frombuffer(
        offsets, "i8" if pa.types.is_large_binary(whole.type) else "i4"
    )
    first, end = offsets[[whole.offset, whole.offset + len(whole)]]
    return np.frombuffer(data[first:end], number_type)


@dataclass(frozen=True)
class _GroupedRatings:
    """Ratings in runs of ``counts``, one run per regression, with their vectors' ``places``."""

    vectors: np.ndarray
    places: np.ndarray
    ratings: np.ndarray
    counts: np.ndarray

    def stacks(self, chosen: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Regressions of similar size: their places among the chosen, padded inputs and targets."""
        starts = (np.cumsum(self.counts) - self.counts)[chosen]
        counts = self.counts[chosen]
        filled = np.flatnonzero(counts)
        size_classes = (_SIZE_CLASSES_PER_DOUBLING * np.log2(counts[filled])).astype(
            int
        )
        for size_class in np.unique(size_classes):
            members = filled[size_classes == size_class]
            slots = np.arange(counts[members].max())
            step = max(1, MAX_TILE_ELEMENTS // (len(slots) * self.vectors.shape[1]))
            for first in range(0, len(members), step):
                some = members[first : first + step]
                is_padding = slots >= counts[some, None]
                rows = np.where(is_padding, 0, starts[some, None] + slots)
                inputs = self.vectors.take(self.places[rows], axis=0).astype(
                    "f8", copy=False
                )
                targets = self.ratings[rows, None]
                inputs[is_padding] = targets[is_padding] = 0
                yield some, inputs, targets

    def add_moments(self, chosen: np.ndarray, totals: np.ndarray) -> None:
        """Add the normal equations of each chosen regression to its row of the totals."""
        size = self.vectors.shape[1] + 1
        triangle = np.flatnonzero(np.tri(size))
        step = max(1, MAX_TILE_ELEMENTS // size**2)
        for some, inputs, targets in self.stacks(chosen):
            equations = np.concatenate([inputs, targets], axis=2)
            for few in (
                slice(first, first + step) for first in range(0, len(some), step)
            ):
                products = equations[few].transpose(0, 2, 1) @ equations[few]
                totals[some[few], :-1] += products.reshape(-1, size**2).take(
                    triangle, axis=1
                )
        totals[:, -1] += self.counts[chosen]


@dataclass(frozen=True)
class LeastSquaresSolver:
    """Finds each id's vector from the vectors that it has rated, or been rated by.

    Numbers are sent between tasks as ``number_type``, and always multiplied in double precision.
    """

    rank: int
    reg_param: float
    number_type: str = "float64"

    def solve(
        self, block: pa.Table, parcels: pa.Table, sums: bool = False
    ) -> Iterator[pa.Table]:
        """One solution for each id, or piece of an id, in a block, which is opened slice by slice.

        With ``sums``, a last table has what these vectors add to the equations of the popular ids.
        """
        freeze_gc_once()
        sources = pa.array(_unpack_values(parcels["ids"], "int64"))
        vectors = _unpack_values(parcels["vectors"], self.number_type).reshape(
            -1, self.rank
        )
        popular, firsts = np.unique(
            pc.list_flatten(block["popular"]), return_index=True
        )
        slots = (
            pc.index_in(sources, pa.array(popular, pa.int64())).fill_null(-1).to_numpy()
        )
        totals = np.zeros(
            (len(popular) if sums else 0, normal_equation_size(self.rank))
        )
        for content in block["content"]:
            rated = read_block(content.as_buffer())
            pairs = _GroupedRatings(
                vectors,
                pc.index_in(pc.list_flatten(rated["others"]), sources).to_numpy(),
                pc.list_flatten(rated["ratings"]).to_numpy(),
                pc.list_value_length(rated["others"]).to_numpy().astype(np.int64),
            )
            solved = self._solve_slice(rated, pairs, parcels)
            if len(totals):
                turned = self._turned(rated, pairs, solved, slots, len(totals))
                turned.add_moments(np.arange(len(totals)), totals)
            yield solved
        if len(totals):
            homes = pc.list_flatten(block["homes"]).to_numpy()[firsts]
            ones = np.ones(len(totals))
            columns = {
                field.name: pa.nulls(len(totals), field.type) for field in solved.schema
            }
            columns["id"], columns["is_sum"] = popular, ones.astype(bool)
            columns["features"] = to_list_array(totals, ones * totals.shape[1])
            columns["onward"] = to_list_array(homes, ones)
            yield pa.table(columns, solved.schema)

    def join_pieces(
        self, solutions: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Pass whole solutions on, and replace all pieces of an id by their joint solution."""
        totals = {}
        for batch in solutions:
            is_whole = pc.equal(pc.list_value_length(batch["moments"]).fill_null(0), 0)
            yield batch.filter(is_whole)
            for piece in batch.filter(pc.invert(is_whole)).to_pylist():
                moments, onward = totals.get(piece["id"], (0.0, set()))
                onward.update(piece["onward"])
                totals[piece["id"]] = (moments + np.array([piece["moments"]]), onward)
        for own_id, (moments, onward) in totals.items():
            count, features, error, others_size = (
                part[0] for part in self._from_moments(moments)
            )
            solution = {
                "id": own_id,
                "pair_count": count,
                "features": features,
                "squared_error": error,
                "loss": self._loss(error, count, features, others_size),
                "onward": sorted(onward),
                "is_sum": False,
            }
            yield pa.RecordBatch.from_pylist([solution], batch.schema)

    def pack(self, solutions: pa.Table | pa.RecordBatch) -> pa.Table:
        """Bundle rows of ``id, features, onward, is_sum`` into parcels for the blocks they name."""
        is_sum = np.asarray(solutions["is_sum"])
        if is_sum.any() and not is_sum.all():
            return pa.concat_tables(
                self.pack(solutions.filter(own)) for own in (is_sum, ~is_sum)
            )
        destinations = np.asarray(pc.list_flatten(solutions["onward"]))
        by_destination = np.argsort(destinations, kind="stable")
        rows = np.asarray(pc.list_parent_indices(solutions["onward"]))[by_destination]
        blocks, firsts = np.unique(destinations[by_destination], return_index=True)
        width = normal_equation_size(self.rank) if is_sum.any() else self.rank
        numbers = to_matrix(solutions["features"], width).astype(
            self.number_type, copy=False
        )
        filled = [
            _pack_rows(part[rows], firsts)
            for part in (np.asarray(solutions["id"]), numbers)
        ]
        unused = [pa.nulls(len(blocks), pa.binary())] * 2
        columns = unused + filled if is_sum.any() else filled + unused
        return pa.table(
            [blocks, *columns], ["block", "ids", "vectors", "summed_ids", "sums"]
        )

    def _solve_slice(
        self, rated: pa.Table, pairs: _GroupedRatings, parcels: pa.Table
    ) -> pa.Table:
        counts = pairs.counts.copy()
        width = normal_equation_size(self.rank)
        features = np.zeros((len(counts), self.rank))
        errors, others_size = np.zeros((2, len(counts)))
        for some, inputs, targets in pairs.stacks(np.arange(len(counts))):
            solved = self._ridge(inputs, targets, counts[some])
            features[some] = solved[:, :, 0]
            errors[some] = np.square(targets - inputs @ solved).sum(axis=(1, 2))
            others_size[some] = np.einsum("nij,nij->n", inputs, inputs)

        for some, moments in self._received_sums(rated["id"], parcels):
            pairs.add_moments(some, moments)
            joint = self._from_moments(moments)
            counts[some], features[some], errors[some], others_size[some] = joint

        is_piece = rated["is_piece"].to_numpy()
        moments = np.zeros((is_piece.sum(), width))
        pairs.add_moments(np.flatnonzero(is_piece), moments)
        return pa.table(
            {
                "id": rated["id"],
                "pair_count": counts,
                "features": to_list_array(features, np.full(len(counts), self.rank)),
                "squared_error": errors,
                "loss": self._loss(errors, counts, features, others_size),
                "onward": rated["onward"],
                "moments": to_list_array(moments, is_piece * width),
                "is_sum": np.zeros(len(counts), bool),
            }
        )

    def _turned(
        self,
        rated: pa.Table,
        pairs: _GroupedRatings,
        solved: pa.Table,
        slots: np.ndarray,
        popular: int,
    ) -> _GroupedRatings:
        """A slice's pairs as the popular ids see them, but for pieces, which have no vector yet."""
        owners = np.repeat(np.arange(len(rated)), pairs.counts)
        slots = slots[pairs.places]
        summed = np.flatnonzero((slots >= 0) & ~rated["is_piece"].to_numpy()[owners])
        slots = slots[summed].astype(np.min_scalar_type(popular))
        summed = summed[np.argsort(slots, kind="stable")]
        vectors = to_matrix(solved["features"], self.rank).astype(
            self.number_type, copy=False
        )
        counts = np.bincount(slots, minlength=popular)
        return _GroupedRatings(vectors, owners[summed], pairs.ratings[summed], counts)

    def _received_sums(
        self, ids: pa.ChunkedArray, parcels: pa.Table
    ) -> Iterator[tuple]:
        """For a few ids at a time: their places, and the totals of the equations sent for them."""
        width = normal_equation_size(self.rank)
        sums = _unpack_values(parcels["sums"], self.number_type).reshape(-1, width)
        if not len(sums):
            return
        owners = pc.index_in(
            _unpack_values(parcels["summed_ids"], "int64"), ids
        ).fill_null(-1)
        order = np.argsort(owners.to_numpy(), kind="stable")
        places, firsts = np.unique(owners.take(order), return_index=True)
        own = [
            group for group in zip(places, np.split(order, firsts[1:])) if group[0] >= 0
        ]
        step = max(1, MAX_TILE_ELEMENTS // width)
        for first in range(0, len(own), step):
            some, groups = zip(*own[first : first + step])
            yield np.array(some), np.array(
                [sums[rows].sum(axis=0, dtype="f8") for rows in groups]
            )

    def _from_moments(self, moments: np.ndarray) -> tuple[np.ndarray, ...]:
        """Solve normal equations: counts, vectors, squared errors and the inputs' squared sizes."""
        counts, (rows, columns) = moments[:, -1].astype(np.int64), np.tril_indices(
            self.rank + 1
        )
        products = np.empty((len(moments), self.rank + 1, self.rank + 1))
        products[:, rows, columns] = products[:, columns, rows] = moments[:, :-1]
        grams = products[:, :-1, :-1]
        penalties = self.reg_param * counts[:, None, None] * np.eye(self.rank)
        features = np.linalg.solve(grams + penalties, products[:, :-1, -1:])[:, :, 0]
        misfits = np.column_stack([features, np.full(len(features), -1.0)])
        errors = np.einsum("ni,nij,nj->n", misfits, products, misfits).clip(min=0)
        return counts, features, errors, np.einsum("nii->n", grams)

    def _ridge(
        self, inputs: np.ndarray, targets: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        turned = inputs.transpose(0, 2, 1)
        # With fewer ratings than factors, the same solution comes from a smaller system.
        is_short = inputs.shape[1] < self.rank
        systems = inputs @ turned if is_short else turned @ inputs
        diagonals = np.einsum("nii->ni", systems)
        diagonals += self.reg_param * counts[:, None]
        if is_short:
            return turned @ np.linalg.solve(systems, targets)
        return np.linalg.solve(systems, turned @ targets)

    def _loss(self, error, count, features, others_size):
        return error + self.reg_param * (
            others_size + count * np.square(features).sum(axis=-1)
        )
