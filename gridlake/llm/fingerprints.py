"""Subtractable document fingerprints for finding paragraphs that changed between two versions.

A fingerprint is an invertible Bloom lookup table (Eppstein et al., "What's the Difference?", 2011).
Each paragraph digest maps to one cell in each of three tables. A cell stores only a count, the XOR
of its digests and the XOR of their checksums, so size is bounded regardless of text length.
Subtracting two fingerprints cancels their shared paragraphs. The difference is decoded by peeling:
a pure cell holds exactly one digest, and removing that digest from its other cells can make them pure.

Sketching and peeling use only built-in column expressions, with no shuffle or Python UDFs.
A paragraph is a non-empty line. Duplicate paragraphs count once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_TABLES = 3
CELLS_PER_TABLE = 16
GROWTH_FACTOR = 8
MAX_RETRIES = 8
PEELING_PASSES = 24

_NO_DIGESTS = "CAST(array() AS array<struct<digest: bigint, sign: int>>)"
_EMPTY_CELL = "named_struct('cell', 0L, 'count', 0, 'digests', 0L, 'checksums', 0)"


def fingerprint_documents(
    docs: DataFrame, num_cells: int = CELLS_PER_TABLE
) -> DataFrame:
    """Return `doc_id` and `fingerprint` for every row, including duplicates and null ids."""
    sketches = docs.select("doc_id", sketch(F.col("text"), num_cells).alias("sketch"))
    return sketches.select("doc_id", fingerprint(F.col("sketch")).alias("fingerprint"))


def compare_versions(
    old_df: DataFrame, new_df: DataFrame, num_cells: int = CELLS_PER_TABLE
) -> DataFrame:
    """Diff two corpus versions, returning the `compare_sketches` fields for each `doc_id`.

    Only sketches are shuffled, never texts. A document missing from one version is treated as
    empty there. Rows with a null id are dropped, and duplicate ids keep one arbitrary row.
    """

    def build_sketches(docs: DataFrame, output_col: str) -> DataFrame:
        valid_df = docs.filter("doc_id IS NOT NULL")
        sketches = valid_df.select(
            "doc_id", sketch(F.col("text"), num_cells).alias(output_col)
        )
        return sketches.dropDuplicates(["doc_id"])

    empty_sketch = sketch(F.lit(""), num_cells)
    changes = compare_sketches(
        F.coalesce("old", empty_sketch), F.coalesce("new", empty_sketch)
    )
    joined_df = build_sketches(old_df, "old").join(
        build_sketches(new_df, "new"), "doc_id", "full"
    )
    return joined_df.withColumn("changes", changes).select("doc_id", "changes.*")


def sketch(text: Column, num_cells: int = CELLS_PER_TABLE) -> Column:
    """Sketch a text of any length with `num_cells` cells per table, treating null as empty.

    The sketch holds the non-empty `cells`, plus the paragraph `digests` for building larger tables.
    """
    paragraphs = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\r\n]+"), "")
    digests = F.array_distinct(
        F.transform(paragraphs, lambda paragraph: F.xxhash64(paragraph))
    )
    width = F.lit(num_cells).cast("long")
    return _let(
        digests,
        lambda hashes: F.struct(
            hashes.alias("digests"),
            width.alias("width"),
            _build_cells(hashes, width).alias("cells"),
        ),
    )


def fingerprint(sketch_col: Column) -> Column:
    """Serialize a sketch's cells to a deterministic string, or '' if it has no paragraphs."""
    fields = ("cell", "count", "digests", "checksums")
    cells = F.transform(
        sketch_col["cells"],
        lambda cell: F.concat_ws(":", *[F.hex(cell[name]) for name in fields]),
    )
    return F.lower(F.array_join(cells, ","))


def compare_sketches(old: Column, new: Column) -> Column:
    """Recover the digests of the paragraphs that were `removed` and `added` between two sketches.

    If the difference is too large to decode, retry with `GROWTH_FACTOR` times as many cells.
    `attempts` counts the tries, and `decoded` indicates whether the last one succeeded.
    `likeness` is the Jaccard similarity of the two paragraph sets, or 1 if both are empty.
    """

    def compare(pair: Column) -> Column:
        def try_decode(
            width: Column, attempt: Column, get_cells: Callable[[Column], Column]
        ) -> Column:
            peeled = _peel(_subtract(get_cells(pair[0]), get_cells(pair[1])), width)
            return F.struct(
                peeled.alias("peeled"), attempt.alias("number"), width.alias("width")
            )

        def retry(previous: Column, attempt: Column) -> Column:
            width = previous["width"] * GROWTH_FACTOR
            retried = try_decode(
                width, attempt, lambda side: _build_cells(side["digests"], width)
            )
            return F.when(F.size(previous["peeled"]["cells"]) == 0, previous).otherwise(
                retried
            )

        return F.aggregate(
            F.sequence(F.lit(2), F.lit(MAX_RETRIES + 1)),
            try_decode(pair[0]["width"], F.lit(1), lambda side: side["cells"]),
            retry,
            lambda result: _changes(
                pair[0]["cells"], result["peeled"], result["number"]
            ),
        )

    return _let(F.array(old, new), compare)


def compare_fingerprints(
    old: Column, new: Column, num_cells: int = CELLS_PER_TABLE
) -> Column:
    """Compare two stored fingerprints like `compare_sketches`, without the source texts.

    Decoding is not retried. If `decoded` is false, `likeness` is null and the digests are
    incomplete: fetch the texts of those pairs and compare their sketches.
    """

    def compare(pair: Column) -> Column:
        peeled = _peel(_subtract(pair[0], pair[1]), F.lit(num_cells).cast("long"))
        return _let(peeled, lambda result: _changes(pair[0], result, F.lit(1)))

    return _let(F.array(_parse_fingerprint(old), _parse_fingerprint(new)), compare)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, even if `body` references it multiple times."""
    return F.transform(F.array(value), body)[0]


def _cell_struct(
    cell_id: Column, count: Column, digests: Column, checksums: Column
) -> Column:
    return F.struct(
        cell_id.alias("cell"),
        count.alias("count"),
        digests.alias("digests"),
        checksums.alias("checksums"),
    )


def _checksum(digest: Column) -> Column:
    return F.hash(digest).bitwiseAND(0x7FFFFFFF)


def _entries(digest: Column, sign: Column, width: Column) -> Column:
    """Return a digest's cell entries, one per table."""

    def build_entry(table: Column) -> Column:
        cell_id = table * width + F.pmod(F.xxhash64(digest, table, width), width)
        return _cell_struct(cell_id, sign, digest, _checksum(digest))

    return F.transform(F.lit(list(range(NUM_TABLES))), build_entry)


def _build_cells(digests: Column, width: Column) -> Column:
    return _sum_by_cell(
        F.flatten(F.transform(digests, lambda d: _entries(d, F.lit(1), width)))
    )


def _sum_by_cell(entries: Column) -> Column:
    """Sum entries per cell using sort-based aggregation, and drop empty cells."""

    def add_entry(acc: Column, entry: Column) -> Column:
        return _cell_struct(
            entry["cell"],
            acc["count"] + entry["count"],
            acc["digests"].bitwiseXOR(entry["digests"]),
            acc["checksums"].bitwiseXOR(entry["checksums"]),
        )

    def sum_runs(ordered: Column) -> Column:
        def is_boundary(index: Column) -> Column:
            return ~F.get(ordered, index - 1)["cell"].eqNullSafe(
                F.get(ordered, index)["cell"]
            )

        def sum_slice(start: Column, end: Column) -> Column:
            return F.aggregate(
                F.slice(ordered, start + 1, end - start), F.expr(_EMPTY_CELL), add_entry
            )

        def sum_slices(offsets: Column) -> Column:
            ends = F.slice(offsets, 2, F.size(offsets))
            return F.transform(ends, lambda end, index: sum_slice(offsets[index], end))

        return _let(
            F.filter(F.sequence(F.lit(0), F.size(ordered)), is_boundary), sum_slices
        )

    sums = _let(F.sort_array(entries), sum_runs)
    return F.filter(sums, lambda cell: (cell["count"] != 0) | (cell["digests"] != 0))


def _subtract(old: Column, new: Column) -> Column:
    def negate(cell: Column) -> Column:
        return _cell_struct(
            cell["cell"], -cell["count"], cell["digests"], cell["checksums"]
        )

    return _sum_by_cell(F.concat(old, F.transform(new, negate)))


def _peel(difference: Column, width: Column) -> Column:
    """Decode a difference, returning the signed digests in `found` and any undecoded `cells`."""

    def build_state(cells: Column, recovered: Column, made_progress: Column) -> Column:
        return F.struct(
            cells.alias("cells"),
            recovered.alias("found"),
            made_progress.alias("moving"),
        )

    def is_pure(cell: Column) -> Column:
        return (F.abs(cell["count"]) == 1) & (
            cell["checksums"] == _checksum(cell["digests"])
        )

    def peel_once(state: Column, _: Column) -> Column:
        def remove_digests(pure_digests: Column) -> Column:
            inverse_entries = F.transform(
                pure_digests, lambda x: _entries(x["digest"], -x["sign"], width)
            )
            cells = _sum_by_cell(F.concat(state["cells"], F.flatten(inverse_entries)))
            return build_state(
                cells, F.concat(state["found"], pure_digests), F.size(pure_digests) > 0
            )

        pure_digests = F.transform(
            F.filter(state["cells"], is_pure),
            lambda cell: F.struct(
                cell["digests"].alias("digest"), cell["count"].alias("sign")
            ),
        )
        return F.when(
            state["moving"], _let(_deduplicate_structs(pure_digests), remove_digests)
        ).otherwise(state)

    initial_state = build_state(difference, F.expr(_NO_DIGESTS), F.lit(True))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(PEELING_PASSES)), initial_state, peel_once
    )


def _deduplicate_structs(structs: Column) -> Column:
    """Deduplicate by sorting, since `array_distinct` compares every pair of structs."""
    return _let(
        F.sort_array(structs),
        lambda ordered: F.filter(
            ordered, lambda x, i: ~x.eqNullSafe(F.get(ordered, i - 1))
        ),
    )


def _changes(old_cells: Column, peeled: Column, attempts: Column) -> Column:
    removed = F.filter(peeled["found"], lambda x: x["sign"] > 0)["digest"]
    added = F.filter(peeled["found"], lambda x: x["sign"] < 0)["digest"]
    old_size = (
        F.aggregate(old_cells["count"], F.lit(0), lambda acc, count: acc + count)
        / NUM_TABLES
    )
    intersection_size = old_size - F.size(removed)
    union_size = old_size + F.size(added)
    similarity = F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))
    decoded = F.size(peeled["cells"]) == 0
    return F.struct(
        F.sort_array(removed).alias("removed"),
        F.sort_array(added).alias("added"),
        F.when(decoded, similarity).alias("likeness"),
        decoded.alias("decoded"),
        attempts.alias("attempts"),
    )


def _parse_fingerprint(serialized: Column) -> Column:
    def parse_cell(cell_str: Column) -> Column:
        numbers = F.transform(
            F.split(cell_str, ":"), lambda n: F.conv(n, 16, -10).cast("long")
        )
        return _let(
            numbers,
            lambda n: _cell_struct(n[0], n[1].cast("int"), n[2], n[3].cast("int")),
        )

    return F.transform(
        F.array_remove(F.split(F.coalesce(serialized, F.lit("")), ","), ""), parse_cell
    )
