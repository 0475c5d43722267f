"""Fingerprints of documents that tell which paragraphs differ between two versions.

A fingerprint is an invertible Bloom lookup table: every paragraph's digest is
added to one cell of each of three rows, and a cell keeps the exclusive or of its
digests. Subtracting the cells of two versions cancels all common paragraphs. A
cell with one digest left gives it away, since digests carry check bits; taking
it out of its other cells frees further ones, until all cells are empty. Where
too many paragraphs differ for that, digests are spread over eight tables by
further bits and tried again, so the cells grow with the difference.

All of this is column expressions inside a row: nothing is shuffled, and the work
grows in proportion to the length of a text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.llm.text import whole

#: A paragraph: a line, or as much of it as ends with the first sentence that goes beyond 60 characters.
PARAGRAPH = r"[^\n]{1,60}[^.!?。\n]*[.!?。]*"
#: A digest has bits that check all others, then bits that choose its cell in each row, then bits that choose tables.
CHECK_BITS, CELL_BITS, ROWS = 20, 3, 3
CELLS = 1 << CELL_BITS
TABLE_BITS = range(CHECK_BITS + CELL_BITS * ROWS, 64 - CELL_BITS, CELL_BITS)
#: Times that single digests are taken out of a table before it counts as failed.
PEELS = 10
NO_DIGESTS = "array<bigint>"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def checked(number: Column) -> Column:
    """A number whose low bits depend on all others, so that a mix of several is told from a single one."""
    high = number.bitwiseAND(F.lit(-1 << CHECK_BITS))
    return high.bitwiseOR(F.xxhash64(high).bitwiseAND(F.lit((1 << CHECK_BITS) - 1)))


def paragraph_digests(text: Column) -> Column:
    """The distinct digests of a text's paragraphs; none for a text without any."""
    parts = F.regexp_extract_all(text, F.lit(PARAGRAPH), F.lit(0))
    return F.array_distinct(F.transform(parts, lambda part: checked(F.xxhash64(part))))


def put(digests: Column, cells: Column | None = None) -> Column:
    """Add digests to a table (an empty one unless given), or take them out: both are the same."""

    def row_of(row: int) -> Column:
        bits = CHECK_BITS + CELL_BITS * row
        mask = F.lit((CELLS - 1) << bits)

        def cell(value: Column, place: Column) -> Column:
            start = F.lit(0).cast("long") if cells is None else F.get(cells, place + row * CELLS)
            own = F.filter(digests, lambda digest: digest.bitwiseAND(mask) == value)
            return F.aggregate(own, start, lambda all_, digest: all_.bitwiseXOR(digest))

        return F.transform(F.array(*(F.lit(place << bits) for place in range(CELLS))).cast(NO_DIGESTS), cell)

    return F.concat(*map(row_of, range(ROWS)))


def peeled(old: Column, new: Column) -> Column:
    """The difference of two tables: the digests ``found`` in it, and the ``cells`` that are left."""

    def state(cells: Column, found: Column) -> Column:
        alone = F.array_distinct(F.filter(cells, lambda key: (key != 0) & (checked(key) == key)))
        return F.struct(cells.alias("cells"), alone.alias("alone"), found.alias("found"))

    def peel(now: Column, _: Column) -> Column:
        rest = let(put(now["alone"], now["cells"]), lambda cells: state(cells, F.concat(now["found"], now["alone"])))
        return F.when(F.size(now["alone"]) == 0, now).otherwise(rest)

    start = let(F.zip_with(old, new, lambda a, b: a.bitwiseXOR(b)), lambda cells: state(cells, F.array().cast(NO_DIGESTS)))
    return F.aggregate(F.sequence(F.lit(1), F.lit(PEELS)), start, peel)


def complete(peel: Column) -> Column:
    return F.forall(peel["cells"], lambda key: key == 0)


def changed_digests(old: Column, new: Column, old_cells: Column, new_cells: Column) -> Column:
    """All digests that only one of two versions has.

    The given tables are tried first. Digests of a table that fails are dealt to
    eight new ones by their next bits, and so on; what no bits can tell apart is
    compared directly.
    """

    def dealt(pair: Column, bits: Column) -> Column:
        def part(digests: Column, place: Column) -> Column:
            return F.filter(digests, lambda digest: F.call_function("shiftright", digest, bits).bitwiseAND(F.lit(CELLS - 1)) == place)

        return F.transform(
            F.array(*map(F.lit, range(CELLS))).cast(NO_DIGESTS),
            lambda place: F.struct(part(pair["old"], place).alias("old"), part(pair["new"], place).alias("new")),
        )

    def try_again(state: Column, bits: Column) -> Column:
        pairs = F.flatten(F.transform(state["failed"], lambda pair: dealt(pair, bits)))
        tried = F.transform(
            pairs, lambda pair: F.struct(pair.alias("pair"), peeled(put(pair["old"]), put(pair["new"])).alias("peel"))
        )

        def sort_out(tried: Column) -> Column:
            failed = F.filter(tried, lambda one: ~complete(one["peel"]))
            done = F.filter(tried, lambda one: complete(one["peel"]))
            return F.struct(
                F.transform(failed, lambda one: one["pair"]).alias("failed"),
                F.concat(state["found"], F.flatten(F.transform(done, lambda one: one["peel"]["found"]))).alias("found"),
            )

        return F.when(F.size(state["failed"]) == 0, state).otherwise(let(tried, sort_out))

    def directly(state: Column) -> Column:
        pairs = F.transform(
            state["failed"],
            lambda pair: F.concat(F.array_except(pair["old"], pair["new"]), F.array_except(pair["new"], pair["old"])),
        )
        return F.concat(state["found"], F.flatten(pairs))

    start = F.struct(
        F.array(F.struct(old.alias("old"), new.alias("new"))).alias("failed"), F.array().cast(NO_DIGESTS).alias("found")
    )
    larger = F.aggregate(F.array(*map(F.lit, TABLE_BITS)), start, try_again, directly)
    return let(peeled(old_cells, new_cells), lambda first: F.when(complete(first), first["found"]).otherwise(larger))


def as_text(cells: Column) -> Column:
    """A table as hexadecimal digits, sixteen for each cell."""
    return F.lower(F.array_join(F.transform(cells, lambda key: F.lpad(F.hex(key), 16, "0")), ""))


def likeness(old: Column, new: Column, changed: Column) -> Column:
    """Share of paragraphs that two versions have in common, from 0 to 1; two without any are alike."""
    both = F.size(old) + F.size(new)
    return F.when(both == 0, F.lit(1.0)).otherwise((both - F.size(changed)) / both)


def compare_versions(texts: DataFrame, text: str, others: list[str]) -> DataFrame:
    """Fingerprint a text column and tell how near other columns' texts are to it.

    Adds ``fingerprint``, and for each column in ``others`` its
    ``<name>_fingerprint``, ``near_<name>`` (share of paragraphs in common, 0 to
    1), ``<name>_gone`` and ``<name>_added`` (digests of the paragraphs that only
    ``text`` or only the other has). A paragraph is a line; of a long line, each
    60 characters and the rest of their sentence. One that repeats counts once.
    A null text counts as empty, and two texts without paragraphs are alike. All
    columns stay; every row is judged on its own, so repeated rows get equal
    results and an empty table an empty one.
    """
    names = [text, *others]
    digests = F.struct(*(paragraph_digests(whole(name)).alias(f"c{k}") for k, name in enumerate(names)))

    def with_cells(own: Column) -> Column:
        cells = F.struct(*(put(own[f"c{k}"]).alias(f"c{k}") for k in range(len(names))))
        return F.struct(own.alias("digests"), cells.alias("cells"))

    def with_changes(own: Column) -> Column:
        keys, cells = own["digests"], own["cells"]
        changes = (changed_digests(keys["c0"], keys[f"c{k}"], cells["c0"], cells[f"c{k}"]) for k in range(1, len(names)))
        return F.struct(own.alias("own"), *(found.alias(f"c{k}") for k, found in enumerate(changes, 1)))

    def result(found: Column) -> Column:
        keys, cells = found["own"]["digests"], found["own"]["cells"]
        columns = [as_text(cells["c0"]).alias("fingerprint")]
        for k, name in enumerate(others, 1):
            columns += [
                as_text(cells[f"c{k}"]).alias(f"{name}_fingerprint"),
                likeness(keys["c0"], keys[f"c{k}"], found[f"c{k}"]).alias(f"near_{name}"),
                F.array_intersect(found[f"c{k}"], keys["c0"]).alias(f"{name}_gone"),
                F.array_except(found[f"c{k}"], keys["c0"]).alias(f"{name}_added"),
            ]
        return F.struct(*columns)

    found = F.array(digests)
    for step in (with_cells, with_changes, result):
        found = F.transform(found, step)
    return texts.select("*", F.inline(found))
