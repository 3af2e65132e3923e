"""Document fingerprints that tell which paragraphs two versions differ in. Built-in functions only.

A fingerprint is an invertible Bloom lookup table (Goodrich and Mitzenmacher, 2011) of the digests of a
text's distinct paragraphs. Every digest goes into three cells, each of which keeps a count and the XOR
of its digests and of their checksums. Subtracting two tables cancels the common paragraphs, however many
there are. A cell that is left with a single digest gives it away; taking that digest out frees further cells,
and so on. If this peeling gets stuck, both texts are sketched again in larger tables.

All is done by column expressions: nothing is shuffled, and every row stands alone, repeated or not. A paragraph is
a line that is not blank, without the white space around it. Null, empty and blank texts have none.
Texts of any length are read whole, and a fingerprint never has more than ``3 * width`` cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    flatten,
    get,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from matchmill.llm.rows import let

# The cells in each third of a fingerprint. 16 tell apart versions that differ in up to about 30 paragraphs.
DEFAULT_WIDTH = 16

_NUM_HASHES = 3
_GROWTH_FACTOR = 4
# Enough for tables that are wider than any text is long. Empty cells are left out, so width costs nothing.
_MAX_RETRIES = 15
# Peeling takes a handful of passes unless the table is too full, and then a larger one is tried.
_PEEL_PASSES = 12
_EMPTY_DIGESTS = "cast(array() as array<bigint>)"


def _cell(place: Column, count: Column, digests: Column, checks: Column) -> Column:
    return struct(
        place.alias("place"),
        count.alias("count"),
        digests.alias("digests"),
        checks.alias("checks"),
    )


def _cell_updates(digests: Column, sign: int, width: Column) -> Column:
    """What adding (1) or removing (-1) the digests contributes to the cells."""

    def cells(digest: Column) -> Column:
        places = (
            pmod(xxhash64(digest, lit(third)), width) + third * width
            for third in range(_NUM_HASHES)
        )
        return array(
            *(_cell(place, lit(sign), digest, F.hash(digest)) for place in places)
        )

    return flatten(transform(digests, cells))


def _table(entries: Column) -> Column:
    """Add up the entries of each place, and leave out the cells that come to nothing."""

    def add(cell: Column, entry: Column) -> Column:
        digests, checks = (
            cell[field].bitwiseXOR(entry[field]) for field in ("digests", "checks")
        )
        return _cell(cell["place"], cell["count"] + entry["count"], digests, checks)

    def add_runs(ordered: Column) -> Column:
        def total(start: Column, stop: Column) -> Column:
            return aggregate(
                F.slice(ordered, start + 2, stop - start - 1), ordered[start], add
            )

        stops = F.filter(
            transform(ordered, lambda _, nth: nth + 1),
            lambda nth: ~get(ordered, nth)["place"].eqNullSafe(
                ordered[nth - 1]["place"]
            ),
        )
        return let(
            stops,
            lambda ends: transform(
                ends, lambda end, nth: total(coalesce(get(ends, nth - 1), lit(0)), end)
            ),
        )

    cells = let(sort_array(entries), add_runs)
    return F.filter(
        cells,
        lambda cell: (cell["count"] != 0)
        | (cell["digests"] != 0)
        | (cell["checks"] != 0),
    )


def _peel(difference: Column, width: Column) -> Column:
    """Recover the ``removed`` and ``added`` digests from a difference of tables; ``decoded`` if that is all of them."""

    def state(cells: Column, removed: Column, added: Column, stuck: Column) -> Column:
        return struct(
            cells.alias("cells"),
            removed.alias("removed"),
            added.alias("added"),
            stuck.alias("stuck"),
        )

    def alone(cells: Column, sign: int) -> Column:
        pure = F.filter(
            cells,
            lambda cell: (cell["count"] == sign)
            & (F.hash(cell["digests"]) == cell["checks"]),
        )
        return array_distinct(pure["digests"])

    def one_pass(now: Column, _: Column) -> Column:
        def take_out(found: Column) -> Column:
            removed, added = found[0], found[1]
            cells = _table(
                concat(
                    now["cells"],
                    _cell_updates(removed, -1, width),
                    _cell_updates(added, 1, width),
                )
            )
            after = state(
                cells,
                concat(now["removed"], removed),
                concat(now["added"], added),
                lit(False),
            )
            stuck = state(now["cells"], now["removed"], now["added"], lit(True))
            return when(size(removed) + size(added) > 0, after).otherwise(stuck)

        found = array(alone(now["cells"], 1), alone(now["cells"], -1))
        return when(now["stuck"], now).otherwise(let(found, take_out))

    return aggregate(
        sequence(lit(1), lit(_PEEL_PASSES)),
        state(difference, expr(_EMPTY_DIGESTS), expr(_EMPTY_DIGESTS), lit(False)),
        one_pass,
        lambda last: struct(
            (size(last["cells"]) == 0).alias("decoded"),
            *(last[side].alias(side) for side in ("removed", "added")),
        ),
    )


def _subtract_tables(old: Column, new: Column) -> Column:
    negated = transform(
        new,
        lambda cell: _cell(
            cell["place"], -cell["count"], cell["digests"], cell["checks"]
        ),
    )
    return _table(concat(old, negated))


def _with_similarity(outcome: Column, old_paragraphs: Column) -> Column:
    def complete(known: Column) -> Column:
        jaccard = try_divide(
            old_paragraphs - size(known["removed"]),
            old_paragraphs + size(known["added"]),
        )
        return known.withField(
            "likeness", when(known["decoded"], coalesce(jaccard, lit(1.0)))
        )

    return let(outcome, complete)


def _split_paragraphs(text: Column) -> Column:
    lines = transform(
        split(coalesce(text, lit("")), "\n"), lambda line: btrim(line, lit(" \t\v\f\r"))
    )
    return array_remove(lines, "")


def paragraph_digests(text: Column) -> Column:
    """The 64-bit digests of a text's distinct paragraphs."""
    return array_distinct(
        transform(_split_paragraphs(text), lambda paragraph: xxhash64(paragraph))
    )


def filter_paragraphs_by_digest(text: Column, digests: Column) -> Column:
    """The text's distinct paragraphs that have one of these distinct digests, in the order of the text."""

    def entry(digest: Column, place: Column, paragraph: Column) -> Column:
        return struct(
            digest.alias("digest"),
            struct(place.alias("place"), paragraph.alias("text")).alias("held"),
        )

    def behind_a_mark(ordered: Column) -> Column:
        return F.filter(
            ordered, lambda one, nth: get(ordered, nth - 1)["digest"] == one["digest"]
        )

    # Sorting puts a paragraph right behind the mark of its digest. Looking each one up would take quadratic time.
    marks = transform(digests, lambda digest: entry(digest, lit(-1), lit("")))
    own = transform(
        array_distinct(_split_paragraphs(text)),
        lambda one, nth: entry(xxhash64(one), nth, one),
    )
    return sort_array(let(sort_array(concat(marks, own)), behind_a_mark)["held"])[
        "text"
    ]


def build_sketch(text: Column, width: int = DEFAULT_WIDTH) -> Column:
    """A text's table, as ``cells``, together with the ``digests`` from which a larger one can be made."""
    return let(
        paragraph_digests(text),
        lambda digests: struct(
            digests.alias("digests"),
            _table(_cell_updates(digests, 1, lit(width))).alias("cells"),
        ),
    )


def fingerprint(sketched: Column) -> Column:
    """A sketch's table as text to store. Texts with the same paragraphs have the same fingerprint."""

    def spelled(cell: Column) -> Column:
        return concat_ws(
            ":",
            *(
                cell[field].cast("string")
                for field in ("place", "count", "digests", "checks")
            ),
        )

    return concat(
        lit("["), array_join(transform(sketched["cells"], spelled), ","), lit("]")
    )


def _deserialize_cells(stored: Column) -> Column:
    cells = regexp_extract_all(stored, lit(r"[-\d:]+"), 0)
    fields = transform(cells, lambda cell: split(cell, ":").cast("array<bigint>"))
    return transform(
        fields,
        lambda field: _cell(
            field[0], field[1].cast("int"), field[2], field[3].cast("int")
        ),
    )


def compare_fingerprints(
    old: Column, new: Column, width: int = DEFAULT_WIDTH
) -> Column:
    """Like ``reconcile``, from two stored fingerprints alone.

    Where the texts differ too much for the tables, ``decoded`` is false and ``likeness`` null.
    """
    paragraphs = (
        aggregate(
            _deserialize_cells(old), lit(0), lambda total, cell: total + cell["count"]
        )
        / _NUM_HASHES
    )
    return _with_similarity(
        _peel(
            _subtract_tables(_deserialize_cells(old), _deserialize_cells(new)),
            lit(width),
        ),
        paragraphs,
    )


def reconcile_sketches(old: Column, new: Column, width: int = DEFAULT_WIDTH) -> Column:
    """Subtract and peel two columns of sketches, in ever larger tables until that succeeds.

    The struct holds ``decoded``, the digests of the ``removed`` and the ``added`` paragraphs, and ``likeness``:
    the Jaccard similarity of the two sets of paragraphs, which is 1 if both are empty.
    """

    def retry(outcome: Column, wider: Column) -> Column:
        difference = _table(
            concat(
                _cell_updates(old["digests"], 1, wider),
                _cell_updates(new["digests"], -1, wider),
            )
        )
        return when(outcome["decoded"], outcome).otherwise(_peel(difference, wider))

    widths = lit(
        [width * _GROWTH_FACTOR**attempt for attempt in range(1, _MAX_RETRIES + 1)]
    )
    outcome = aggregate(
        widths, _peel(_subtract_tables(old["cells"], new["cells"]), lit(width)), retry
    )
    return _with_similarity(outcome, size(old["digests"]))


def compare_versions(
    documents: DataFrame, *versions: str, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Fingerprint each row's ``text`` and the texts in the ``versions`` columns, and tell how each differs from it.

    Returns for each row ``doc_id``, those texts and the ``fingerprint`` of ``text``. For a version ``v`` follow
    ``v_fingerprint``, ``v_likeness`` (see ``reconcile``) and the paragraphs that were ``v_removed`` and ``v_added``.
    No other column is read, whatever its name. A null text counts as empty, ids may be null or repeated, and
    an empty table stays empty.
    """
    texts = documents.select("doc_id", "text", *versions)
    rows = texts.withColumns(
        {
            f"{name}_sketch": build_sketch(col(name), width)
            for name in ("text", *versions)
        }
    )
    results = {"fingerprint": fingerprint(col("text_sketch"))}
    for name in versions:
        sketched = col(f"{name}_sketch")
        outcome = col(f"{name}_outcome")
        rows = rows.withColumn(
            f"{name}_outcome", reconcile_sketches(col("text_sketch"), sketched, width)
        )
        results |= {
            f"{name}_fingerprint": fingerprint(sketched),
            f"{name}_likeness": outcome["likeness"],
            f"{name}_removed": filter_paragraphs_by_digest(
                col("text"), outcome["removed"]
            ),
            f"{name}_added": filter_paragraphs_by_digest(col(name), outcome["added"]),
        }
    return rows.select(
        *texts.columns, *(result.alias(name) for name, result in results.items())
    )
