"""Fill-in-the-middle: texts rearranged so that a model learns to write what stands between two parts.

A text is cut between lines into prefix, middle and suffix.  The output marks the parts with sentinels and
puts the middle last, after prefix and suffix (form ``psm``) or suffix and prefix (``spm``).

Lines of many texts are handled together as Arrow arrays: split, flattened with the number of
their text, sorted into the three parts by their place, and joined again.  No Python code runs per
text, and nothing is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Bytes of text handled together; a longer text is handled alone.
RUN_BYTES = 1 << 23


def remainder(value: pa.Array, by: pa.Array) -> pa.Array:
    return pc.subtract(value, pc.multiply(pc.divide(value, by), by))


def lists_of(values: pa.Array, sizes: pa.Array) -> pa.ListArray:
    """``values`` cut into lists of the given sizes."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], sizes.to_numpy())).cumsum(), pa.int32()), values)


def lines(texts: pa.Array) -> pa.ListArray:
    """Each text as a list of its lines, line ends included."""
    pieces = pc.split_pattern(texts, "\n")
    flat, parent = pc.list_flatten(pieces), pc.list_parent_indices(pieces)
    last = np.append(np.diff(parent.to_numpy()) > 0, True)[: len(flat)]
    whole = pc.binary_join_element_wise(flat, pc.if_else(pa.array(last), "", "\n"), "")
    filled = pc.greater(pc.binary_length(whole), 0)
    count = np.bincount(parent.filter(filled).to_numpy(), minlength=len(texts))
    return lists_of(whole.filter(filled), pa.array(count))


def rearrange(texts: pa.Array, first: pa.Array, second: pa.Array, plain: pa.Array, suffix_first: pa.Array) -> dict[str, pa.Array]:
    """The columns of ``fill_in_middle`` but for the id.  ``first`` and ``second`` are drawn numbers that place the cuts."""
    units = lines(texts)
    count = pc.cast(pc.list_value_length(units), pa.int64())
    places = pc.add(count, 1)
    cuts = remainder(first, places), remainder(second, places)
    low, high = pc.min_element_wise(*cuts), pc.max_element_wise(*cuts)
    flat, parent = pc.list_flatten(units), pc.list_parent_indices(units)
    ordinal = pc.subtract(pa.array(np.arange(len(flat))), pc.take(pc.cast(units.offsets, pa.int64()), parent))
    before, after = pc.less(ordinal, pc.take(low, parent)), pc.greater_equal(ordinal, pc.take(high, parent))
    roles = [(before, low), (pc.invert(pc.or_(before, after)), pc.subtract(high, low)), (after, pc.subtract(count, high))]
    prefix, middle, suffix = (pc.binary_join(lists_of(flat.filter(role), size), "") for role, size in roles)
    for sentinel in (PREFIX, SUFFIX, MIDDLE):
        plain = pc.or_(plain, pc.match_substring(texts, sentinel))
    plain = pc.or_(plain, pc.equal(count, 0))
    psm = pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, "")
    spm = pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, "")
    none = pa.scalar(None, pa.int64())
    return {
        "n": count,
        "form": pc.if_else(plain, "plain", pc.if_else(suffix_first, "spm", "psm")),
        "prefix_chars": pc.if_else(plain, none, pc.cast(pc.utf8_length(prefix), pa.int64())),
        "middle_chars": pc.if_else(plain, none, pc.cast(pc.utf8_length(middle), pa.int64())),
        "output": pc.if_else(plain, texts, pc.if_else(suffix_first, spm, psm)),
    }


def runs(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """(start, length) of runs of texts with RUN_BYTES together, or one longer text."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        begin = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, begin + RUN_BYTES, side="right")))
        yield start, stop - start
        start = stop


def fill_in_middle(
    docs: DataFrame, percent: int = 100, suffix_first_percent: int = 50, seed: int = 7, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(id, n, form, prefix_chars, middle_chars, output), one row per row of ``docs``.

    ``n`` counts lines.  ``percent`` of the texts are rearranged, of these ``suffix_first_percent`` in form
    ``spm``; the others, texts that hold a sentinel, and empty ones stay as they are, with
    form ``plain`` and null lengths.  A null text is empty.  What is drawn depends on seed and id
    alone (a null id draws like an empty one), so every run gives the same output.
    """
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    first, second, third, fourth = (F.conv(F.substring(drawn, at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25))
    rows = docs.select(
        F.col(id_column).alias("id"),
        F.coalesce(text_column, F.lit("")).alias("text"),
        first.alias("first"),
        second.alias("second"),
        (third % 100 >= percent).alias("plain"),
        (fourth % 100 < suffix_first_percent).alias("suffix_first"),
    )

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, length in runs(batch.column(1)):
                part = batch.slice(start, length)
                made = rearrange(*part.columns[1:])
                yield pa.RecordBatch.from_arrays([part.column(0), *made.values()], names=["id", *made])

    kind = rows.schema["id"].dataType.simpleString()
    made = rows.mapInArrow(of_batches, f"id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")
    return made.withColumnRenamed("id", id_column)


def restored(output: Column, form: Column) -> Column:
    """The original text of an output of ``fill_in_middle``."""
    part = F.split(output, "|".join(map(re.escape, (PREFIX, SUFFIX, MIDDLE))))
    return (
        F.when(form == "psm", F.concat(part[1], part[3], part[2]))
        .when(form == "spm", F.concat(part[2], part[3], part[1]))
        .otherwise(output)
    )
