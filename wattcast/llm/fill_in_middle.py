"""Fill-in-the-middle: move a text's middle lines to its end, so that a model learns to write them.

Each text is cut at two of its line ends, drawn from a hash of its id. Per Arrow batch

1. texts are split into lists of lines, which are flattened with the index of their text,
2. each line gets its place in its text and so its role: prefix, middle or suffix,
3. the lines of each role are filtered, made into lists again and joined to one piece a text,
4. the pieces are joined with marks in one of two orders.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast.llm.tables import bounded

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 7
# Per cent of the texts that are rearranged, and of those the share that start with the suffix.
REARRANGED, SUFFIX_FIRST = 100, 50


def _concat(*parts: pa.Array | str) -> pa.Array:
    return pc.binary_join_element_wise(*(pa.scalar(part, pa.large_string()) if isinstance(part, str) else part for part in (*parts, "")))


def _joined(units: pa.Array, parents: np.ndarray, mask: np.ndarray, texts: int) -> pa.Array:
    """The units under `mask`, joined per text."""
    offsets = np.zeros(texts + 1, dtype=np.int64)
    np.cumsum(np.bincount(parents[mask], minlength=texts), out=offsets[1:])
    return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(offsets), units.filter(pa.array(mask))), pa.scalar("", pa.large_string()))


def _rearranged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches):
        text = pc.fill_null(batch.column("text"), "").cast(pa.large_string())
        lines = pc.split_pattern(text, "\n")
        parents = pc.list_parent_indices(lines).to_numpy()
        sizes = pc.list_value_length(lines).to_numpy()
        starts = np.cumsum(sizes) - sizes
        place = np.arange(len(parents)) - starts[parents]
        # All lines but a text's last had an end; a last one without characters is none.
        is_last = place == sizes[parents] - 1
        units = _concat(lines.flatten(), pa.array(["\n", ""], pa.large_string()).take(pa.array(is_last.astype(np.int8))))
        counts = sizes - (pc.binary_length(units).to_numpy()[starts + sizes - 1] == 0)
        draws = np.stack([batch.column(f"cut_{i}").to_numpy() for i in (1, 2)]) % (counts + 1)
        first, second = draws.min(axis=0)[parents], draws.max(axis=0)[parents]
        prefix = _joined(units, parents, place < first, len(text))
        middle = _joined(units, parents, (place >= first) & (place < second), len(text))
        suffix = _joined(units, parents, place >= second, len(text))

        marked = pc.match_substring_regex(text, "|".join((PREFIX, SUFFIX, MIDDLE)))
        plain = pc.or_(pc.or_(marked, pc.equal(text, "")), pc.invert(batch.column("rearrange")))
        form = pc.if_else(plain, "plain", pc.if_else(batch.column("suffix_first"), "spm", "psm"))
        moved = pc.if_else(batch.column("suffix_first"), _concat(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle), _concat(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))
        chars = lambda piece: pc.if_else(plain, pa.scalar(None, pa.int64()), pc.utf8_length(piece).cast(pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), form.cast(pa.string()), chars(prefix), chars(middle), pc.if_else(plain, text, moved).cast(pa.string())],
            ["doc_id", "n_lines", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(docs: DataFrame, seed: int = SEED, rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, n_lines, form, prefix_chars, middle_chars, output.

    A line ends with its newline. form is `psm` (prefix, suffix, middle), `spm` (suffix first)
    or `plain`. Plain texts stay as they are and have null piece lengths: empty and null ones,
    those that contain a mark, and all but `rearranged` per cent. `suffix_first` is the
    percentage of spm among the others. The draws depend on seed and doc_id only, so repeated
    rows give equal results; a null doc_id draws like an empty one. Other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = lambda i: F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long")
    drawn = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), digest.alias("digest"))
             .select("doc_id", "text", draw(0).alias("cut_1"), draw(1).alias("cut_2"), (draw(2) % 100 < rearranged).alias("rearrange"),
                     (draw(3) % 100 < suffix_first).alias("suffix_first")))
    return drawn.mapInArrow(_rearranged, "doc_id long, n_lines long, form string, prefix_chars long, middle_chars long, output string")


def restored_text(output: Column, form: Column) -> Column:
    """The text that `fill_in_middle` rearranged."""
    start = F.substring(output, len(PREFIX) + 1, F.length(output))
    second = F.when(form == "psm", SUFFIX).otherwise(PREFIX)
    rest = F.split_part(start, second, F.lit(2))
    one, two, middle = F.split_part(start, second, F.lit(1)), F.split_part(rest, F.lit(MIDDLE), F.lit(1)), F.split_part(rest, F.lit(MIDDLE), F.lit(2))
    return F.when(form == "plain", output).when(form == "psm", F.concat(one, middle, two)).otherwise(F.concat(two, middle, one))


def document_rearrangements(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of an export rearranged and restored again, as digests."""
    done = fill_in_middle(spark.read.parquet(f"{folder}/documents.parquet"))
    return done.select("doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
