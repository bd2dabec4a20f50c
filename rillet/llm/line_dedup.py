"""Delete long passages that repeat earlier lines of the same table, by winnowing.

A text is a sequence of lines (split at ``\\n``), each known by a hash of its trimmed
text; blank lines are passed over. From every line starts a window: the fewest lines
that hold ``min_words`` words. The line with the smallest hash in a window is its
fingerprint; a hash of the whole window tells apart the places where that line stands in
other company. A repeated passage of ``min_words`` words or more contains a whole
window, so it always shares a fingerprint with its first occurrence. Matching positions
are joined, extended line by line in both directions, and the later run is deleted. The
earliest occurrence of every line stays.

The search works on hashes; texts are shuffled once, to delete the runs from them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.session import cut_lineage, stage

MIN_WORDS = 50


def drop_repeated_runs(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Delete later copies of repeated passages from ``text_col``.

    Every row and column is kept; ``n_lines`` and ``n_removed`` (lines) are added and
    replace columns of these names. The first occurrence is the one with the smallest
    id, then the earliest line; a null id comes first. Rows equal in id and text are one
    document. A null text stays null, and a text whose every line repeats becomes empty.
    """
    lines = stage(_line_hashes(documents, id_col, text_col), "line-hashes")
    runs = _later_runs(lines, min_words)
    removed = runs.groupBy("id", "text_key").agg(
        F.collect_set(F.struct("first", "last")).alias("removed_runs")
    )
    columns = [c for c in documents.columns if c not in ("n_lines", "n_removed")]
    old = documents.select(*[F.col(f"`{c}`") for c in columns]).alias("old")
    same = F.col(f"old.`{id_col}`").eqNullSafe(F.col("gone.id")) & (
        F.xxhash64(F.col(f"old.`{text_col}`")) == F.col("gone.text_key")
    )
    joined = old.join(removed.alias("gone"), same, "left")

    text = F.col(f"old.`{text_col}`")
    all_lines = F.split(text, "\n", -1)
    kept_lines = F.filter(
        all_lines,
        lambda line, place: ~F.exists(
            F.col("gone.removed_runs"), lambda run: place.between(run["first"], run["last"])
        ),
    )
    changed = F.col("gone.removed_runs").isNotNull()
    new_text = F.when(changed, F.array_join(kept_lines, "\n")).otherwise(text)
    n_removed = F.when(changed, F.size(all_lines) - F.size(kept_lines)).otherwise(0)
    return joined.select(
        *[new_text.alias(c) if c == text_col else F.col(f"old.`{c}`") for c in columns],
        F.coalesce(F.size(all_lines), F.lit(0)).cast("bigint").alias("n_lines"),
        n_removed.cast("bigint").alias("n_removed"),
    )


def _word_count(line: Column) -> Column:
    spaces = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit("")))
    return spaces + 1


def _line_hashes(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per document its non-blank lines: place in the text, hash and number of words."""
    lines = F.transform(
        F.split(F.col(f"`{text_col}`"), "\n", -1),
        lambda line, place: F.struct(place.alias("place"), F.trim(line).alias("line")),
    )
    return (
        documents.select(
            F.col(f"`{id_col}`").alias("id"),
            F.xxhash64(F.col(f"`{text_col}`")).alias("text_key"),
            F.transform(
                F.filter(lines, lambda x: x["line"] != ""),
                lambda x: F.struct(
                    x["place"].alias("place"),
                    F.xxhash64(x["line"]).alias("hash"),
                    _word_count(x["line"]).alias("words"),
                ),
            ).alias("lines"),
        )
        .where(F.size("lines") > 0)
        .dropDuplicates(["id", "text_key"])
    )


def _fingerprints(lines: DataFrame, min_words: int) -> DataFrame:
    """One row per window: its fingerprint line ``at`` and the hash of the window."""
    each = lines.select("id", "text_key", F.posexplode("lines").alias("at", "line"))
    in_order = Window.partitionBy("id", "text_key").orderBy("at")
    each = each.select(
        "id", "text_key", "at", "line.hash", "line.words",
        (F.sum("line.words").over(in_order) - F.col("line.words")).alias("words_before"),
    )
    # The lines that begin before ``min_words`` words have passed.
    window = (
        Window.partitionBy("id", "text_key").orderBy("words_before").rangeBetween(0, min_words - 1)
    )
    return (
        each.select(
            "id", "text_key",
            F.min(F.struct("hash", "at")).over(window).alias("anchor"),
            F.xxhash64(F.collect_list("hash").over(window)).alias("window_hash"),
            F.sum("words").over(window).alias("window_words"),
        )
        .where(F.col("window_words") >= min_words)
        .select("id", "text_key", F.col("anchor.at").alias("at"), "window_hash")
    )


def _later_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """Runs of lines that repeat earlier ones: ``(id, text_key, first, last)`` places."""
    prints = _fingerprints(lines, min_words)
    place = F.struct("id", "text_key", "at")
    earliest = cut_lineage(
        prints.groupBy("window_hash")
        .agg(F.min(place).alias("origin"), F.count(F.lit(1)).alias("seen"))
        .where("seen > 1")
        .select("window_hash", "origin")
    )
    matches = (
        prints.join(earliest, "window_hash")
        .where(~place.eqNullSafe(F.col("origin")))
        .select("id", "text_key", "at", "origin", (F.col("at") - F.col("origin.at")).alias("shift"))
        .distinct()
    )
    # Neighbouring matches with the same shift belong to one run; its first one will do.
    along = Window.partitionBy("id", "text_key", "origin.id", "origin.text_key", "shift").orderBy("at")
    begins = matches.withColumn("previous", F.lag("at").over(along)).where(
        "previous is null or previous < at - 1"
    )
    here = lines.alias("here")
    there = lines.alias("there")
    both = (
        begins.alias("match")
        .join(
            here,
            F.col("match.id").eqNullSafe(F.col("here.id"))
            & (F.col("match.text_key") == F.col("here.text_key")),
        )
        .join(
            there,
            F.col("match.origin.id").eqNullSafe(F.col("there.id"))
            & (F.col("match.origin.text_key") == F.col("there.text_key")),
        )
        .select(
            "match.id", "match.text_key", "match.at",
            F.col("match.origin.at").alias("origin_at"),
            F.col("here.lines").alias("here"), F.col("there.lines").alias("there"),
        )
    )
    after = _equal_length(F.expr("slice(here, at + 1, size(here))"), F.expr("slice(there, origin_at + 1, size(there))"))
    before = _equal_length(F.expr("reverse(slice(here, 1, at))"), F.expr("reverse(slice(there, 1, origin_at))"))
    return both.select("id", "text_key", "at", "here", after.alias("after"), before.alias("before")).select(
        "id",
        "text_key",
        F.expr("here[at - before].place").alias("first"),
        F.expr("here[at + after - 1].place").alias("last"),
    )


def _equal_length(left: Column, right: Column) -> Column:
    """How many lines two arrays have in common from their starts."""
    differs = F.zip_with(
        left, right, lambda a, b: F.coalesce(a["hash"] != b["hash"], F.lit(True))
    )
    first = F.array_position(differs, True)
    return F.when(first == 0, F.size(left)).otherwise(first - 1).cast("int")
