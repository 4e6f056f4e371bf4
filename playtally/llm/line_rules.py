"""Quality rules for documents, with lines that a host repeats across its documents.

Everything here is built-in Spark expressions. One pass over the texts takes each document's
counts and, for each of its lines, a hash of the normalised line and its length. Lines are
then counted per host by distinct document; a line above the limit is boilerplate, and a
document that consists almost only of boilerplate is rejected. The others lose these lines.

Documents are told apart by their sets of lines. Copies have equal sets and count once, so a
text is not rejected because it was copied often; removing copies is the work of
near-duplicate joins. Near copies count once too: a long line that differs from a repeated line
in a few words stands for that line. Pages that add lines of their own to a shared notice stay
different documents, however long the notice is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.llm.storage import materialize
from playtally.operators.joins import broadcast_if_small

_BLANKS = " \t\n\x0b\x0c\r"
_LINE_HASH = "xxhash64(lower(trim(regexp_replace({}, '\\\\s+', ' '))))"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# A line is boilerplate on its host in more documents than this, however large the host is.
MAX_LINE_DOCUMENTS = 10
# Lines of fewer words are never taken for an edited form of another line.
MIN_EDITED_WORDS = 10
# A document needs this part of its characters outside boilerplate lines.
MIN_OWN_SHARE = 0.2


def _trimmed(text: Column) -> Column:
    return F.btrim(text, F.lit(_BLANKS))


def with_text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``, ``lines`` and ``wording``.

    Words are runs outside space, tab and line-break characters. ``n_repeat_words`` counts the
    words inside three-word windows that occur at least twice. A null text has no words.
    ``lines`` has each line's hash, its length and, for long lines, the three smallest hashes of
    its three-word windows; ``wording`` is a hash of the set of lines.
    """
    # Windows are sorted by hash together with their places, so that equal ones meet.
    counted = (
        docs.withColumn("_text", F.coalesce(F.col(text_col), F.lit("")))
        .withColumn("_body", _trimmed(F.col("_text")))
        .withColumn("_words", F.when(F.col("_body") == "", F.array().cast("array<string>")).otherwise(F.split("_body", "[\\x20\\x09-\\x0D]+")))
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("_windows", F.expr("""
            CASE WHEN n_words < 3 THEN CAST(array() AS array<bigint>)
            ELSE transform(sequence(0, CAST(n_words AS int) - 3), i -> xxhash64(get(_words, i), get(_words, i + 1), get(_words, i + 2))) END"""))
        .withColumn("_placed", F.expr("sort_array(transform(_windows, (h, i) -> named_struct('h', h, 'i', i)))"))
        .withColumn("_repeats", F.expr("""
            sort_array(transform(
                filter(_placed, (p, i) -> p.h = get(_placed, i - 1).h OR p.h = get(_placed, i + 1).h), p -> p.i))"""))
        .withColumn("_lines", F.filter(F.split("_text", "\n"), lambda line: _trimmed(line) != ""))
        .withColumn("lines", F.expr(f"""
            transform(transform(_lines, l -> named_struct('text', l, 'words', split(trim(l), '[\\\\x20\\\\x09-\\\\x0D]+'))), l -> named_struct(
                'line', {_LINE_HASH.format('l.text')},
                'chars', char_length(l.text),
                'minima', CASE WHEN size(l.words) >= {MIN_EDITED_WORDS} THEN slice(sort_array(transform(
                    sequence(0, size(l.words) - 3), i -> xxhash64(get(l.words, i), get(l.words, i + 1), get(l.words, i + 2)))), 1, 3) END))"""))
    )
    added = {
        "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count("_text", F.lit("[#*$%&|<>]")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.expr("aggregate(transform(_repeats, (p, i) -> least(3, coalesce(get(_repeats, i + 1) - p, 3))), 0L, (a, x) -> a + x)"),
        "wording": F.xxhash64(F.sort_array(F.array_distinct("lines.line"))),
    }
    return counted.withColumns(added).drop("_text", "_body", "_words", "_windows", "_placed", "_repeats", "_lines")


def _shared_lines(lines: DataFrame) -> DataFrame:
    """``host, line`` of the ``lines(host, line, wording)`` in more documents than the limit."""
    documents = lines.groupBy("host", "line", "wording").agg(F.lit(1).alias("one")).groupBy("host", "line").agg(F.count("*").alias("documents"))
    return documents.where(F.col("documents") > MAX_LINE_DOCUMENTS).select("host", "line")


def boilerplate_lines(rows: DataFrame) -> DataFrame:
    """``host, line`` that too many documents of a host share, from ``rows(row, host, lines, wording)``.

    Lines are first counted with near copies as documents of their own. Only documents with a
    line above the limit are looked at again, with edited lines replaced by what they repeat.
    """
    lines = rows.select("row", "host", "wording", F.explode("lines").alias("entry")).select("row", "host", "wording", "entry.line", "entry.minima")
    shared = materialize(_shared_lines(lines), "shared-lines")
    places = materialize(lines.join(broadcast_if_small(shared), ["host", "line"]), "shared-line-places")
    originals = places.select("host", "line", F.explode("minima").alias("minimum")).groupBy("host", "minimum").agg(F.min("line").alias("original"))
    # Copies have the same lines: one row of each wording is enough.
    chosen = places.groupBy("host", "wording").agg(F.min("row").alias("row")).select("row")
    restored = (
        lines.join(broadcast_if_small(chosen), "row", "left_semi")
        .select("row", "host", "line", F.explode_outer("minima").alias("minimum"))
        .join(broadcast_if_small(originals), ["host", "minimum"], "left")
        .groupBy("row", "line").agg(F.min("original").alias("original"))
        .groupBy("row").agg(F.xxhash64(F.sort_array(F.collect_set(F.coalesce("original", "line")))).alias("wording"))
    )
    return _shared_lines(places.select("row", "host", "line").join(restored, "row"))


def _row_keys(id_col: str = "doc_id", host_col: str = "source", text_col: str = "text") -> list[Column]:
    """Two independent hashes that tell the rows of a table apart."""
    return [F.xxhash64(id_col, host_col, text_col).alias("row_key"), F.xxhash64(text_col, host_col, id_col).alias("row_check")]


def _judged(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Counts and verdict of every row, with the hashes of its boilerplate lines in ``shared_lines``."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(host_col).alias("host"), F.col(text_col).alias("text"), *_row_keys(id_col, host_col, text_col))
    rows = materialize(with_text_counts(rows).drop("text").withColumn("row", F.monotonically_increasing_id()), "text-counts")
    lines = rows.select("row", "host", F.explode("lines").alias("entry")).select("row", "host", "entry.line", "entry.chars")
    shared = lines.join(boilerplate_lines(rows), ["host", "line"]).groupBy("row").agg(F.sum("chars").alias("removed"), F.collect_set("line").alias("shared_lines"))
    all_chars = F.expr("aggregate(lines.chars, 0L, (a, x) -> a + x)")
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    depleted = all_chars - F.coalesce("removed", F.lit(0)) < MIN_OWN_SHARE * all_chars
    return rows.join(shared, "row", "left").withColumn("base_failed", base_failed).withColumn("kept", ~F.col("base_failed") & ~depleted)


def document_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Counts and verdict for every row of ``docs``.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept``.
    ``base_failed`` marks texts of fewer than 50 words and texts with over half of their words in
    repeated windows; null and empty texts are among them. Null hosts form one host. Repeated rows get
    equal verdicts. Other columns are ignored; an empty table gives an empty result.
    """
    return _judged(docs, id_col, text_col, host_col).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs(doc_id, text, source, ...)`` that the rules keep, without their boilerplate lines.

    All other lines and all other columns stay as they are.
    """
    judged = _judged(docs)
    # Only documents that go or lose lines take part in the join.
    changes = judged.where("NOT kept OR shared_lines IS NOT NULL").select("row_key", "row_check", "kept", "shared_lines").dropDuplicates(["row_key", "row_check"])
    marked = docs.select(*[F.col(c).alias(f"_own_{i}") for i, c in enumerate(docs.columns)], *_row_keys()).join(broadcast_if_small(changes), ["row_key", "row_check"], "left")
    text = f"_own_{docs.columns.index('text')}"
    own_lines = F.expr(f"array_join(filter(split({text}, '\n'), l -> NOT array_contains(shared_lines, {_LINE_HASH.format('l')})), '\n')")
    kept = marked.where(F.coalesce("kept", F.lit(True))).withColumn(text, F.when(F.col("shared_lines").isNull(), F.col(text)).otherwise(own_lines))
    return kept.select(*[F.col(f"_own_{i}").alias(c) for i, c in enumerate(docs.columns)])
