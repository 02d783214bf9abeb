"""Corpus-wide deduplication of exact and near-duplicate lines.

Two lines are within edit distance ``k`` only if deleting at most ``k`` characters from each makes
them equal (Mor and Fraenkel, 1982; Bocek et al., 2007). The steps are:

1. Reduce exact duplicates to their first occurrence, so a hot line costs one row per task.
2. Filter to lines that share one of their ``k + 1`` segments with another line (Li et al., 2011),
   and all but ``k`` of their characters. Neither filter has false negatives, and together they
   avoid generating hundreds of variants per line for nearly all lines.
3. Hash all deletion variants of the remaining lines and self-join on the hash.
4. Verify the edit distance of each candidate pair and drop the later line.

Only built-in DataFrame functions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_repeat,
    array_union,
    arrays_zip,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    greatest,
    inline,
    left,
    levenshtein,
    lit,
    monotonically_increasing_id,
    overlay,
    pmod,
    posexplode,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from brickwatch.llm import corpus
from brickwatch.llm.corpus import materialize
from brickwatch.operators.relational import lookup

_CHUNK_CHARS = 64
_MODULUS = 2**62


def dedupe_lines(
    docs: DataFrame, max_edits: int = 1, min_near_chars: int = 16
) -> DataFrame:
    """Deduplicate lines, returning ``(doc_id, text, n_lines, exact_lines, near_lines)`` per doc.

    A line is removed if an earlier line in the corpus equals it or is within ``max_edits`` of it,
    even if that line is also removed. ``text`` is the remaining text, and the two arrays hold the
    zero-based indices of removed lines. Lines are ordered by ``doc_id`` (nulls first), then by
    version and line number.

    Blank lines are always kept, and a null text counts as a blank line. Duplicate rows are treated
    as one document.

    Args:
        max_edits: Maximum number of character insertions, deletions or substitutions. A line of
            ``n`` characters has about ``n ** max_edits`` variants.
        min_near_chars: Minimum line length for near-duplicate matching. Shorter lines must match
            exactly, since a single edit can completely change their meaning.
    """
    deduped = _compute_line_dedup(docs, max_edits, min_near_chars)
    return deduped.select("doc.doc_id", "text", "n_lines", "exact_lines", "near_lines")


def remove_duplicate_lines(
    docs: DataFrame, max_edits: int = 1, min_near_chars: int = 16
) -> DataFrame:
    """Return ``docs`` with the text from :func:`dedupe_lines`, dropping documents left blank."""
    deduped = _compute_line_dedup(docs, max_edits, min_near_chars).select("doc", "text")
    metadata = corpus.deduplicate_keyed_rows(docs, with_text=False)
    rows = deduped.filter(_is_non_blank(col("text"))).join(metadata, "doc")
    return rows.select(col("row").withField("text", col("text")).alias("row")).select(
        "row.*"
    )


def generate_deletion_variants(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return ``(place, deleted, variant)`` for every deletion of up to ``max_edits`` characters.

    ``deleted`` hashes the deleted positions. ``variant`` hashes the remaining text as the XOR of
    its indexed chunk hashes. A deletion leaves earlier chunks unchanged and shifts later ones by
    one character, so the last deletion rehashes one chunk rather than the whole line. Each input
    ``line`` must have a unique ``place``.
    """
    rows = lines.select("place", "line", lit(0).alias("deleted"), lit(0).alias("first"))
    for _ in range(max_edits - 1):
        rows = _expand_single_deletions(rows)

    chunk_index = col("number")
    offset = col("offset")
    # Offset -1 in the first chunk is a sentinel for no further deletion.
    offsets = sequence(-(chunk_index == 0).cast("int"), F.length("chunk") - 1)
    position = chunk_index * _CHUNK_CHARS + offset
    chunk = overlay("stretched", lit(""), offset + 1, lit(1))
    variant = (
        when(offset < 0, col("whole"))
        .when(chunk == "", col("others"))
        .otherwise(col("others").bitwiseXOR(_chunk_hash(chunk, chunk_index)))
    )
    return (
        _explode_chunks(rows)
        .withColumn("offset", explode(offsets))
        .filter((offset < 0) | (position >= col("first")))
        .select(
            "place",
            F.hash("deleted", position).alias("deleted"),
            variant.alias("variant"),
        )
    )


def _explode_chunks(rows: DataFrame) -> DataFrame:
    """Explode lines into one row per ``chunk``, with the partial hashes needed to hash variants.

    ``others`` combines the unchanged earlier chunks with the later chunks shifted by one character.
    Running XORs compute it for all chunks in one pass, so the cost is linear in the line length.
    """
    line = col("line")
    chunk_index = col("number")
    shifted = col("shifted")
    pairs = arrays_zip(
        _split_chunks(line).alias("chunk"),
        _split_chunks(substr(line, lit(2))).alias("shifted"),
    )
    chunks = rows.select(
        "place", "deleted", "first", posexplode(pairs).alias("number", "both")
    )
    chunk_hash = _chunk_hash(col("chunk"), chunk_index)
    shifted_hash = when(shifted.isNull(), 0).otherwise(
        _chunk_hash(shifted, chunk_index)
    )

    window = Window.partitionBy("place", "deleted").orderBy("number")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix_xor = bit_xor(chunk_hash.bitwiseXOR(shifted_hash)).over(running_window)
    return chunks.select("place", "deleted", "first", "number", "both.*").withColumns(
        {
            "others": bit_xor(shifted_hash)
            .over(full_window)
            .bitwiseXOR(prefix_xor)
            .bitwiseXOR(chunk_hash),
            "whole": bit_xor(chunk_hash).over(full_window),
            "stretched": concat_ws("", left("chunk", lit(1)), shifted),
        }
    )


def _compute_line_dedup(
    docs: DataFrame, max_edits: int, min_near_chars: int
) -> DataFrame:
    if max_edits < 1:
        raise ValueError("max_edits must be at least 1")
    unique_lines = materialize(_find_first_occurrences(docs, max_edits))
    segments = unique_lines.filter(col("length") >= min_near_chars).select(
        "line_id", explode(array_distinct("segments")).alias("key")
    )
    lines = materialize(
        _join_line_text(_filter_by_shared_key(unique_lines, segments), docs)
    )
    candidates = materialize(
        _filter_by_shared_key(lines, _character_multiset_keys(lines, max_edits)).drop(
            "line_id"
        )
    )
    near_duplicates = _find_near_duplicate_lines(candidates, max_edits)

    line_flags = unique_lines.select(
        "place.*", lit(False).alias("is_near")
    ).unionByName(near_duplicates.select("place.*", lit(True).alias("is_near")))
    per_document = line_flags.groupBy("doc").agg(
        collect_set(when(~col("is_near"), col("line_no"))).alias("first_lines"),
        collect_set(when(col("is_near"), col("line_no"))).alias("near_lines"),
    )
    joined = corpus.deduplicate_keyed_texts(docs).join(per_document, "doc", "left")
    return joined.select("doc", inline(transform(array(_split_lines()), _rebuild_text)))


def _rebuild_text(lines: Column) -> Column:
    first_lines, near_lines = (
        coalesce(name, array().cast("array<int>"))
        for name in ("first_lines", "near_lines")
    )
    indices = sequence(lit(0), size(lines) - 1)
    exact_lines = F.filter(
        array_except(indices, first_lines), lambda n: _is_non_blank(lines[n])
    )
    retained_lines = array_except(indices, concat(exact_lines, near_lines))
    return struct(
        array_join(transform(retained_lines, lambda n: lines[n]), "\n").alias("text"),
        size(lines).alias("n_lines"),
        exact_lines.alias("exact_lines"),
        sort_array(near_lines).alias("near_lines"),
    )


def _find_first_occurrences(docs: DataFrame, max_edits: int) -> DataFrame:
    """Return ``(length, segments, place, line_id)`` per distinct line, keyed by segment hashes."""
    line = col("line")
    return (
        corpus.select_keyed_texts(docs)
        .select("doc", posexplode(_split_lines()).alias("line_no", "line"))
        .filter(_is_non_blank(line))
        .withColumn("length", F.length(line))
        .withColumn("segments", _segment_hashes(line, col("length"), max_edits))
        .groupBy(F.hash("segments").alias("sort_key"), "length", "segments")
        .agg(F.min(struct("doc", "line_no")).alias("place"))
        .select(
            "length",
            "segments",
            "place",
            monotonically_increasing_id().alias("line_id"),
        )
    )


def _segment_hashes(line: Column, length: Column, max_edits: int) -> Column:
    """Return segment hashes such that any two lines within ``max_edits`` share at least one.

    At least one of the shorter line's ``max_edits + 1`` segments is unedited, and its shift is
    bounded by the number of segments on either side. For each possible length of the shorter line,
    this hashes the substrings at every position where its segments could occur in this line.
    """
    num_segments, hashes = max_edits + 1, []
    for length_diff in range(num_segments):
        shorter_len = length - length_diff
        for segment in range(num_segments):
            start, end = (
                (shorter_len * n / num_segments).cast("int")
                for n in (segment, segment + 1)
            )
            remaining = max_edits - segment
            hashes += [
                xxhash64(
                    shorter_len,
                    lit(segment),
                    substr(line, start + shift + 1, end - start),
                )
                for shift in range(
                    max(-segment, length_diff - remaining),
                    min(segment, length_diff + remaining) + 1,
                )
            ]
    return array(*hashes)


def _character_multiset_keys(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return ``(line_id, key)``: character multiset hashes after up to ``max_edits`` deletions."""

    def mod(value: Column) -> Column:
        return pmod(value, lit(_MODULUS))

    def remove_one_char(keys: Column, removals: Column) -> Column:
        next_keys = transform(
            keys, lambda key: transform(removals, lambda c: mod(key - c))
        )
        return array_distinct(flatten(next_keys))

    def build_keys(char_hashes: Column) -> Column:
        zero = lit(0).cast("long")
        initial_keys = array(aggregate(char_hashes, zero, lambda acc, c: mod(acc + c)))
        removals = array_union(char_hashes, array(zero))
        return aggregate(
            array_repeat(removals, max_edits), initial_keys, remove_one_char
        )

    char_hashes = transform(split("line", ""), lambda c: mod(xxhash64(c)))
    return lines.select(
        "line_id", explode(corpus.evaluate_once(char_hashes, build_keys)).alias("key")
    )


def _filter_by_shared_key(lines: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the ``lines`` that share a ``key`` with another line."""
    shared_keys = keys.groupBy("key").count().filter("count > 1").select("key")
    return lines.join(
        lookup(keys, shared_keys, ["key"], "left_semi"), "line_id", "left_semi"
    )


def _join_line_text(locations: DataFrame, docs: DataFrame) -> DataFrame:
    """Return ``(line_id, place, line)`` per location, splitting each document only once."""
    line_refs = collect_list(struct("line_id", "place.line_no")).alias("numbers")
    selected_lines = corpus.evaluate_once(
        _split_lines(),
        lambda lines: transform(
            "numbers", lambda ref: ref.withField("line", lines[ref["line_no"]])
        ),
    )
    return (
        corpus.join_texts(
            materialize(locations.groupBy("place.doc").agg(line_refs)), docs
        )
        .select("doc", inline(selected_lines))
        .select("line_id", struct("doc", "line_no").alias("place"), "line")
    )


def _find_near_duplicate_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the ``place`` of each line within ``max_edits`` of an earlier line (may repeat).

    Lines that produce a variant by deleting the same positions are equally many edits from any
    other line with that variant. Only the earliest is needed, which avoids an all-pairs join.
    """
    # A few megabytes of lines expand to millions of variants, so don't partition by input size.
    num_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = lines.repartition(num_partitions, "place")
    variants = generate_deletion_variants(repartitioned, max_edits).repartition(
        "variant"
    )
    earliest = variants.groupBy("variant", "deleted").agg(
        F.min("place").alias("earlier")
    )
    pairs = (
        variants.select("variant", "place")
        .distinct()
        .join(earliest.select("variant", "earlier").distinct(), "variant")
        .filter(col("earlier") < col("place"))
        .select("place", "earlier")
        .distinct()
    )
    with_lines = pairs.join(lines.toDF("earlier", "earlier_line"), "earlier").join(
        lines, "place"
    )
    # Spark's edit distance takes quadratic time, so strip the common prefix and suffix first.
    line_pair = array("line", "earlier_line")
    trimmed = corpus.evaluate_once(
        corpus.evaluate_once(line_pair, _strip_common_prefix_and_reverse),
        _strip_common_prefix_and_reverse,
    )
    distance = corpus.evaluate_once(
        trimmed, lambda pair: levenshtein(pair[0], pair[1], max_edits)
    )
    return with_lines.filter(distance >= 0).select("place")


def _strip_common_prefix_and_reverse(pair: Column) -> Column:
    """Strip the common leading chunks from two unequal strings, then reverse each."""
    matches = zip_with(
        _split_chunks(pair[0]), _split_chunks(pair[1]), lambda a, b: a.eqNullSafe(b)
    )
    prefix_len = (array_position(matches, False).cast("int") - 1) * _CHUNK_CHARS
    return corpus.evaluate_once(
        prefix_len, lambda n: transform(pair, lambda t: reverse(substr(t, n + 1)))
    )


def _expand_single_deletions(rows: DataFrame) -> DataFrame:
    """Emit each line and its one-character deletions, starting at ``first`` to avoid duplicates."""
    first = col("first")
    position = col("position")
    is_deletion = position >= first
    shortened = overlay("line", lit(""), position + 1, lit(1))
    deleted = when(is_deletion, xxhash64("deleted", position)).otherwise(col("deleted"))
    positions = sequence(first - 1, F.length("line") - 1)
    return rows.withColumn("position", explode(positions)).select(
        "place",
        when(is_deletion, shortened).otherwise(col("line")).alias("line"),
        deleted.alias("deleted"),
        greatest(first, position).alias("first"),
    )


def _split_lines() -> Column:
    return split("text", "\n")


def _is_non_blank(text: Column) -> Column:
    return text.rlike(r"(?U)\S")


def _split_chunks(text: Column) -> Column:
    return regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_CHARS}}}"), 0)


def _chunk_hash(chunk: Column, chunk_index: Column) -> Column:
    return xxhash64(chunk_index, chunk)
