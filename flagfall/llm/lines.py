"""Line deduplication with a deletion-neighbourhood join, using only built-in Spark functions.

Two lines are within k word edits if and only if they share a deletion variant with at most k
different deletion positions (Bocek et al., "Fast Similarity Search in Large Dictionaries", 2007).

1. Exact duplicates are reduced to their earliest occurrence.
2. k edits leave at least one of a line's k + 1 segments unchanged, so only lines that share a
   segment with another line can be near duplicates. The rest are pruned before generating variants.
3. The deletion variants of each remaining line are hashed and self-joined on the hash. One side of
   the join is aggregated to the earliest line per hash, which avoids a quadratic number of pairs.
4. Each candidate pair is verified by computing the edit distance of the two texts.

Word edits are too coarse for short lines, so two short lines go through the same steps at character
level. The `spelled` column flags these rows.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_position,
    bit_get,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    decode,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    least,
    left,
    levenshtein,
    lit,
    lpad,
    posexplode,
    reverse,
    right,
    sequence,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from flagfall.functions.text import count_char
from flagfall.llm.corpus import (
    bind_once,
    deduplicate_by_id,
    normalize_line_whitespace,
    split_lines,
    wrap_rows_in_struct,
    remove_lines,
)
from flagfall.operators.joins import adaptive_join
from flagfall.sources.workspace import materialize, new_work_folder, work_scope

# Segment lengths are rounded down to a multiple of this, so similar lines usually share a length.
_SEGMENT_STEP = 4
# Longer segments prune more lines, but cost more to extract from every line.
_MAX_SEGMENT_WORDS = 8
_MAX_SEGMENT_CHARS = 64
# Start of the Unicode supplementary planes: about a million code points with no surrogates.
_BASE_CODE_POINT = 0x10000


def find_repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_words: int = 5
) -> DataFrame:
    """Return one row per duplicate of an earlier line: `doc_id`, `line_no`, `earlier`, `edits`.

    Lines are whitespace-normalised and ordered by `doc_id`, then by zero-based `line_no`. A line is
    a duplicate if it is within `max_edits` of any earlier line, even one that is itself a duplicate.
    An edit inserts, deletes or substitutes one word if either line has at least `min_words` words,
    and one character otherwise. The lines must still have something in common, so "{" does not match
    "}". `earlier` locates the first exact match, or the first near match if there is no exact one.

    Blank lines and null texts never match. A line of n words, or a short line of n characters, has
    about n ** `max_edits` variants, so keep `max_edits` at 1 unless n is small. Ids are handled by
    `deduplicate_by_id`; other columns are ignored.
    """
    return _materialize_duplicates(
        deduplicate_by_id(docs.select("doc_id", "text")), max_edits, min_words
    )


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_words: int = 5
) -> DataFrame:
    """Remove the lines reported by `find_repeated_lines`, keeping every document and column.

    A text that loses all its lines becomes empty, and a null text stays null.
    """
    docs = deduplicate_by_id(docs)
    duplicates = _materialize_duplicates(
        docs.select("doc_id", "text"), max_edits, min_words
    )
    joined = wrap_rows_in_struct(docs).join(
        _collect_line_numbers(duplicates), "doc_id", "left"
    )
    cleaned_row = col("row").withField("text", remove_lines("row.text", "numbers"))
    return joined.select(cleaned_row.alias("row")).select("row.*")


def _materialize_duplicates(
    docs: DataFrame, max_edits: int, min_words: int
) -> DataFrame:
    """Materialize the duplicates and delete intermediate files before texts are shuffled again."""
    if not 0 <= max_edits < min_words:
        raise ValueError("max_edits must be at least 0 and less than min_words.")
    folder = new_work_folder(docs.sparkSession, "repeats")
    with work_scope(docs.sparkSession):
        return materialize(_find_duplicates(docs, max_edits, min_words), folder)


def _find_duplicates(docs: DataFrame, max_edits: int, min_words: int) -> DataFrame:
    signatures = materialize(_compute_signatures(docs, max_edits, min_words))
    keyed = signatures.select("place", "digest", explode("keys").alias("key"))
    hashes_differ = F.min("digest.first") != F.max("digest.first")
    candidates = (
        _filter_key_groups(keyed, hashes_differ)
        .groupBy("digest")
        .agg(F.min("place").alias("place"))
    )
    lines = materialize(
        _tokenize_lines_at(docs, candidates.select("place.*"), max_edits, min_words)
    )
    near_duplicates = _verify_candidates(
        _find_candidate_pairs(lines, max_edits), lines, max_edits
    )
    return (
        _find_exact_duplicates(signatures)
        .unionByName(near_duplicates)
        .select("place.*", "earlier", "edits")
    )


def _find_exact_duplicates(signatures: DataFrame) -> DataFrame:
    """Return the `place` of each exact duplicate, with its first occurrence as `earlier`."""
    keyed = signatures.select("place", "digest", col("digest.first").alias("key"))
    candidates = materialize(_filter_key_groups(keyed, F.count("*") > 1))
    earliest = candidates.groupBy("digest").agg(F.min("place").alias("earlier"))
    duplicates = adaptive_join(candidates, earliest, ["digest"]).filter(
        "earlier < place"
    )
    return materialize(duplicates.select("place", "earlier", lit(0).alias("edits")))


def _compute_signatures(docs: DataFrame, max_edits: int, min_words: int) -> DataFrame:
    """Return the `place`, 128-bit `digest` and segment `keys` of each non-blank line."""
    line = col("line")
    lines = docs.select(
        "doc_id", posexplode(split_lines("text")).alias("line_no", "raw")
    )
    # Wrap the normalisation in a generator so that the filter below does not re-evaluate it.
    lines = lines.select(
        "doc_id",
        "line_no",
        explode(array(normalize_line_whitespace("raw"))).alias("line"),
    )
    # At or above this word count, a line's segments no longer depend on the exact count.
    word_count_cap = max(min_words, (max_edits + 1) * _MAX_SEGMENT_WORDS + max_edits)
    num_words = count_char(_take_words(line, lit(word_count_cap)), " ") + 1

    def build_keys(n: Column) -> Column:
        min_size = min_words - max_edits
        empty_keys = array().cast("array<long>")
        word_keys = _segment_keys(
            line, _take_words, n, max_edits, min_size, _MAX_SEGMENT_WORDS
        )
        char_keys = _segment_keys(
            line, _take_characters, F.length(line), max_edits, 1, _MAX_SEGMENT_CHARS
        )
        short_line_keys = concat(
            char_keys, when(n >= min_size, word_keys).otherwise(empty_keys)
        )
        return when(n >= min_words, word_keys).otherwise(short_line_keys)

    hash_parts = [xxhash64(lit(name), line).alias(name) for name in ("first", "second")]
    return lines.filter(line != "").select(
        struct("doc_id", "line_no").alias("place"),
        struct(*hash_parts).alias("digest"),
        bind_once(num_words, build_keys).alias("keys"),
    )


def _segment_keys(
    line: Column,
    take: Callable[[Column, Column], Column],
    size: Column,
    max_edits: int,
    min_size: int,
    max_segment_length: int,
) -> Column:
    """Return blocking keys such that any two lines within `max_edits` share at least one.

    Segments are sized for the shorter line of a pair, whose size is at least `min_size`. The last
    segment is a suffix; the others run from the start, and the i-th may shift by up to i positions.
    """

    def segment_length(num_deleted: int) -> Column:
        length = floor(greatest(size - num_deleted, lit(min_size)) / (max_edits + 1))
        rounded = when(length < _SEGMENT_STEP, length).otherwise(
            length - length % _SEGMENT_STEP
        )
        return least(rounded, lit(max_segment_length)).cast("int")

    def hash_segments(length: Column) -> Column:
        segments = [(max_edits, take(line, -length))]
        for index in range(max_edits):
            for shift in range(-index, index + 1):
                prefix = take(line, (index + 1) * length + shift)
                segments.append((index, take(prefix, -length) if index else prefix))
        return array(*(xxhash64(lit(index), segment) for index, segment in segments))

    lengths = array_distinct(array(*map(segment_length, range(max_edits + 1))))
    return flatten(transform(lengths, hash_segments))


def _take_words(line: Column, count: Column) -> Column:
    """Take `count` words from the start of a single-spaced line, or from the end if negative."""
    return call_function("substring_index", line, lit(" "), count)


def _take_characters(line: Column, count: Column) -> Column:
    """Take `count` characters from the start of a line, or from the end if negative."""
    return when(count < 0, right(line, -count)).otherwise(left(line, count))


def _tokenize_lines_at(
    docs: DataFrame, locations: DataFrame, max_edits: int, min_words: int
) -> DataFrame:
    """Return the `place` and tokens (`words`) of the given lines, one row per tokenization mode.

    A line just under `min_words` is compared with longer lines by word, and with the rest by
    character (`spelled`). In both modes, a pair requires `is_long` on at least one of its lines.
    """

    def select_lines(lines: Column) -> Column:
        return transform(
            "numbers", lambda n: struct(n.alias("line_no"), lines[n].alias("raw"))
        )

    matched_docs = docs.join(_collect_line_numbers(locations), "doc_id")
    lines = matched_docs.select(
        "doc_id", inline(bind_once(split_lines("text"), select_lines))
    ).select(
        struct("doc_id", "line_no").alias("place"),
        normalize_line_whitespace("raw").alias("line"),
    )
    num_words = count_char(col("line"), " ") + 1
    is_char_level = col("spelled")
    modes = array(
        when(num_words >= min_words - max_edits, False),
        when(num_words < min_words, True),
    )
    tokens = when(is_char_level, split("line", "")).otherwise(split("line", " "))
    lines = lines.withColumn("spelled", explode(array_compact(modes))).withColumn(
        "words", tokens
    )
    is_long = F.size("words") >= when(is_char_level, max_edits + 1).otherwise(min_words)
    return lines.select("place", "spelled", "words", is_long.alias("is_long"))


def _find_candidate_pairs(lines: DataFrame, max_edits: int) -> DataFrame:
    """Pair each `place` with `earlier` lines that share a deletion variant with compatible gaps."""
    variants = materialize(_generate_deletion_variants(lines, max_edits))

    # A gap shared by both lines counts as one substitution, and any other gap as one insertion.
    gap_columns = {"n": F.size("gaps"), "common": explode(_subsets("gaps"))}
    shared_variants = materialize(
        _filter_key_groups(variants, F.count("*") > 1)
        .withColumns(gap_columns)
        .drop("gaps")
    )
    join_keys = ["key", "spelled", "common"]
    earliest = shared_variants.groupBy(
        *join_keys, col("n").alias("earlier_n"), col("is_long").alias("earlier_is_long")
    ).agg(F.min("place").alias("earlier"))
    edits = col("n") + col("earlier_n") - F.size("common")
    pairs = adaptive_join(shared_variants, earliest, join_keys).filter(
        edits <= max_edits
    )
    pairs = pairs.filter("earlier < place AND (is_long OR earlier_is_long)")
    return pairs.select("place", "spelled", "earlier").distinct()


def _generate_deletion_variants(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the `place`, `key` and `gaps` of every variant with up to `max_edits` tokens deleted.

    The key is the XOR of the variant's (token, position) hashes. Gaps are deletion positions
    relative to the variant, so they are non-decreasing.
    """
    full_key = aggregate(_positional_hashes(0), lit(0).cast("long"), _null_safe_xor)
    deltas = {f"changes_{n}": _deletion_key_deltas(n) for n in range(max_edits)}
    levels = [
        lines.withColumns(
            {"key": full_key, "gaps": array().cast("array<int>"), **deltas}
        )
    ]
    for name in deltas:
        deletions = levels[-1].select("*", posexplode(name).alias("gap", "change"))
        valid_deletions = deletions.filter(col("gap") >= zeroifnull(array_max("gaps")))
        updates = {
            "key": _null_safe_xor(col("key"), col("change")),
            "gaps": array_append("gaps", col("gap")),
        }
        levels.append(valid_deletions.withColumns(updates).drop("gap", "change"))
    columns = ["place", "spelled", "is_long", "key", "gaps"]
    return reduce(DataFrame.union, (level.select(columns) for level in levels))


def _deletion_key_deltas(num_deleted: int) -> Column:
    """Return the key's XOR delta for a deletion at each position, after `num_deleted` earlier ones.

    A deletion shifts every later token left by one. The suffix XOR over those positions is computed
    with a scan that doubles its stride, so variants stay cheap even for very long lines.
    """
    size = F.size("words")

    def scan_step(acc: Column, step: Column) -> Column:
        return zip_with(
            acc, F.slice(acc, _power_of_two(step) + 1, size), _null_safe_xor
        )

    hashes, next_hashes = (
        F.slice(_positional_hashes(n), n + 1, size)
        for n in (num_deleted, num_deleted + 1)
    )
    steps = sequence(lit(0), F.length(F.bin(size - 1)) - 1)
    return aggregate(steps, zip_with(hashes, next_hashes, _null_safe_xor), scan_step)


def _positional_hashes(shift: int) -> Column:
    return transform("words", lambda token, position: xxhash64(token, position - shift))


def _null_safe_xor(one: Column, other_or_null: Column) -> Column:
    return one.bitwiseXOR(coalesce(other_or_null, lit(0).cast("long")))


def _verify_candidates(pairs: DataFrame, lines: DataFrame, max_edits: int) -> DataFrame:
    """For each `place`, return the first `earlier` candidate within `max_edits` and its `edits`."""
    earlier_lines = lines.selectExpr("place AS earlier", "spelled", "words AS others")
    joined = pairs.join(earlier_lines, ["earlier", "spelled"]).join(
        lines, ["place", "spelled"]
    )
    edits = _word_edit_distance(col("words"), col("others"), max_edits)
    match = bind_once(
        edits, lambda n: when(n >= 0, struct("earlier", n.alias("edits")))
    )
    first_matches = joined.groupBy("place").agg(F.min(match).alias("match"))
    return first_matches.filter(col("match").isNotNull()).select("place", "match.*")


def _word_edit_distance(words: Column, other_words: Column, max_edits: int) -> Column:
    """Return the edit distance between two word arrays, or -1 if it exceeds `max_edits`.

    Strips the common prefix and suffix, then encodes each word as one character for `levenshtein`.
    """

    def strip_and_reverse(pair: Column) -> Column:
        is_equal = zip_with(pair[0], pair[1], lambda one, other: one.eqNullSafe(other))
        start = array_position(array_append(is_equal, False), False).cast("int")
        return transform(pair, lambda side: reverse(F.slice(side, start, F.size(side))))

    def compute_distance(pair: Column) -> Column:
        def encode_word(word: Column) -> Column:
            return lpad(F.hex(_BASE_CODE_POINT + array_position(pair[0], word)), 8, "0")

        codes = (
            unhex(array_join(transform(pair[side], encode_word), "")) for side in (0, 1)
        )
        return levenshtein(*(decode(code, "UTF-32") for code in codes), max_edits)

    stripped = bind_once(
        bind_once(array(words, other_words), strip_and_reverse), strip_and_reverse
    )
    return bind_once(stripped, compute_distance)


def _filter_key_groups(df: DataFrame, condition: Column) -> DataFrame:
    """Keep rows whose `key` group meets an aggregate condition. AQE handles skewed keys."""
    keys = (
        df.groupBy("key")
        .agg(condition.alias("is_shared"))
        .filter("is_shared")
        .select("key")
    )
    return df.join(materialize(keys).hint("shuffle_hash"), "key", "left_semi")


def _collect_line_numbers(locations: DataFrame) -> DataFrame:
    """Collect line `numbers` per document, with a shuffle hash join hint to avoid sorting text."""
    line_numbers = locations.groupBy("doc_id").agg(
        collect_set("line_no").alias("numbers")
    )
    return line_numbers.hint("shuffle_hash")


def _subsets(array_col: str) -> Column:
    masks = sequence(lit(0), _power_of_two(F.size(array_col)) - 1)
    return transform(
        masks, lambda mask: F.filter(array_col, lambda _, i: bit_get(mask, i) == 1)
    )


def _power_of_two(exponent: Column) -> Column:
    return call_function("shiftleft", lit(1), exponent)
