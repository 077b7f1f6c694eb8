"""DuckDB equivalents of the `flagfall.llm.queries` results that can be expressed in SQL."""

_WORDS_EXPR = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_TEXT_EXPR = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_SPLIT_CTE = (
    f"split AS (SELECT *, {_WORDS_EXPR.format(text='text')} AS words FROM documents)"
)
_SPLIT_LOWERCASE_CTE = f"split AS (SELECT *, {_WORDS_EXPR.format(text=_LOWERCASE_TEXT_EXPR)} AS words FROM documents)"


def _windows_cte(width: int, count_expr: str | None = None) -> str:
    return f"""windows AS (
        SELECT doc_id, unnest(starts) AS start,
            unnest([array_to_string(words[i:i + {width - 1}], ' ') FOR i IN starts]) AS content
        FROM (SELECT *, range(1, {count_expr or f"len(words) - {width - 1}"} + 1) AS starts FROM split)
    )"""


def _covered_positions_cte(width: int, partition_by: str) -> str:
    return f"""covered AS (
        SELECT DISTINCT doc_id, unnest(range(start, start + {width})) AS place
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY {partition_by}) > 1)
    )"""


UNREPEATED_WORDS_SQL = f"""
WITH {_SPLIT_CTE}, {_windows_cte(35)}, {_covered_positions_cte(35, "content")},
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    ANTI JOIN covered USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept_text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

SHINGLE_COMPONENTS_SQL = f"""
WITH RECURSIVE {_SPLIT_LOWERCASE_CTE}, {_windows_cte(4, "greatest(len(words) - 3, least(len(words), 1))")},
sets AS (SELECT DISTINCT doc_id, content FROM windows),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM sets),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM sized a JOIN sized b USING (content)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS member FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON member = one
)
SELECT doc_id, (SELECT count(*) FROM sets WHERE sets.doc_id = reached.doc_id) AS n_shingles,
    min(member) AS component_id,
    (SELECT count(*) FROM links WHERE one = reached.doc_id AND other <> one) AS n_links
FROM reached GROUP BY doc_id
"""

TEXT_STATISTICS_SQL = rf"""
WITH {_SPLIT_CTE}, {_windows_cte(3)}, {_covered_positions_cte(3, "doc_id, content")},
measured AS (
    SELECT *, (SELECT count(*) FROM covered WHERE covered.doc_id = split.doc_id) AS n_repeat_words,
        [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM split
)
SELECT doc_id, len(words) AS n_words,
    coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    n_repeat_words,
    len(words) < 50 OR 100 * n_repeat_words > 50 * len(words) AS base_failed
FROM measured
"""
