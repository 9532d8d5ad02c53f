"""DuckDB reference queries for the corpus reports, or for their exactly reproducible columns."""

_WORDS_SQL = r"""regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"""

QUALITY_RULE_REPORT = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text, {_WORDS_SQL} AS words,
        [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
),
windows AS (
    SELECT doc_id, place, [word, lead(word) OVER text, lead(word, 2) OVER text] AS content
    FROM placed WINDOW text AS (PARTITION BY doc_id ORDER BY place)
),
repeated AS (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) steps(step)
    GROUP BY doc_id
)
SELECT doc_id,
    len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed
        AND word_chars / n_words BETWEEN 3 AND 12
        AND n_symbols / n_words <= 0.1
        AND len([1 FOR word IN words IF NOT regexp_matches(word, '\pL')]) / n_words <= 0.2
        AND 2 * len(regexp_extract_all(text, '\p{{Lu}}')) <= word_chars
        AND (n_dup_lines <= 1 OR n_dup_lines / len(lines) <= 0.3)
        AND len([1 FOR line IN lines IF regexp_matches(line, '^\s*[-*•]\s')]) / len(lines) <= 0.9
        AND len([1 FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)\s*$')]) / len(lines) <= 0.3
        AS kept
FROM split LEFT JOIN covered USING (doc_id)
"""

DOCUMENT_AND_SOURCE_SIZES = f"""
SELECT doc_id, len({_WORDS_SQL}) AS size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
FROM documents
"""

ARCHIVE_ROUND_TRIP = """
WITH firsts AS (
    SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY payload) AS first
    FROM pages
)
SELECT page_id,
    strlen(payload) AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            1 + ((('0x' || substr(sha1(payload), 1 + i // 4 * 5, 5))::INT >> (15 - i % 4 * 5)) & 31)
        ] FOR i IN range(32)
    ], '') AS payload_digest,
    if(page_id = first, 'response', 'revisit') AS record_type,
    nullif(first, page_id) AS refers_to
FROM firsts
"""
