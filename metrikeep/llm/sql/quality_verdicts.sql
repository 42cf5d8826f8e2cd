WITH split AS (
    SELECT
        doc_id,
        coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
            AS lines
    FROM documents
), repeated_windows AS (
    SELECT doc_id, start
    FROM (
        SELECT doc_id, unnest(range(1, len(words) - 1)) AS start,
            unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, len(words) - 1)]) AS phrase
        FROM split
    )
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT word) AS n_covered
    FROM (SELECT doc_id, unnest(range(start, start + 3)) AS word FROM repeated_windows)
    GROUP BY doc_id
), measured AS (
    SELECT
        doc_id,
        len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_covered, 0) AS n_repeat_words,
        len(lines) AS n_lines,
        len([1 FOR word IN words IF NOT regexp_matches(word, '\p{L}')]) AS n_letterless,
        len([1 FOR word IN words IF regexp_matches(word, '^\p{Lu}\p{Lu}')]) AS n_capitals,
        len([1 FOR line IN lines IF regexp_matches(line, '^[\s\v]*[-*•‣◦][\s\v]')]) AS n_bullets,
        len([1 FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[ \t\r]*$')]) AS n_ellipses
    FROM split LEFT JOIN repeats USING (doc_id)
), judged AS (
    SELECT *,
        1 * (n_words < 50)::BIGINT
        + 2 * (100 * n_repeat_words > 50 * n_words)::BIGINT
        + 4 * (n_words > 100000)::BIGINT
        + 8 * (word_chars NOT BETWEEN 3 * n_words AND 10 * n_words)::BIGINT
        + 16 * (10 * n_symbols > n_words)::BIGINT
        + 32 * (10 * n_dup_lines > 3 * n_lines)::BIGINT
        + 64 * (5 * n_letterless > n_words)::BIGINT
        + 128 * (5 * n_capitals > 2 * n_words)::BIGINT
        + 256 * (10 * n_bullets > 9 * n_lines)::BIGINT
        + 512 * (10 * n_ellipses > 3 * n_lines)::BIGINT AS failures
    FROM measured
)
SELECT
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    failures IN (0, 4) AS kept,
    failures
FROM judged
