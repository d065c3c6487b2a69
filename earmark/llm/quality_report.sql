-- uses: numbered_words
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), triples AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS triple
    FROM numbered_words
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeated
    FROM (FROM triples QUALIFY count(triple) OVER (PARTITION BY doc_id, triple) > 1), range(3) steps(step)
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) AS n_lines, n_lines - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_repeated, 0) AS n_repeat_words,
        len([1 FOR word IN words IF regexp_full_match(word, '[^a-z]*[A-Z][^a-z]*')]) AS n_upper_words,
        len(regexp_extract_all(body, '[0-9]')) AS n_digits,
        len([1 FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[\x20\x09-\x0D]*$')]) AS n_cut_off_lines
    FROM split LEFT JOIN repeated USING (doc_id)
), judged AS (
    SELECT *, (n_words < 50)::BIGINT
        + 2 * (2 * n_repeat_words > n_words)::INT
        + 4 * (10 * n_symbols > n_words)::INT
        + 8 * (10 * n_dup_lines > 3 * n_lines AND 10 * n_repeat_words > 3 * n_words)::INT
        + 16 * (2 * n_upper_words > n_words)::INT
        + 32 * (word_chars NOT BETWEEN 3 * n_words AND 12 * n_words)::INT
        + 64 * (10 * n_digits > 4 * word_chars)::INT
        + 128 * (n_cut_off_lines > 1 AND 10 * n_cut_off_lines > 3 * n_lines)::INT AS failure_bits
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, failure_bits % 4 > 0 AS base_failed,
    failure_bits = 0 AS kept, failure_bits, 'standard-1' AS policy
FROM judged
