WITH split AS (
    SELECT doc_id, source,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
                IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
           len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols
    FROM documents
),
tokens AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word, 1) OVER onward || ' ' || lead(word, 2) OVER onward AS phrase
    FROM tokens WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
),
repeated AS (
    SELECT doc_id, unnest([place, place + 1, place + 2]) AS place
    FROM (FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1)
),
signals AS (
    SELECT doc_id, source, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
           n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
           concat_ws(',',
               if(n_words < 50, 'too_short', NULL),
               if(100 * n_repeat_words > 50 * n_words, 'repetitive', NULL),
               if(100 * n_symbols > 10 * n_words, 'symbols', NULL),
               if(100 * n_dup_lines > 50 * len(lines), 'duplicate_lines', NULL),
               if(word_chars BETWEEN 2 * n_words AND 15 * n_words, NULL, 'word_length')) AS failed_rules
    FROM split LEFT JOIN (SELECT doc_id, count(DISTINCT place) AS covered FROM repeated GROUP BY doc_id) USING (doc_id)
),
hosts AS (
    SELECT source, count(*) AS n_docs, count_if(failed_rules <> '') / count(*) AS rate
    FROM signals WHERE source IS NOT NULL GROUP BY source
),
moments AS (
    SELECT *, avg(rate) OVER () AS mean, var_samp(rate) OVER () AS variance, avg(1 / n_docs) OVER () AS noise,
           sum(n_docs) OVER () AS all_docs
    FROM hosts
),
shrunk AS (
    SELECT source, rate,
           if(variance > 0, variance / (mean * (1 - mean)) - noise, 0) AS excess,
           greatest(least(if(excess > 0, (1 - noise) / excess - 1, 1000), 1000, all_docs), 2) AS strength,
           (rate * n_docs + mean * strength) / (n_docs + strength) AS host_failure_rate,
           sqrt(host_failure_rate * (1 - host_failure_rate) / (n_docs + strength + 1)) AS deviation,
           least(rate, host_failure_rate - 2 * deviation) > 0.5 AS blocked
    FROM moments
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       failed_rules = '' AND blocked IS NOT TRUE AS kept,
       failed_rules, host_failure_rate, blocked IS TRUE AS host_blocked
FROM signals LEFT JOIN shrunk USING (source)
