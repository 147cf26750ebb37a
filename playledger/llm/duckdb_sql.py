"""What the quality rules return, stated in DuckDB SQL. The tests compare the two.

It takes each source as a plain site name, and assumes that some but not all documents fail.
"""

HOST_QUALITY_RULES = r"""
    WITH split AS (
        SELECT doc_id, nullif(lower(trim(source)), '') AS host, coalesce(text, '') AS body,
               regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
               [line FOR line IN string_split(body, chr(10))
                     IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
        FROM documents),
    placed AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
    windows AS (
        SELECT doc_id, place,
               list(word) OVER (PARTITION BY doc_id ORDER BY place
                                ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
        FROM placed QUALIFY len(five) = 5),
    repeats AS (
        SELECT doc_id, count(DISTINCT place + step) AS covered
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1), range(5) r(step)
        GROUP BY doc_id),
    judged AS (
        SELECT doc_id, len(words) AS n_words,
               length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
               length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
               len(lines) - len(list_distinct(lines)) AS n_dup_lines,
               coalesce(covered, 0) AS n_repeat_words,
               n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
               concat_ws(',',
                   if(n_words < 10, 'too_short', NULL),
                   if(100 * n_repeat_words > 20 * n_words, 'repetitive', NULL),
                   if(n_symbols > 0.25 * n_words, 'symbols', NULL),
                   if(n_dup_lines > 0.6 * len(lines), 'repeated_lines', NULL),
                   if(length(body) - length(replace(body, '!', '')) > 0.5 * n_words,
                      'shouting', NULL)) AS failed_rules,
               host
        FROM split LEFT JOIN repeats USING (doc_id)),
    hosts AS (
        SELECT host, count(*) AS n, count(*) FILTER (failed_rules <> '') AS failures
        FROM judged WHERE host IS NOT NULL GROUP BY host),
    prior AS (
        SELECT avg(failures / n) AS typical,
               (var_pop(failures / n) / (typical * (1 - typical)) - avg(1 / n)) / (1 - avg(1 / n))
                   AS rho,
               if(rho > 0, least(greatest(1 / rho - 1, 2), 1000), 1000) AS strength
        FROM hosts),
    verdicts AS (
        SELECT host, (failures + typical * strength) / (n + strength) AS rate,
               rate - 2 * sqrt(rate * (1 - rate) / (n + strength + 1)) > greatest(0.5, typical)
                   AS blocked
        FROM hosts, prior)
    SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
           failed_rules = '' AND blocked IS NOT TRUE AS kept, failed_rules, host,
           rate AS host_failure_rate, blocked IS TRUE AS host_blocked
    FROM judged LEFT JOIN verdicts USING (host)"""
