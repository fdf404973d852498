WITH texts AS (
    SELECT row_number() OVER () AS place, doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(whole, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents),
repeated AS (
    SELECT place, start
    FROM (SELECT place, unnest(words) AS one, unnest(words[2:]) AS two, unnest(words[3:]) AS three,
                 generate_subscripts(words, 1) AS start
          FROM texts)
    WHERE three IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY place, one, two, three) > 1),
covered AS (
    SELECT place, count(DISTINCT word) AS n_covered
    FROM (SELECT place, unnest([start, start + 1, start + 2]) AS word FROM repeated)
    GROUP BY place)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_covered, 0) AS n_repeat_words, n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed
FROM texts LEFT JOIN covered USING (place)
