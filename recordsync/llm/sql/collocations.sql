-- Each language's 2,000 best phrases of two to five words, from the counts of all phrases.
WITH clauses AS (
    SELECT lang, regexp_extract_all(clause, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[.,;:!?\x0A-\x0D]')) AS clause
        FROM documents
    )
), totals AS (
    SELECT lang, sum(len(words)) AS n FROM clauses GROUP BY lang
), frequent AS (
    SELECT lang, phrase, string_split(phrase, ' ') AS words, count(*) AS f
    FROM (
        SELECT lang, unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
        FROM clauses, range(1, 6) sizes(size)
    )
    GROUP BY lang, phrase HAVING f >= 100
), contained AS (
    SELECT lang, array_to_string(words[first:last], ' ') AS phrase, f
    FROM frequent, range(1, 6) firsts(first), range(1, 6) lasts(last)
    WHERE first < last AND last <= len(words) AND last - first + 1 < len(words)
), cuts AS (
    SELECT lang, phrase, f AS a, k, array_to_string(words[:k], ' ') AS head, array_to_string(words[k + 1:], ' ') AS rest
    FROM (FROM frequent ANTI JOIN contained USING (lang, phrase, f)), range(1, 5) places(k)
    WHERE k < len(words)
), weakest AS (
    SELECT cuts.lang, cuts.phrase, a, heads.f AS l, rests.f AS r, CAST(totals.n AS BIGINT) AS n,
        CAST(1000 * totals.n * a // (CAST(heads.f AS HUGEINT) * rests.f) AS BIGINT) AS score
    FROM cuts
    JOIN totals ON totals.lang = cuts.lang
    JOIN frequent heads ON heads.lang = cuts.lang AND heads.phrase = head
    JOIN frequent rests ON rests.lang = cuts.lang AND rests.phrase = rest
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM weakest
QUALIFY rank <= 2000
