"""DuckDB reference queries, written independently of the Spark code so that tests can compare the results."""

_WORD = r"'[^\x20\x09-\x0D]+'"


def _ascii_lower(expr: str) -> str:
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


JACCARD_COMPONENTS = f"""
    WITH RECURSIVE
    split AS (SELECT doc_id, regexp_extract_all({_ascii_lower("text")}, {_WORD}) AS words FROM documents),
    shingles AS (SELECT DISTINCT doc_id, unnest(list_transform(range(greatest(len(words) - 4, 1)),
                        lambda i: concat_ws(' ', words[i + 1], words[i + 2], words[i + 3], words[i + 4], words[i + 5])))
                        AS shingle
                 FROM split WHERE len(words) > 0),
    sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
    links AS (SELECT one, other
              FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
                    FROM shingles a JOIN shingles b USING (shingle) GROUP BY 1, 2)
              JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
              WHERE 100 * shared >= 75 * (a.n + b.n - shared)),
    reach(doc_id, reached) AS (SELECT doc_id, doc_id FROM documents
                               UNION SELECT doc_id, other FROM reach JOIN links ON one = reached)
    SELECT doc_id, n AS n_shingles, min(reached) AS component_id FROM reach JOIN sizes USING (doc_id) GROUP BY 1, 2"""

REPEATED_PASSAGES = f"""
    WITH
    split AS (SELECT doc_id, regexp_extract_all(text, {_WORD}) AS words FROM documents),
    placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
    windows AS (SELECT *, CASE WHEN place + 35 <= n THEN md5(string_agg(word, ' ') OVER (
                              PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING))
                          END AS content
                FROM placed),
    counted AS (SELECT *, count(content) OVER (PARTITION BY content) > 1 AS recurs FROM windows),
    marked AS (SELECT *, bool_or(recurs) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed
               FROM counted)
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
    FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id"""

URL_VERDICTS = f"""
    WITH
    rules(verdict, rule_host, rule_path) AS (VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
                                                    ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')),
    parsed AS (SELECT page_id, {_ascii_lower("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
                      regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
               FROM pages)
    SELECT DISTINCT ON (page_id) page_id, host, path, rule_host || rule_path AS rule,
           coalesce(verdict, 'allow') AS verdict
    FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    ORDER BY length(rule_host || rule_path) DESC"""
