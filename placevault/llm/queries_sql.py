"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

BALANCED_SHARDS = """
WITH RECURSIVE crc_steps(byte, step, crc) AS (
    SELECT range, 0, range FROM range(256)
    UNION ALL
    SELECT byte, step + 1, xor(crc >> 1, (crc & 1) * 3988292384) FROM crc_steps WHERE step < 8
),
crc AS (SELECT list(crc ORDER BY byte) AS of_byte FROM crc_steps WHERE step = 8),
contents AS (
    SELECT doc_id, list_transform(
        regexp_extract_all(hex(coalesce(text, '')), '..'), lambda pair: ('0x' || pair)::BIGINT
    ) AS bytes
    FROM documents
),
sizes AS (
    SELECT doc_id, len(bytes) + 1 AS size, xor(4294967295, list_reduce(
        list_prepend(4294967295, bytes),
        lambda so_far, byte: xor(so_far >> 8, of_byte[(xor(so_far, byte) & 255) + 1])
    )) AS text_crc32
    FROM contents, crc
),
cut AS (
    SELECT *, (
        (2 * sum(size) OVER (ORDER BY doc_id NULLS FIRST, size, text_crc32 ROWS UNBOUNDED PRECEDING)
            - size) * 16 // (2 * sum(size) OVER ())
    )::INTEGER AS shard
    FROM sizes
)
SELECT doc_id, size, text_crc32, 'bytes' AS law, shard,
    row_number() OVER (PARTITION BY shard ORDER BY doc_id NULLS FIRST, size, text_crc32) - 1
        AS slot,
    NULL::INTEGER AS grown_shard
FROM cut
"""

URL_VERDICTS = """
WITH parsed AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
sites(site, start, verdict) AS (VALUES
    ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
    ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
),
patterns AS (
    SELECT replace(shape, '?', word) AS pattern
    FROM unnest(['bets', 'betting', 'casino', 'poker', 'porn', 'xxx']) AS words(word),
        unnest(['?.*', '?-*', '*-?.*', '*-?-*']) AS shapes(shape)
),
judged AS (
    SELECT *, (
        SELECT max_by({rule: site || start, verdict: verdict}, length(site || start)) FROM sites
        WHERE ends_with('.' || host, '.' || site) AND starts_with(path, start)
    ) AS by_site, (
        SELECT max_by(pattern, (length(pattern), pattern)) FROM patterns
        WHERE ('.' || host) GLOB ('*.' || pattern)
    ) AS by_pattern
    FROM parsed
)
SELECT page_id, host, path, by_site.rule AS rule,
    coalesce(by_site.verdict, if(by_pattern IS NULL, 'allow', 'block')) AS verdict,
    CASE WHEN by_site IS NULL THEN by_pattern END AS pattern
FROM judged
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scored AS (
    SELECT query.vec_id AS query_id, other.vec_id,
        list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON other.vec_id <> query.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 5
"""
