-- Each distinct term of terms with its unsigned Murmur3 hash and its slot among 2^20.
-- Multiplying by 2^32 + 1 and shifting right rotates a 32-bit value.
WITH split AS (
    SELECT term, list_concat(
        list_transform(range(0, length(term) - 3, 4), lambda i:
            ascii(term[i + 1]) + (ascii(term[i + 2]) << 8) + (ascii(term[i + 3]) << 16) + (ascii(term[i + 4]) << 24)),
        list_transform(range(length(term) // 4 * 4, length(term)), lambda i: ascii(term[i + 1]))
    )::HUGEINT[] AS blocks
    FROM (SELECT DISTINCT term FROM terms)
), mixed AS (
    SELECT term, xor(list_reduce(
        list_transform(blocks, lambda k: (k * 3432918353 % 4294967296 * 4294967297 >> 17) * 461845907 % 4294967296),
        lambda h, k: ((xor(h, k) * 4294967297 >> 19) * 5 + 3864292196) % 4294967296,
        42::HUGEINT
    ), length(term)) AS h
    FROM split
), stirred AS (
    SELECT term, xor(h, h >> 13) * 3266489909 % 4294967296 AS h
    FROM (SELECT term, xor(h, h >> 16) * 2246822507 % 4294967296 AS h FROM mixed)
)
SELECT term, xor(h, h >> 16)::BIGINT AS murmur, (murmur % 1048576)::INTEGER AS slot
FROM stirred
