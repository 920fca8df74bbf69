-- The silver transfers with their ids' Murmur3, seed 42; trailing bytes are blocks of their own.
WITH encoded AS (
    SELECT *, strlen(txn_id) AS size, 4294967296::HUGEINT AS word,
           [('0x' || substr(hex(encode(txn_id)), 2 * i + 1, 2))::BIGINT
            FOR i IN range(strlen(txn_id))] AS bytes
    FROM $transfers
), blocks AS (
    SELECT *,
           [bytes[i + 1] + (bytes[i + 2] << 8) + (bytes[i + 3] << 16) + (bytes[i + 4] << 24)
            FOR i IN range(0, size - size % 4, 4)]
           || [if(b > 127, b + 4294967040, b) FOR b IN bytes[size - size % 4 + 1:]] AS blocks
    FROM encoded
), mixed AS (
    SELECT *, [((k << 15) % word + (k >> 17)) * 461845907 % word
               FOR k IN [b::HUGEINT * 3432918353 % word FOR b IN blocks]] AS mixed
    FROM blocks
), folded AS (
    SELECT *, list_reduce(
        [42::HUGEINT] || mixed,
        lambda h, k: (((xor(h, k) << 13) % word + (xor(h, k) >> 19)) * 5 + 3864292196) % word
    ) AS h0
    FROM mixed
), finished AS (
    SELECT *, xor(h0, size) AS h1,
           xor(h1, h1 >> 16) * 2246822507 % word AS h2,
           xor(h2, h2 >> 13) * 3266489909 % word AS h3,
           xor(h3, h3 >> 16) AS h4
    FROM folded
)
SELECT *, if(2 * h4 = word, -h4, least(h4, word - h4))::VARCHAR AS txn_hash FROM finished
