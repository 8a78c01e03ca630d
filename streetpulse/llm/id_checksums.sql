-- The CRC-32 of each id's decimal text, a bit at a time. 3988292384 is the reflected polynomial.
SELECT doc_id, xor(4294967295, list_reduce(
    [(ascii((doc_id::VARCHAR)[bit // 8 + 1]) >> (bit % 8))::BIGINT
        FOR bit IN range(8 * length(doc_id::VARCHAR))],
    lambda crc, bit: xor(crc >> 1, (xor(crc, bit) & 1) * 3988292384),
    4294967295)) AS checksum
FROM documents
