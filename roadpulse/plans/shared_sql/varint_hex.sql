-- An integer as the hexadecimal digits of its shortest zigzag varint.
[array_to_string([
    printf('%02x', ((n >> shift) % 128 + if(n >> shift > 127, 128, 0))::INT)
    FOR shift IN range(0, 64, 7) IF shift = 0 OR n >> shift > 0
], '') FOR n IN [if(<value> >= 0, 2 * <value>::HUGEINT, -2 * <value>::HUGEINT - 1)]][1]
