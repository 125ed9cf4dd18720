-- The zigzag integer that a run of hexadecimal digits holds.
[if(n % 2 = 0, n // 2, -(n + 1) // 2)::BIGINT FOR n IN [list_sum([
    (('0x' || <hex>[2 * i + 1:2 * i + 2])::INT % 128)::HUGEINT << (7 * i) FOR i IN range(len(<hex>) // 2)
])]][1]
