-- The hexadecimal digits of the varint of at most 64 bits with which a text begins.
regexp_extract(<hex>, '^(([89A-F].){0,8}[0-7].|([89A-F].){9}0[01])')
