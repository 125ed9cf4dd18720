SELECT * FROM {{points}}
