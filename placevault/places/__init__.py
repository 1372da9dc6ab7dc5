"""Place records: their schema, their two input formats and the tables derived from them."""
