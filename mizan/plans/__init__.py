"""Jobs: read the shop's tables, prepare the canonical sales table once and
run operators over it."""
